"""Small tables, made up for the tests, through the remaining corpus operators."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import digest_index, languages, line_quality, mixing, packing, toxicity, url_rules
from cohortlens.llm.storage import new_folder
from tests.compare import assert_same, duck

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)
ODD_TEXTS = [None, "", " \n", "a", "É İ ς Σ.", "don't, we'll", "a\x1cb <|endoftext|> <|ENDOFTEXT|>", "x,. y .,z", "1234 é,"]


def test_exact_duplicates_match_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    con = duck(odd)
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
    assert_same(digest_index.exact_duplicates(spark, odd), con, digest_index.EXACT_DUPLICATES_SQL)


def test_index_keeps_what_earlier_batches_brought(spark, make_docs):
    index = digest_index.open_index(spark, new_folder(spark, "index"), 4)
    first = make_docs([(1, "One"), (2, "oNE"), (3, "É"), (4, None)])
    second = make_docs([(7, "one"), (8, "é"), (9, "")])
    for _ in range(2):
        got = {r.doc_id: (r.keep_id, r.kept) for r in digest_index.add_documents(first, index, 4).collect()}
        assert got == {1: (2, False), 2: (2, True), 3: (3, True), 4: (4, True)}
    got = {r.doc_id: r.keep_id for r in digest_index.add_documents(second, index, 4).collect()}
    assert got == {7: 2, 8: 8, 9: 4}
    assert spark.table(index).count() == 4


def test_url_verdicts_match_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    con = duck(odd)
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{odd}/pages.parquet'")
    assert_same(url_rules.page_verdicts(spark, odd), con, url_rules.PAGE_VERDICTS_SQL)


@pytest.mark.parametrize(
    ("host", "path", "rule"),
    [("a.com", "", None), ("a.com", "/x", "com/"), ("example.com", "/en/", "example.com/en/"), ("", "", None),
     ("m.www.example.com", "/en/1", "www.example.com/en/"), ("badexample.com", "/en/", "com/"), ("a.net", "/esx", None)],
)
def test_longest_rule(host, path, rule):
    found = url_rules.longest_rule(url_rules.build_trie(url_rules.PAGE_RULES), host, path)
    assert (found and found[0]) == rule


def test_token_ids_match_the_tokenizer():
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(TOKENIZER)
    ids, lengths = packing.token_ids(ODD_TEXTS * 2, TOKENIZER)
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    for text, part in zip(ODD_TEXTS * 2, parts):
        assert part.tolist() == [*direct.encode(text or "", add_special_tokens=False).ids, 0]


def test_marks_beside_letters_do_not_change_token_ids():
    from tokenizers import Tokenizer

    texts = ["Über. l'été, x's ß*** a_. ²b. µ. ª; 10.5%", "a.'s DON'T a''s ÿ… x", "ΑΣ. Σας, İx.", "a­. é.b,c ÷d×"]
    ids, lengths = packing.token_ids(texts, TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_packing_fills_sequences_without_gaps(make_docs):
    docs = make_docs([(i, text) for i, text in enumerate(ODD_TEXTS)] + [(100 + i, "word " * (37 * i % 400)) for i in range(90)])
    rows = packing.sequences(docs, TOKENIZER, 64).collect()
    pieces = packing.token_pieces(docs, TOKENIZER, 64)
    total = pieces.agg(F.sum("length")).first()[0]
    assert sum(len(r.ids) for r in rows) == total and max(len(r.ids) for r in rows) <= 64
    assert len(rows) <= -(-total // 64) + 1
    placed = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in placed:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_languages_and_spans(make_docs):
    english, russian = "the cat and the dog were in the house", "кошка и собака были в доме"
    model = languages.fit([english, "le chat et le chien dans la maison", russian] * 3, ["en", "fr", "ru"] * 3)
    docs = make_docs([(1, None), (2, "12 !"), (3, english), (4, f"{english} {english} {russian}"), (5, "")])
    got = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    assert [got[k].lang_pred for k in range(1, 6)] == ["und", "und", "en", "en", "und"]
    assert [(s.lang, s.first_word, s.n_words) for s in got[4].spans] == [("en", 0, 18), ("ru", 18, 6)]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = languages.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_finds_learned_words(make_docs):
    plain = [f"a quiet text about gardens number {i} with some flowers" for i in range(60)]
    rude = [f"{text} grumbleword" for text in plain]
    model = toxicity.fit(plain + rude, [0] * 60 + [1] * 60, ["en"] * 120, 0.5)
    docs = make_docs([(1, "so grumbleword they said"), (2, "a quiet garden"), (3, None), (4, "")])
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}


def test_toxicity_is_learned_from_all_labelled_texts(spark, make_docs):
    """Each of 60 made-up insults is in too few texts to be learned from a hundred of them."""
    rng = random.Random(2)
    insults = [f"{rng.choice('bcdfgk')}{rng.randrange(10**7):07d}" for _ in range(60)]
    rows = []
    for doc_id in range(6000):
        words = [f"plain{rng.randrange(300)}" for _ in range(12)]
        if doc_id % 2:
            words[rng.randrange(12)] = insults[doc_id // 2 % 60]
        rows.append((doc_id, " ".join(words)))
    docs = make_docs(rows)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic")
    model = toxicity.learn_toxicity(docs, labels, per_class=50)
    right = toxicity.score_toxicity(docs.where(toxicity.held_out()), model).selectExpr("avg(CAST(predicted = doc_id % 2 AS INT))")
    assert right.first()[0] > 0.95


def test_toxicity_is_flagged_by_the_threshold_of_the_language(make_docs):
    model = toxicity.fit(["plain"], [0], ["en"], 0.0)
    model.offset, model.thresholds = 0.0, {"de": 0.6, "fr": 0.2, "": 0.7}
    docs = make_docs([(1, "a", "en"), (2, "a", "de"), (3, "a", "fr"), (4, "a", None)])
    got = {r.doc_id: (r.score, r.predicted, r.flagged) for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {1: (0.5, 1, True), 2: (0.5, 1, False), 3: (0.5, 1, True), 4: (0.5, 1, False)}


def test_quality_counts_match_their_definitions(odd_docs):
    rows = odd_docs.select("doc_id", "text").limit(150)
    model = line_quality.fit([], [])
    got = {r.doc_id: r for r in line_quality.judge_documents(rows, model).collect()}
    for doc_id, text in rows.collect():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 3000 else None
        r = got[doc_id]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if counts is not None:
            covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
            assert r.n_repeat_words == len(covered)


def test_rates_reach_target_shares(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 3 else [0.2, 0.8]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint, p array<double>")
    rated = mixing.fit_rates(table, [0.8, 0.2])
    good, bad = rated.agg(*(F.sum(F.expr(f"rate * n_tokens * p[{k}]")) for k in (0, 1))).first()
    assert abs(good / (good + bad) - 0.8) < 0.02
    assert rated.where("rate < 0 OR rate > 1").count() == 0
    assert mixing.fit_rates(table.limit(0), [0.8, 0.2]).count() == 0


@pytest.mark.parametrize("n_languages", [3, 300])
def test_language_path_equals_all_paths(n_languages):
    """Viterbi labels against the best of all label sequences among the few languages that score at all."""
    rng = np.random.default_rng(6)
    likely = rng.choice(n_languages, 3, replace=False)
    counts = np.array([4, 0, 6, 1])
    scores = np.full((counts.sum(), n_languages), -1e4, np.float32)
    scores[:, likely] = rng.normal(0, 3, (counts.sum(), 3))
    labels, start = languages.best_path(scores, counts, 2.0), 0
    for count in counts:
        part = scores[start : start + count]

        def total(path, part=part):
            return part[np.arange(len(path)), list(path)].sum() - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(map(total, itertools.product(likely, repeat=int(count))))
        assert total(labels[start : start + count]) == pytest.approx(best)
        start += count
