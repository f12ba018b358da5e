"""Removed passages against a brute-force comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from cohortlens.llm import repeats
from cohortlens.llm.repeats import remove_repeats


def brute_force(rows, window=35):
    texts = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    seen = Counter(tuple(w[i : i + window]) for _, w in texts for i in range(len(w) - window + 1))
    out = []
    for doc_id, words in texts:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def test_matches_brute_force(make_docs):
    rng = random.Random(9)
    few, many = ["a", "b"], [f"w{i}" for i in range(300)] + ["é\xa0x", "\x85"]
    passages = [[rng.choice(words) for _ in range(n)] for words in (few, many) for n in (34, 35, 36, 60, 200)]
    passages.append(["again"] * 90)
    rows = [(-1, None), (-2, ""), (-3, " \t\n"), (-4, "one")]
    for doc_id in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choice(passages) if rng.random() < 0.4 else [rng.choice(many) for _ in range(rng.randrange(80))]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(500, rows[20][1]), (501, rows[20][1]), (502, " ".join(["again"] * 35)), (503, " ".join(["only"] * 36))]
    docs = make_docs(rows).selectExpr("*", "'x' AS hash", "1 AS n_words")
    got = sorted(tuple(r)[:4] for r in remove_repeats(docs).collect())
    assert got == brute_force(rows)


def test_no_rows(make_docs):
    assert remove_repeats(make_docs([]).limit(0)).count() == 0


def test_windows_with_one_hash_but_other_words_stay(make_docs, monkeypatch):
    """The first hash sees no difference between the words of both texts; the second one does."""

    def half_blind(words):
        first, second = word_hashes([word.lower() for word in words])[0], word_hashes(words)[1]
        return first, second

    word_hashes = repeats.word_hashes
    monkeypatch.setattr(repeats, "word_hashes", half_blind)
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (2, text.upper()), (3, "same " + " ".join(f"other{i}" for i in range(50)))]
    rows.append((4, rows[2][1]))
    got = {row.doc_id: row.n_removed for row in remove_repeats(make_docs(rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 51, 4: 51}
