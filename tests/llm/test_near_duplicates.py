"""Near-duplicate classes against brute force over all pairs, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.llm import near_duplicates as nd
from cohortlens.llm import storage


def brute_force(rows):
    """Components of exact Jaccard links, by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {()}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in sets}


def test_classes_match_brute_force(make_docs):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, doc_id = [], 0
    for group in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 60, 200, 900]))]
        for copy in range(30 if group == 0 else rng.choice([1, 1, 2, 5])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 12])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((doc_id, " ".join(words)))
            doc_id += 1
    rows += [(doc_id, None), (doc_id + 1, ""), (doc_id + 2, " \n"), (doc_id + 3, "one"), (doc_id + 4, "ONE ")]
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(make_docs(rows)).collect()}
    assert got == brute_force(rows)


def test_copies_that_repeat_lines_unequally(make_docs):
    rng = random.Random(8)
    rows = []
    for pair in range(80):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        copy = list(words)
        for place in (20, 50, 80):
            copy[place] = "changed"
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(copy[:150] + copy[150:] * 55))]
    expected = brute_force(rows)
    assert len(set(expected.values())) == 80
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(make_docs(rows)).collect()}
    assert got == expected


def test_signature_estimates_weighted_similarity():
    """Equal slots occur as often as the probability Jaccard similarity says."""
    ids = nd.mixed(np.arange(1, 31, dtype=np.uint64))
    a, b = np.ones(20), np.where(np.arange(20) < 10, 1.0, 3.0)
    text = np.repeat([0, 1], 20)
    both = np.concatenate([ids[:20], ids[10:30]])
    slots = nd.signatures(text, both, np.concatenate([a, b]), 2, 4096)
    expected = sum(
        1 / (sum(max(a[j] / a[i], (b[j - 10] if j >= 10 else 0) / b[i - 10]) for j in range(20)) + b[10:].sum() / b[i - 10])
        for i in range(10, 20)
    )
    assert abs((slots[0] == slots[1]).mean() - expected) < 0.03


def test_extra_columns_and_no_rows(make_docs):
    docs = make_docs([(1, "a b c d e f"), (2, "a b c d e f"), (3, "x")]).selectExpr("*", "1 AS kept", "2 AS class_id")
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0


def test_large_group_at_the_edge_of_similarity(make_docs):
    """Copies with few different changes each, at a similarity just under and over 0.8 from each other."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    changes = [(place, f"c{k}") for place in range(0, 300, 6) for k in range(2)]
    rows = []
    for doc_id in range(400):
        words = list(base)
        for place, word in rng.sample(changes, rng.choice([2, 5, 7, 8, 9, 12])):
            words[place] = word
        rows.append((doc_id, " ".join(words)))
    expected = brute_force(rows)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(make_docs(rows)).collect()}
    apart = sum(got[d] != expected[d] for d in got)
    assert len(set(expected.values())) > 20 and apart <= 0.1 * len(rows), apart
    every = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(make_docs(rows), pivots=None).collect()}
    assert every == expected


def test_few_pivots_lose_no_link(make_docs):
    """Made-up notices with changes; with one pivot a turn, many of their links are found only by comparing all pairs left."""
    rng = random.Random(6)
    notice = [f"n{i}" for i in range(300)]
    changes = [(place, f"c{k}") for place in range(0, 300, 6) for k in range(2)]
    rows = []
    for doc_id in range(300):
        words = list(notice)
        for place, word in rng.sample(changes, rng.choice([5, 8, 9, 12])):
            words[place] = word
        rows.append((doc_id, " ".join(words)))
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(make_docs(rows), pivots=1).collect()}
    assert got == brute_force(rows)


def test_texts_that_share_many_keys_meet_once(spark):
    """Three texts share five keys, two of them a sixth, and one text has a seventh alone."""
    rows = [(d, key) for d in (1, 2, 3) for key in range(5)] + [(1, 5), (2, 5), (3, 6)]
    kept = nd.different_groups(spark.createDataFrame(rows, "doc_id bigint, key bigint")).collect()
    assert sorted((r.key, r.doc_id) for r in kept) == [(0, 1), (0, 2), (0, 3), (5, 1), (5, 2)]


def test_quoted_passage_makes_few_comparisons(make_docs, monkeypatch):
    """Made-up texts, three quarters of them one passage: no two are linked, and a pair meets once, not once a shingle."""
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(160)]
    rows = [(d, " ".join([*passage, *(f"own{rng.randrange(10**9)}" for _ in range(27))])) for d in range(40)]
    seen, compare = [], nd.possible_pairs

    def counted(members, sets, similarity):
        seen.append(members.count())
        return compare(members, sets, similarity)

    monkeypatch.setattr(nd, "possible_pairs", counted)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(make_docs(rows)).collect()}
    assert got == brute_force(rows) == {d: d for d in range(40)}
    assert seen == [len(rows)]


def test_only_tables_that_the_result_reads_are_left(spark, make_docs):
    """Checked on a table with near copies, then all that is left is removed."""
    words = [f"w{i}" for i in range(100)]
    docs = make_docs([(1, " ".join(words)), (2, " ".join([*words, "x"])), (3, "other")])
    before = set(storage._made)
    rows = nd.near_duplicate_classes(docs)
    assert sorted(name.rsplit("-", 1)[0] for name in storage._made - before) == ["sketches", "text-classes"]
    assert {r.doc_id: r.class_id for r in rows.collect()} == {1: 1, 2: 1, 3: 3}
    storage.remove_all_stored(spark)
    assert not storage._made
