"""The manifest against a plain recursive version, and its witnesses against the root."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import manifest as m


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root and, for each leaf, the text of all its siblings from the leaf up."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


def plain_leaf(row) -> str:
    values = [None if v is None else str(v) for v in row]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_equals_a_plain_tree(make_docs, block_levels):
    """Small blocks make several passes of block roots; nulls, empty texts and lone leaves are among the rows."""
    rows = [(i, f"text {i} é", "en") for i in range(3, 203)] + [(i, "", "de") for i in range(210, 219)]
    rows += [(1, None, None), (500, "x" * 100_000, "fr"), (-5, "Minus", "en")]
    docs = make_docs(rows)
    leaf = m.row_digest(*[F.col(c) for c in docs.columns])
    got = {r.doc_id: r for r in m.manifest(docs.withColumn("leaf", leaf), block_levels=block_levels).collect()}
    assert len(got) == len(rows)

    leaves = {r.doc_id: plain_leaf(r) for r in docs.collect()}
    subroots, proofs = {}, {}
    for lang in (None, "de", "en", "fr"):
        ids = sorted(r[0] for r in rows if r[2] == lang)
        subroots[lang], found = plain_tree([leaves[i] for i in ids])
        proofs |= dict(zip(ids, found))
    root, upper = plain_tree(list(subroots.values()))
    upper = dict(zip(subroots, upper))
    for doc_id, _, lang in rows:
        row = got[doc_id]
        assert (row.leaf, row.subroot, row.root) == (leaves[doc_id], subroots[lang], root)
        assert "".join(s.before + s.after for s in row.path) == proofs[doc_id] + upper[lang]


def test_only_changed_rows_fail(make_docs):
    rows = [(i, f"Text {i % 7}") for i in range(70)]
    docs = make_docs(rows)
    leaves = docs.withColumn("leaf", m.row_digest(F.col("doc_id"), F.col("text")))
    changed = m.row_digest(F.col("doc_id"), F.when(F.col("doc_id") % 10 == 0, F.lower("text")).otherwise(F.col("text")))
    fold = m.folded(changed, F.col("path"))
    bad = m.manifest(leaves).where(fold != F.col("root")).select("doc_id").collect()
    assert sorted(r.doc_id for r in bad) == list(range(0, 70, 10))


def test_repeated_rows_clashing_names_and_no_rows(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (1, "b")]).selectExpr("*", "5 AS total", "6 AS tree", "7 AS position")
    leaves = docs.withColumn("leaf", m.row_digest(F.col("doc_id"), F.col("text")))
    rows = m.manifest(leaves)
    assert rows.columns == [*leaves.columns, "subroot", "root", "path"]
    assert rows.where(m.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3
    assert m.manifest(leaves.limit(0)).count() == 0
