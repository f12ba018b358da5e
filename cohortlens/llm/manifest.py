"""A Merkle manifest of a table: one root digest, and for every row the witness that proves it.

Rows are leaves of one tree per group (a language, say), and the roots of these
trees are the leaves of the tree of the whole table.  Every eight consecutive
nodes become one node above, the last run of a level fewer, until one is left.

Leaves are appended in order, in aligned blocks that Spark spreads over the
cluster.  An append completes subtrees; a complete subtree stays open for
witnesses until its run is full, and then each of its leaves learns the
siblings to its left and right.  The root of a block is a further append, to
the tree of block roots, and what it learns there extends the witness of every
leaf in the block.  So no task ever holds more than one block of a tree.

A witness lists, from the leaf up, the digests before and after the node in its
run.  ``folded`` computes the root that a leaf digest and a witness lead to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.ranks import ranked
from cohortlens.llm.storage import stored

RUN = 8
#: Levels that one block covers: 4 levels are 4,096 leaves.
BLOCK_LEVELS = 4

Step = tuple[str, str]
_PATH = "path array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 over all values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root digest that ``leaf`` leads to by its witness."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def digest_of(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class OpenSubtree:
    """Takes digests one by one; each subtree's leaves gain a step of their witness when its run completes."""

    def __init__(self, levels: int):
        self.paths: list[list[Step]] = []
        self.runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        self.paths.append([])
        self._add(0, (digest, len(self.paths) - 1, len(self.paths)))

    def close(self) -> str:
        """Complete the last runs, however short, and return the root."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._complete(level)
        return self.runs[-1][0][0]

    def _add(self, level: int, subtree: tuple[str, int, int]) -> None:
        self.runs[level].append(subtree)
        if level < len(self.runs) - 1 and len(self.runs[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            step = ("".join(digests[:k]), "".join(digests[k + 1 :]))
            for path in self.paths[first:end]:
                path.append(step)
        self._add(level + 1, (digest_of(digests), run[0][1], run[-1][2]))


def grown(block: pa.Table, levels: int) -> tuple[pa.Table, OpenSubtree, str]:
    """The nodes of a block in order, their witnesses and the root of the block.

    A block that is a whole tree is as high as its nodes need; one of several has all ``levels``.
    """
    block = block.sort_by("position")
    total = block.column("total")[0].as_py()
    while total <= RUN**levels and levels and RUN ** (levels - 1) >= total:
        levels -= 1
    subtree = OpenSubtree(levels)
    for digest in block.column("digest").to_pylist():
        subtree.append(digest)
    return block, subtree, subtree.close()


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block, to be appended to the next tree: tree, position, total, digest."""

    def run(key: tuple, block: pa.Table) -> pa.Table:
        total = block.column("total")[0].as_py()
        row = {"tree": [key[0].as_py()], "position": [key[1].as_py()], "total": [-(-total // RUN**levels)]}
        return pa.table(row | {"digest": [grown(block, levels)[2]]})

    slim = nodes.select("tree", "position", "total", "digest", _block(levels))
    return slim.groupBy("tree", "block").applyInArrow(run, "tree string, position bigint, total bigint, digest string")


def extended(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with subroot, root and path, given those of their blocks' roots in ``above``."""
    spark = nodes.sparkSession
    new = spark.createDataFrame([], f"subroot string, root string, {_PATH}").schema

    def run(block: pa.Table, root: pa.Table) -> pa.Table:
        block, subtree, _ = grown(block, levels)
        rest = [(step["before"], step["after"]) for step in root.column("path")[0].as_py()]
        steps = [step for path in subtree.paths for step in (*path, *rest)]
        ends = np.cumsum([0, *(len(path) + len(rest) for path in subtree.paths)])
        sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
        paths = pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays(sides, ["before", "after"]))
        for name in ("subroot", "root"):
            value = root.column(name)[0].as_py()
            block = block.append_column(name, pa.array([value] * len(block), pa.string()))
        return block.append_column("path", paths).drop_columns(["block"])

    left = nodes.select("*", _block(levels)).groupBy("tree", "block")
    right = above.groupBy("tree", "position")
    return left.cogroup(right).applyInArrow(run, StructType([*nodes.schema.fields, *new.fields]))


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / RUN**levels).cast("bigint").alias("block")


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each pass from the leaves up, and the root of each tree."""
    passes = [nodes]
    while True:
        roots = stored(block_roots(passes[-1], levels), "block-roots")
        if roots.where("total > 1").isEmpty():
            return passes, roots
        passes.append(roots)


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` (a ``leaf`` digest per row, and any other columns) with ``subroot``, ``root`` and ``path``.

    Trees hold their rows by ``order``, and the table's tree holds them by
    ``group``; null comes first in both.  Rows that repeat ``order`` are leaves
    of their own, placed by digest.  A table without rows gives none.
    Other columns are kept as they are; names with two leading underscores are reserved.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = leaves.select(
        tree.alias("__tree"), F.struct(*leaves.columns).alias("__row"), F.col(order).alias("__order"), F.col("leaf").alias("__leaf")
    )
    rows = ranked(stored(named, "leaves"), ["__tree"], ["__order", "__leaf"])
    rows = rows.select(F.col("__tree").alias("tree"), "position", "total", F.col("__leaf").alias("digest"), "__row")
    lower, subroots = _grow(stored(rows, "ranked-leaves"), block_levels)

    trees = ranked(subroots.select("tree", "digest"), [], ["tree"])
    trees = trees.select(F.lit("").alias("tree"), "position", "total", "digest", F.col("tree").alias("name"))
    upper, root = _grow(stored(trees, "trees"), block_levels)

    none = F.array().cast("array<struct<before: string, after: string>>")
    above = root.select("tree", "position", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("path"))
    for nodes in reversed(upper):
        above = extended(nodes, above, block_levels)
    above = above.select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("position"), F.col("digest").alias("subroot"), "root", "path"
    )
    for nodes in reversed(lower):
        above = extended(nodes, above, block_levels)
    return above.select("__row.*", "subroot", "root", "path")
