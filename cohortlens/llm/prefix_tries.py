"""The trie of conversation prefixes: which turns many conversations begin with.

A node is a distinct sequence of first turns, a turn being its role and text;
the root has no turns, and every conversation is a member of it.  A node is
known by its depth and a 128-bit key of its turns, a running exclusive-or of
position-dependent turn ids, so the keys of all prefixes of a conversation come
from one scan, and long conversations can be cut anywhere.

Conversations are cut into segments of at most ``WIDTH`` turns and dealt to
range shards by what they hold.  A shard lays its segments out as a padded
matrix of turn ids, sorts the rows, marks where a column changes and carries the
marks to the right: a mark starts a node.  One ``reduceat`` per column adds up
all nodes of that depth.  Nodes at the edges of shards come out in parts, and
equal keys are added up once more.

Sums over whole subtrees need no walk by depth.  Each node belongs to the
smallest conversation that passes it, and the nodes of one conversation form a
chain down to its end.  So a subtree holds the whole chains of its members,
less what the chain of its own smallest member holds above it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.ranks import ranked
from cohortlens.llm.storage import stored

WIDTH = 64

_NODE = ["depth", "key_a", "key_b"]
_PARTS = "depth bigint, key_a bigint, key_b bigint, parent_a bigint, parent_b bigint, conv_id bigint, chars bigint, n_convs bigint"


class PrefixTrie(NamedTuple):
    """``nodes`` of the trie and, per conversation, the node where it ``ends``; both carry depth, key_a, key_b."""

    nodes: DataFrame
    ends: DataFrame


def segments(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Conversations cut into runs of at most ``WIDTH`` depths, the textless root first.

    Each has the key of all turns before it.  A conversation of any length is
    spread over many tasks.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"), F.length(text).alias("chars"),
    )
    said = stored(said, "turns")
    placed = ranked(said, ["conv_id"], ["turn", "role", "a", "b"])
    depth = (F.col("position") + 1).alias("depth")
    placed = placed.select(
        "conv_id", depth, F.xxhash64("a", "position").alias("a"), F.xxhash64("b", "position").alias("b"), "chars"
    )
    every = said.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"))
    zero = F.lit(0).cast("bigint")
    starts = every.distinct().select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), F.lit(0).alias("chars"))
    cut = starts.union(placed).groupBy("conv_id", F.floor(F.col("depth") / WIDTH).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("sum_a"), F.bit_xor("b").alias("sum_b"), F.max("depth").alias("last"),
    )
    cut = stored(cut, "segments")
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.select(
        "conv_id", "segment",
        *[F.coalesce(F.bit_xor(f"sum_{x}").over(earlier), zero).alias(f"before_{x}") for x in "ab"],
    )
    return cut.join(before.where("segment > 0"), ["conv_id", "segment"], "left").select(
        "conv_id", F.col("segment").cast("bigint").alias("segment"),
        *[F.coalesce(f"before_{x}", zero).alias(f"before_{x}") for x in "ab"],
        F.col("turns.a").alias("a"), F.col("turns.b").alias("b"), F.col("turns.chars").cast("array<bigint>").alias("chars"),
        "sum_a", "sum_b", "last",
    )


def node_parts(block: pa.RecordBatch, sums: Sequence[str] = ()) -> dict[str, np.ndarray]:
    """The nodes of one block of segments, with members counted and ``sums`` added up."""

    def column(name: str) -> np.ndarray:
        return block.column(name).to_numpy(zero_copy_only=False)

    lists = {name: block.column(name) for name in ("a", "b", "chars")}
    sizes = lists["a"].value_lengths().to_numpy(zero_copy_only=False)
    filled = np.arange(sizes.max()) < sizes[:, None]
    grids = {}
    for name, values in lists.items():
        grids[name] = np.zeros(filled.shape, np.int64)
        grids[name][filled] = values.flatten().to_numpy(zero_copy_only=False)
    heads = {name: column(name) for name in ("segment", "before_a", "before_b", "conv_id", *sums)}

    across = [grid[:, k] for k in range(filled.shape[1]) for grid in (filled, grids["a"], grids["b"])]
    order = np.lexsort([heads["conv_id"], *reversed(across), heads["before_b"], heads["before_a"], heads["segment"]])
    filled = filled[order]
    grids = {name: grid[order] for name, grid in grids.items()}
    heads = {name: values[order] for name, values in heads.items()}

    changed = np.ones(filled.shape, bool)
    changed[1:] = filled[1:] != filled[:-1]
    for name in "ab":
        changed[1:] |= grids[name][1:] != grids[name][:-1]
    for name in ("segment", "before_a", "before_b"):
        changed[1:, 0] |= heads[name][1:] != heads[name][:-1]
    starts = np.logical_or.accumulate(changed, axis=1)
    keys = {}
    for name in "ab":
        before = heads[f"before_{name}"][:, None]
        keys[name] = np.bitwise_xor.accumulate(np.hstack([before, grids[name]]), axis=1)

    parts: dict[str, list] = {name: [] for name in ("depth", "key_a", "key_b", "parent_a", "parent_b", "conv_id", "chars", "n_convs", *sums)}
    for depth in range(filled.shape[1]):
        rows = np.flatnonzero(filled[:, depth])
        first = np.flatnonzero(starts[rows, depth])
        at = rows[first]
        parts["depth"].append(heads["segment"][at] * WIDTH + depth)
        for name in "ab":
            parts[f"key_{name}"].append(keys[name][at, depth + 1])
            parts[f"parent_{name}"].append(keys[name][at, depth])
        parts["conv_id"].append(np.minimum.reduceat(heads["conv_id"][rows], first))
        parts["chars"].append(grids["chars"][at, depth])
        parts["n_convs"].append(np.diff(first, append=len(rows)))
        for name in sums:
            parts[name].append(np.add.reduceat(heads[name][rows], first))
    return {name: np.concatenate(values) for name, values in parts.items()}


def node_sums(shards: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """All nodes of the trie with their key, parent key, smallest member, members and ``sums``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(node_parts(batch, sums))

    parts = shards.drop("sum_a", "sum_b", "last").mapInArrow(run, _PARTS + "".join(f", {name} bigint" for name in sums))
    return parts.groupBy(*_NODE).agg(
        *[F.min(name).alias(name) for name in ("parent_a", "parent_b", "conv_id", "chars")],
        *[F.sum(name).alias(name) for name in ("n_convs", *sums)],
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns`` (conv_id, turn, role, text) and where each conversation ends in it.

    Nodes: conv_id (the smallest member, which with ``depth`` names the node),
    parent_conv_id, n_convs (members), n_children, n_leaves (nodes without
    children in the subtree) and saved_chars: characters that need not be read
    again in the subtree if each node's last text is read once for all members.

    Turns are in order of ``turn``, null first, and where that repeats by role.
    Null roles and texts count as empty; rows without a conv_id belong to no
    conversation.  ``conversations`` adds ids that may have no turns: they end
    at the root.  Without any conversation there are no nodes.  Other columns are ignored.
    """
    cut = segments(turns, conversations)
    shards = stored(cut.repartitionByRange("segment", "before_a", "before_b", "a", "conv_id"), "shards")
    found = stored(node_sums(shards), "nodes")
    inner = F.col("depth") > 0
    up = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")]
    children = found.where(inner).select(*up).groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = found.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = found.join(children, _NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
    nodes = stored(nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("chars")), "linked-nodes")

    chains = nodes.groupBy("conv_id").agg(
        F.sum("own").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves")
    )
    weighed = shards.join(chains, "conv_id", "left").fillna(0, ["saved", "leaves"])
    weighed = weighed.repartitionByRange("segment", "before_a", "before_b", "a", "conv_id")
    totals = node_sums(weighed, ["saved", "leaves"]).select(*_NODE, "saved", "leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("above", F.coalesce(F.sum("own").over(above), F.lit(0))).join(totals, _NODE)
    nodes = nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        (F.col("saved") - F.col("above")).alias("saved_chars"), "key_a", "key_b",
    )
    ends = shards.groupBy("conv_id").agg(
        F.max("last").alias("depth"), F.bit_xor("sum_a").alias("key_a"), F.bit_xor("sum_b").alias("key_b")
    )
    return PrefixTrie(nodes, ends)
