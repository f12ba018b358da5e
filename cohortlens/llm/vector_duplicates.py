"""Near-duplicate vectors by int8 tile products with exact answers.

Vectors are compared within their label.  Equal vectors are reduced to one
first.  The rest of a label is cut into tiles of bounded size, and each pair of
tiles is one task: unit vectors are rounded to whole numbers from -127 to 127,
their products come from one matrix product, and each vector's rounding error
bounds how far a product can be off.  Pairs below the threshold by more than
that are done, and so are pairs above it by more; only those between are
computed again in double precision.  The result is that of comparing all pairs
in double precision.

A task returns a count and one link for each vector, never its pairs, so
groups of near copies stay as small as their members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.storage import stored

SIMILARITY = 0.93
#: Numbers in a tile: 32,768 vectors of length 64.  Twice as many make half as many copies of each vector travel.
TILE = 2**21
#: Products held at once.
CELLS = 4_000_000

_KEY = ["label", "size", "hash_a", "hash_b"]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, the scale of each row and the length of its rounding error."""
    scale = (np.abs(units).max(1) / 127).astype(np.float32)
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    error = units - whole * scale[:, None].astype(float)
    return whole, scale, np.sqrt((error**2).sum(1)).astype(np.float32)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 rows: 1,000 columns at a time fit the whole numbers that float32 can hold."""
    parts = [a[:, k : k + 1000].astype(np.float32) @ b[:, k : k + 1000].astype(np.float32).T for k in range(0, a.shape[1], 1000)]
    return sum(parts[1:], parts[0])


def linked(a: np.ndarray, b: np.ndarray, similarity: float):
    """Yield (rows of a, rows of b) of all pairs with a cosine of at least ``similarity``, in blocks."""
    (whole_a, scale_a, error_a), (whole_b, scale_b, error_b) = quantised(a), quantised(b)
    step = max(1, CELLS // len(b))
    for start in range(0, len(a), step):
        rows = slice(start, start + step)
        about = whole_products(whole_a[rows], whole_b) * scale_a[rows, None] * scale_b
        # |u.v - u'.v'| <= |u| |v - v'| + |u - u'| |v'|, and |v'| <= 1 + |v - v'|; the rest is for float rounding.
        bound = error_b + error_a[rows, None] * (1 + error_b) + 1e-5
        i, j = np.nonzero(about >= similarity - bound)
        unsure = np.flatnonzero(about[i, j] < similarity + bound[i, j])
        keep = np.ones(len(i), bool)
        for some in np.array_split(unsure, 1 + len(unsure) * a.shape[1] // CELLS):
            keep[some] = (a[rows][i[some]] * b[j[some]]).sum(1) >= similarity
        yield i[keep] + start, j[keep]


def join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` with the groups of each linked pair (i, j) made one; a root is the smallest row of its group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def tile_links(ids: np.ndarray, copies: np.ndarray, in_a: np.ndarray, vectors: np.ndarray, same: bool, similarity: float) -> dict:
    """Linked vectors of two tiles (or within one): how many each is linked to, and one that joins its group."""
    units = unit_rows(vectors)
    order = np.argsort(~in_a, kind="stable")
    ids, copies, units = ids[order], copies[order], units[order]
    cut = len(ids) if same else int(in_a.sum())
    offset = 0 if same else cut
    root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    if cut and offset < len(ids):
        for i, j in linked(units[:cut], units[offset:], similarity):
            j = j + offset
            other = i != j
            i, j = i[other], j[other]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            if not same:
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            root = join_groups(root, i, j)
    found = links > 0
    return {"a": ids[found], "b": ids[root[found]], "links": links[found]}


def keyed(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding as doubles and the key that equal vectors share, null for vectors that cannot have links."""
    rows = vectors.select(
        "vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    numbers = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & numbers & F.exists("embedding", lambda x: x != 0)
    key = [F.col("label"), F.size("embedding"), F.xxhash64("embedding"), F.xxhash64(F.lit("second"), "embedding")]
    return rows.select("vec_id", "embedding", *[F.when(usable, value).alias(name) for name, value in zip(_KEY, key)])


def vector_groups(vectors: DataFrame, similarity: float = SIMILARITY, tile: int = TILE) -> DataFrame:
    """Per vector (vec_id, embedding, label) how many others it is linked to and its group.

    Columns: vec_id, n_links, component_id (the smallest vec_id that links
    lead to, its own included) and kept, true for the vector that gives the
    group its id.  A link joins two vectors of one label and one length with a
    cosine of at least ``similarity``, which must be below 1.  Vectors that are
    null, zero or hold null or non-finite numbers have no links, nor have those
    without a label.  Repeated rows are linked to each other.  Other columns are
    ignored, and a table without rows gives none.
    """
    rows = keyed(vectors)
    keys = stored(rows.drop("embedding"), "vector-keys")
    distinct = rows.where(F.col("label").isNotNull()).groupBy(*_KEY).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = stored(distinct, "distinct-vectors")

    sizes = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) * F.col("size") / tile).alias("tiles"))
    placed = distinct.join(sizes.where("tiles > 1"), ["label", "size"], "left").fillna(1, ["tiles"])
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")))
    tiled = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))).select(
        "label", "size", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"),
        "own", "id", "copies", "embedding",
    )

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        _, size, tile_a, tile_b = (value.as_py() for value in key)
        flat = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids, copies, own = (rows.column(name).to_numpy() for name in ("id", "copies", "own"))
        return pa.table(tile_links(ids, copies, own == tile_a, flat.reshape(-1, size), tile_a == tile_b, similarity))

    links = tiled.groupBy("label", "size", "tile_a", "tile_b").applyInArrow(run, "a bigint, b bigint, links bigint")
    links = stored(links, "vector-links")
    roots = components(links.select("a", "b"))
    smallest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    joined = roots.join(smallest, "root").select("id", "component_id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    decided = distinct.select(*_KEY, "id", "copies").join(counts, "id", "left").join(joined, "id", "left").select(
        *_KEY,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    # Stored, so that both sides are shuffled and very many copies of one vector can be split between tasks.
    known = keys.join(stored(decided, "vector-decisions"), _KEY).select("vec_id", "n_links", "component_id")
    alone = keys.where(F.col("label").isNull()).select("vec_id", F.lit(0).cast("bigint"), F.col("vec_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the whole ``embeddings`` table."""
    return vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
