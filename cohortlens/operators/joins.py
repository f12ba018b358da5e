"""Equi-joins that stay balanced when one key holds a large share of the rows.

Admissions are skewed by person: a placeholder person for unidentified
arrivals can hold a tenth of all stays or more, and a sort-merge join sends all
of them to one task.  ``skew_split_join`` finds such hot keys with one cheap
aggregation over the key column, joins the cold keys with an ordinary shuffle
join, and splits each hot key into as many parts as its rows fill, replicating
only the hot keys' rows of the other side.  The result is exactly that of the
plain join.  ``join_small`` spares a large table its shuffle when the other
side is known to be small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "__part"
ROWS_PER_PART = 500_000
SMALL_ROWS = 10_000


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> dict:
    """Keys holding at least ``min_share`` of the non-NULL rows of ``df``, with their row counts.

    At most ``1 / min_share`` keys can pass, so what reaches the driver has a
    proven bound.  Both jobs read the key column alone, and the count per key is
    combined on the map side before the shuffle.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    total = keys.count()
    if total == 0:
        return {}
    threshold = max(2, int(total * min_share))
    counts = keys.groupBy(key).count().where(F.col("count") >= threshold)
    return {row[key]: row["count"] for row in counts.collect()}


def parts_of(hot: Mapping, key: str, rows_per_part: int) -> Column:
    """How many parts the rows of a hot key are split into: one for every ``rows_per_part`` rows begun."""
    parts = [F.lit(value) for found, rows in hot.items() for value in (found, -(-rows // rows_per_part))]
    return F.create_map(*parts)[F.col(key)]


def skew_split_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    hot: Mapping | None = None,
    min_share: float = 0.01,
    spread_by: list[str] | None = None,
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``key`` (inner, left_semi or left_anti) with hot keys split.

    ``hot`` maps the hot keys to their row counts; None finds them with
    ``hot_keys``.  Rows of a hot key are spread by a hash of ``spread_by``
    (default: all columns of ``large``), so a re-run task puts every row where
    it went before.  Naming a near-unique column keeps the hash from reading
    columns the query does not otherwise need.
    """
    if hot is None:
        hot = hot_keys(large, key, min_share=min_share)
    if not hot:
        return large.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(list(hot)), F.lit(False))
    cold = large.where(~is_hot).join(small.where(~is_hot), key, how)
    parts = parts_of(hot, key, rows_per_part)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in (spread_by or large.columns)]), parts)
    large_hot = large.where(is_hot).withColumn(PART, spread)
    small_hot = small.where(is_hot).withColumn(PART, F.explode(F.sequence(F.lit(0).cast("bigint"), parts.cast("bigint") - 1)))
    return cold.unionByName(large_hot.join(small_hot, [key, PART], how).drop(PART))


def join_small(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left", limit: int = SMALL_ROWS) -> DataFrame:
    """Join ``rows`` to ``lookup``, sending the lookup to every task if it has at most ``limit`` rows.

    So a large table is not shuffled by a column of few values.  A larger
    lookup is joined the ordinary way.
    """
    small = lookup.limit(limit + 1).count() <= limit
    return rows.join(F.broadcast(lookup) if small else lookup, list(on), how)
