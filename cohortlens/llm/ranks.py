"""Positions of rows within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored


def ranked(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 by ``order`` within their group, and the ``total`` of the group.

    The table is cut into ranges of (group, order), so a group that holds most
    rows is spread over many tasks.  Rows are counted within their range; what
    earlier ranges of the same group hold is added.  Only groups that lie in
    several ranges need that, so the table of these sums has at most two rows
    per range, whatever the input.  NULL comes first; rows equal in ``order``
    get different positions in no set order.
    """
    cut = rows.repartitionByRange(*group, *order).withColumn("__range", F.spark_partition_id())
    cut = stored(cut, "ranges")
    counts = cut.groupBy(*group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    spread = counts.select(
        *[F.col(name).alias(f"__{name}") for name in group],
        F.col("__range").alias("__at"),
        F.sum("__n").over(before).alias("__before"),
        F.sum("__n").over(whole).alias("__all"),
        "__n",
    ).where("__all > __n")
    here = Window.partitionBy("__range", *group)
    local = cut.select(
        "*",
        (F.row_number().over(here.orderBy(*order)) - 1).alias("__local"),
        F.count(F.lit(1)).over(here).alias("__here"),
    )
    same = F.col("__range") == F.col("__at")
    for name in group:
        same = same & F.col(name).eqNullSafe(F.col(f"__{name}"))
    return local.join(F.broadcast(spread.drop("__n")), same, "left").select(
        *rows.columns,
        (F.col("__local") + F.coalesce("__before", F.lit(0))).cast("bigint").alias("position"),
        F.coalesce("__all", "__here").cast("bigint").alias("total"),
    )
