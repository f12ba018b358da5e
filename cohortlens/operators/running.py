"""Running totals over a whole table in order, without sorting it in one task.

The order column is cut into slices.  Each slice is summed, the sums before a
slice carry over to it, and rows are ordered within their slice only.  The one
window over everything has a row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, at: str, value: str, width: int) -> DataFrame:
    """``at`` and ``to_date``: the sum of ``value`` over all rows up to and including each distinct ``at``.

    ``at`` is a whole number; a slice spans ``width`` of them.
    """
    points = rows.groupBy(at).agg(F.sum(value).alias("__value")).withColumn("__slice", F.floor(F.col(at) / width))
    slices = points.groupBy("__slice").agg(F.sum("__value").alias("__sum"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("__slice", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__slice").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return points.join(carried, "__slice").select(at, (F.col("__before") + F.sum("__value").over(within)).alias("to_date"))
