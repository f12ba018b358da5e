"""What is known about a person when a stay begins, from the person's earlier stays.

One window per person would hand a placeholder person's whole history, a tenth
of all stays or more, to one task.  So time is cut into slices of a day: each
slice of a person is summed, running totals over the slices carry into the next
ones as one extra row, and the order of stays matters within a slice only.  The
window over a person's slices has a row per day, whatever the number of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.parsing import hours_between, lenient_timestamp

SLICE_SECONDS = 86_400


def prior_history(stays: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``stays`` that have an admittime, with ``prior_stays`` and ``hours_since_discharge``.

    Expects one row per stay, with subject_id, admittime and dischtime as text
    or times.  ``prior_stays`` counts the person's stays that began earlier.
    ``hours_since_discharge`` counts from the person's latest discharge before
    this admission, NULL without one; a discharge before its own admission is
    an error in the data and never counts.  Nothing after an admission changes its row.
    """
    micros = slice_seconds * 1_000_000
    begun, left = (F.unix_micros(lenient_timestamp(name)) for name in ("admittime", "dischtime"))
    none = F.lit(None).cast("bigint")
    stay = F.struct(*stays.columns)
    kept = stays.select("subject_id", stay.alias("stay"), begun.alias("begun"), left.alias("left")).where("begun IS NOT NULL")
    begins = kept.select("subject_id", F.col("begun").alias("at"), F.lit(1).cast("bigint").alias("stays"), none.alias("left"), "stay")
    ends = kept.where(F.col("left") >= F.col("begun")).select(
        "subject_id", F.col("left").alias("at"), F.lit(0).cast("bigint").alias("stays"), "left", F.lit(None).alias("stay")
    )
    events = begins.union(ends).withColumn("slice", F.floor(F.col("at") / micros))

    earlier = Window.partitionBy("subject_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = events.groupBy("subject_id", "slice").agg(F.sum("stays").alias("stays"), F.max("left").alias("left"))
    carried = totals.select(
        "subject_id",
        (F.col("slice") * micros - 1).alias("at"),
        F.sum("stays").over(earlier).alias("stays"),
        F.max("left").over(earlier).alias("left"),
        F.lit(None).alias("stay"),
        "slice",
    ).where("stays IS NOT NULL")

    before = Window.partitionBy("subject_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = events.union(carried).select(
        "stay", F.coalesce(F.sum("stays").over(before), F.lit(0)).alias("prior_stays"), F.max("left").over(before).alias("last")
    )
    since = hours_between(F.timestamp_micros("last"), lenient_timestamp("stay.admittime"))
    return known.where(F.col("stay").isNotNull()).select("stay.*", "prior_stays", since.alias("hours_since_discharge"))
