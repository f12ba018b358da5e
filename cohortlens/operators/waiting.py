"""Time spent in the emergency department, compared at equal crowding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.parsing import hours_between, lenient_timestamp
from cohortlens.operators.running import running_total

HOUR_MICROS = 3_600_000_000
#: How many levels of crowding one task puts in order.
LEVELS = 4096


def emergency_visits(stays: DataFrame) -> DataFrame:
    """``stays`` with a readable arrival and a later departure, with ``arrived``, ``left`` (microseconds) and ``wait`` (hours)."""
    arrived, left = lenient_timestamp("edregtime"), lenient_timestamp("edouttime")
    visits = stays.withColumns({
        "arrived": F.unix_micros(arrived), "left": F.unix_micros(left), "wait": hours_between(arrived, left),
    })
    return visits.where(F.col("left") > F.col("arrived"))


def with_crowding(visits: DataFrame) -> DataFrame:
    """``visits`` with ``crowding``: how many others were there when each arrived.

    Everyone who came up to then, less everyone who had left, less the visit
    itself.  No visit is compared with another.
    """
    changes = visits.select(F.explode(F.array(
        F.struct(F.col("arrived"), F.lit(1).alias("change")), F.struct(F.col("left").alias("arrived"), F.lit(-1).alias("change"))
    )).alias("c")).select("c.*")
    present = running_total(changes, "arrived", "change", HOUR_MICROS)
    return visits.join(present, "arrived").withColumn("crowding", F.col("to_date") - 1).drop("to_date")


def waits_by_crowding(rows: DataFrame, by: Sequence[str] = ("gender",), bands: int = 4) -> DataFrame:
    """Number of rows, mean crowding, and mean and exact median wait per band of crowding and group.

    Bands hold about equally many rows; rows of equal crowding share a band, so
    a band may be empty.
    """
    levels = rows.groupBy("crowding").agg(F.count(F.lit(1)).alias("here"))
    up_to = running_total(levels, "crowding", "here", LEVELS)
    # A sum over all levels: the number of rows, as one row.
    total = levels.agg(F.sum("here").alias("rows")).scalar()
    lower = F.col("to_date") - F.col("here")
    band = levels.join(up_to, "crowding").select("crowding", F.floor(bands * lower / total).cast("int").alias("band"))
    return rows.join(band, "crowding").groupBy("band", *by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("crowding").alias("mean_crowding"),
        F.avg("wait").alias("mean_wait"),
        F.percentile("wait", 0.5).alias("median_wait"),
    )
