"""Survival after leaving hospital, with people who are still alive counted up to the last known day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_of(text: Column | str) -> Column:
    """The date that ``YYYY-MM-DD`` text names; NULL for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def follow_up(stays: DataFrame, patients: DataFrame, group: str = "gender") -> DataFrame:
    """Per person and group: ``day``, how many days they were followed, and whether they ``died`` then.

    Starts on the day of the first discharge and ends with the earliest recorded
    death or, without one, on the last day on which any death is recorded.
    Persons who died before they left, or left after that last day, are out.
    """
    deaths = patients.groupBy("subject_id").agg(F.min(day_of("dod")).alias("dod"))
    last = patients.agg(F.max(day_of("dod")).alias("last")).scalar()
    people = stays.where(F.col("dischtime").isNotNull()).groupBy("subject_id", group).agg(
        F.min("dischtime").cast("date").alias("start")
    )
    followed = people.join(deaths, "subject_id", "left").withColumn("last", last).where("start <= last")
    day = F.date_diff(F.coalesce("dod", "last"), "start")
    return followed.select("subject_id", group, day.alias("day"), F.col("dod").isNotNull().alias("died")).where("day >= 0")


def survival_curve(followed: DataFrame, group: str = "gender") -> DataFrame:
    """The Kaplan-Meier estimate: per group and day with a death, persons at risk, deaths and the share still alive.

    People are counted per day first, so the windows hold a row per day, not per person.
    """
    days = followed.groupBy(group, "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("died").alias("deaths"))
    onwards = Window.partitionBy(group).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.select(group, "day", F.sum("ended").over(onwards).alias("at_risk"), "deaths").where("deaths > 0")
    return at_risk.withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far))
