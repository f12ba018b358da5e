"""The scored-table layout that joins cohorts and models to the audits.

A scored table has one row per (model, cohort row): model_name, the stay key,
the protected attributes, label, a scalar ``score`` and a 0/1 ``prediction``.
It comes from stored scores (``attach_scores``) or from a fitted classifier
(``cohortlens.operators.classifiers``); every metric downstream reads it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.versions import latest_scores

SCORED_COLUMNS = (
    "model_name", "hadm_id", "subject_id", "gender", "race", "age", "admittime", "label",
    "los_hours", "score", "prediction",
)


def predict(score: F.Column, threshold: float = 0.5) -> F.Column:
    """1 when ``score > threshold``, else 0; a score exactly at the threshold is 0."""
    return F.when(score > F.lit(threshold), 1).otherwise(0).cast("int")


def positive_label(label: F.Column, positive: int = 1) -> F.Column:
    """Map labels to 1 for ``positive``, 0 for any other value, keeping NULL."""
    return F.when(label.isNull(), None).when(label == positive, 1).otherwise(0).cast("int")


def attach_scores(
    cohort: DataFrame, scores: DataFrame, threshold: float = 0.5, positive: int = 1, carry: Iterable[str] = ()
) -> DataFrame:
    """Join each cohort row to every model's current stored score and threshold it.

    Stored scores are first merged to one per (stay, model); a cohort row
    present k times gives k rows; scores of stays outside the cohort vanish;
    NULL and NaN scores are dropped.  With the default ``positive`` of 1 the
    label is passed through unchanged.  ``carry`` names further cohort columns to keep.
    """
    current = latest_scores(scores).select("hadm_id", "model_name", "score")
    current = current.where(F.col("score").isNotNull() & ~F.isnan("score"))
    label = F.col("label") if positive == 1 else positive_label(F.col("label"), positive)
    joined = cohort.join(current, "hadm_id", "inner")
    # Cohorts without the admissions row's race (a stored cohort) give NULL race.
    race = F.col("race") if "race" in cohort.columns else F.lit(None).cast("string").alias("race")
    return joined.select(
        "model_name", "hadm_id", "subject_id", "gender", race, "age", "admittime",
        label.alias("label"), "los_hours", "score",
        predict(F.col("score"), threshold).alias("prediction"),
        *carry,
    )
