"""Bias mitigations: per-group thresholds, class weights and reweighing.

* Per-group thresholds (a deterministic form of equalized opportunity, Hardt,
  Price and Srebro 2016): a group whose true positive rate falls below the
  best group's gets the highest observed score ``t`` at which ``score >= t``
  reaches that rate; other groups keep the baseline rule ``score > 0.5``.
* Class weights: ``N / (2 N_y)`` balances the classes; rows of an under-served
  group count ``boost`` times.
* Reweighing (Kamiran and Calders 2012): ``N_g N_y / (N N_gy)`` makes group
  and outcome independent in the weighted rows.

Weights and thresholds are small tables (one row per group and class) that
are learned from one set of rows and joined onto another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.curves import curve_table
from cohortlens.operators.fairness import group_metrics
from cohortlens.operators.joins import join_small

BASELINE_THRESHOLD = 0.5


def group_thresholds(
    scored: DataFrame,
    by: Sequence[str] = ("model_name",),
    group: str = "gender",
    target_tpr: float | None = None,
    baseline: float = BASELINE_THRESHOLD,
) -> DataFrame:
    """Per (model, group): target_tpr, rule ('gt' or 'ge'), threshold, tpr_before, tpr_after.

    Only rows labelled 0 or 1 are used.  ``target_tpr`` defaults to the best
    group's rate at the baseline rule.  Ties in score can lift a group past
    the target, so a gap may remain.
    """
    by = list(by)
    keys = [*by, group]
    labelled = scored.where(F.col("label").isin(0, 1)).withColumn(
        "prediction", (F.col("score") > F.lit(baseline)).cast("int")
    )
    metrics = group_metrics(labelled, keys).select(
        *keys, F.col("tpr").alias("tpr_before"), (F.col("tp") + F.col("fn")).alias("positives")
    )
    target = F.lit(float(target_tpr)) if target_tpr is not None else F.max("tpr_before").over(Window.partitionBy(*by))
    metrics = metrics.withColumn("target_tpr", target)
    lifts = metrics.where((F.col("tpr_before") < F.col("target_tpr")) & (F.col("positives") > 0))
    curve = curve_table(labelled, keys).join(lifts.select(*keys, "target_tpr"), keys, "inner")
    reach = curve.where(F.col("tp") / F.col("pos_total") >= F.col("target_tpr")).groupBy(*keys).agg(
        F.max("score").alias("__t"), F.max_by(F.col("tp") / F.col("pos_total"), F.col("score")).alias("__tpr_t")
    )
    out = metrics.join(reach, keys, "left")
    lifted = F.col("__t").isNotNull()
    return out.select(
        *keys,
        "target_tpr",
        F.when(lifted, F.lit("ge")).otherwise(F.lit("gt")).alias("rule"),
        F.when(lifted, F.col("__t")).otherwise(F.lit(float(baseline))).alias("threshold"),
        "tpr_before",
        F.when(lifted, F.col("__tpr_t")).otherwise(F.col("tpr_before")).alias("tpr_after"),
    )


def apply_group_thresholds(
    scored: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = ("model_name",),
    group: str = "gender",
    baseline: float = BASELINE_THRESHOLD,
) -> DataFrame:
    """Add ``mitigated_prediction`` from each row's group rule; rows without a rule keep the baseline."""
    keys = [*by, group]
    r = rules.select(*keys, F.col("rule").alias("__rule"), F.col("threshold").alias("__thr"))
    joined = join_small(scored, r, keys)
    s = F.col("score")
    passes = (
        F.when(F.col("__rule") == "ge", s >= F.col("__thr"))
        .when(F.col("__rule") == "gt", s > F.col("__thr"))
        .otherwise(s > F.lit(baseline))
    )
    return joined.withColumn("mitigated_prediction", passes.cast("int")).drop("__rule", "__thr")


def class_weights(
    rows: DataFrame, group: str = "gender", underserved: str = "F", boost: float = 2.0, label: str = "label"
) -> DataFrame:
    """(group, label, rows, weight): ``N / (2 N_y)``, times ``boost`` in the under-served group."""
    cells = rows.where(F.col(label).isin(0, 1)).groupBy(group, label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    per_label = Window.partitionBy(label)
    n = F.sum("rows").over(everything).cast("double")
    n_y = F.sum("rows").over(per_label).cast("double")
    base = n / (2 * n_y)
    factor = F.when(F.col(group) == underserved, F.lit(float(boost))).otherwise(F.lit(1.0))
    return cells.select(group, F.col(label).cast("int").alias(label), "rows", (base * factor).alias("weight"))


def reweighing_weights(rows: DataFrame, group: str = "gender", label: str = "label") -> DataFrame:
    """(group, label, rows, weight): ``N_g N_y / (N N_gy)`` per cell."""
    cells = rows.where(F.col(label).isin(0, 1)).groupBy(group, label).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy()).cast("double")
    n_g = F.sum("rows").over(Window.partitionBy(group)).cast("double")
    n_y = F.sum("rows").over(Window.partitionBy(label)).cast("double")
    weight = n_g * n_y / (n * F.col("rows").cast("double"))
    return cells.select(group, F.col(label).cast("int").alias(label), "rows", weight.alias("weight"))


def attach_weights(rows: DataFrame, weights: DataFrame, group: str = "gender", label: str = "label") -> DataFrame:
    """Add ``weight`` to labelled rows from a (group, label) weight table."""
    w = weights.select(group, label, "weight")
    return rows.where(F.col(label).isin(0, 1)).transform(join_small, w, [group, label], "inner")
