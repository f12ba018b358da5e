"""Exact ROC and precision-recall curves and their areas, computed at scale.

The curve table has one point per distinct score per group, walked from the
highest score down, with the running counts of positives (tp) and negatives
(fp) at or above that score.  A window ordered over a whole group would send
every distinct score of a model to one task, so the running sums are taken in
two levels: scores are cut into ordered ranges, each range's totals are summed
into an offset (a table of at most groups x ranges rows), and the running sum
inside a range adds that offset.  Each window then holds one range only.

Areas from the curve table, with p, n the counts at a score and P, N totals:

* ``auc  = sum(n * (tp - p / 2)) / (P * N)`` (ties earn half credit)
* ``aupr = sum(p * (precision + previous precision) / 2) / P``, a trapezoid sum
  in which the first point is its own predecessor.

Only positives give 1.0 for both; only negatives give 0.0 for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_UNIT = 4096


def score_points(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(by, score, p, n) for rows labelled 0 or 1; other labels are left out."""
    y = F.col(label)
    return (
        scored.where(y.isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(*by, F.col(score).cast("double").alias("score"))
        .agg(F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n"))
    )


def curve_table(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "score",
    label: str = "label",
    ranges_per_unit: int = RANGES_PER_UNIT,
) -> DataFrame:
    """One row per (by, distinct score): p, n, running tp and fp, totals pos_total and neg_total.

    ``idx`` numbers the points of a group from 0 at the highest score, and
    ``points`` counts them.

    Ranges are ``floor(score * ranges_per_unit)``, which is monotone in the
    score, so the result is exact for any score scale; the parameter only
    sets how many scores share a window task.
    """
    by = list(by)
    pts = score_points(scored, by, score, label).withColumn(
        "__range", F.floor(F.col("score") * F.lit(float(ranges_per_unit)))
    )
    ranges = pts.groupBy(*by, "__range").agg(
        F.sum("p").alias("__rp"), F.sum("n").alias("__rn"), F.count(F.lit(1)).alias("__rk")
    )
    down = Window.partitionBy(*by).orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = ranges.select(
        *by,
        "__range",
        F.coalesce(F.sum("__rp").over(down), F.lit(0)).alias("__tp0"),
        F.coalesce(F.sum("__rn").over(down), F.lit(0)).alias("__fp0"),
        F.coalesce(F.sum("__rk").over(down), F.lit(0)).alias("__k0"),
        F.sum("__rk").over(whole).alias("points"),
        F.sum("__rp").over(whole).alias("pos_total"),
        F.sum("__rn").over(whole).alias("neg_total"),
    )
    inside = (
        Window.partitionBy(*by, "__range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = pts.join(offsets, [*by, "__range"], "inner")
    return joined.select(
        *by,
        "score",
        "p",
        "n",
        (F.col("__tp0") + F.sum("p").over(inside)).alias("tp"),
        (F.col("__fp0") + F.sum("n").over(inside)).alias("fp"),
        (F.col("__k0") + F.row_number().over(inside) - 1).alias("idx"),
        "points",
        "pos_total",
        "neg_total",
    )


def curve_areas(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """auc, aupr, positives and negatives per group from a curve table."""
    tp, fp, p, n = (F.col(c).cast("double") for c in ("tp", "fp", "p", "n"))
    precision = tp / (tp + fp)
    prev_tp, prev_fp = tp - p, fp - n
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    sums = curve.groupBy(*by).agg(
        F.sum(n * (tp - p / 2)).alias("__auc_num"),
        F.sum(p * (precision + prev_precision) / 2).alias("__pr_num"),
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("negatives"),
    )
    P, N = F.col("positives").cast("double"), F.col("negatives").cast("double")
    auc = (
        F.when((P > 0) & (N > 0), F.col("__auc_num") / (P * N))
        .when(P > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    aupr = F.when(P > 0, F.col("__pr_num") / P).otherwise(F.lit(0.0))
    return sums.select(*by, auc.alias("auc"), aupr.alias("aupr"), "positives", "negatives")


def areas(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score", label: str = "label") -> DataFrame:
    """Exact auc and aupr per group of a scored table."""
    return curve_areas(curve_table(scored, by, score, label), by)


def roc_curve(scored: DataFrame, by: Sequence[str] = ("model_name", "gender")) -> DataFrame:
    """The exact ROC point table: p, n, tp, fp, tpr and fpr per distinct score."""
    curve = curve_table(scored, by)
    P, N = F.col("pos_total").cast("double"), F.col("neg_total").cast("double")
    return curve.select(
        *by, "score", "p", "n", "tp", "fp",
        F.when(P > 0, F.col("tp") / P).otherwise(0.0).alias("tpr"),
        F.when(N > 0, F.col("fp") / N).otherwise(0.0).alias("fpr"),
    )


def binned_areas(
    scored: DataFrame, by: Sequence[str] = ("model_name",), bins: int = 1000, score: str = "score", label: str = "label"
) -> DataFrame:
    """Areas on a curve of at most ``bins`` points per group.

    Consecutive distinct scores, in descending order, are merged into chunks
    of ``ceil(points / bins)`` scores, and each chunk is one curve point whose
    counts are the chunk's sums.  This is how a down-sampling evaluator builds
    its curve; the areas are then taken exactly as for the full curve.
    """
    by = list(by)
    curve = curve_table(scored, by, score, label)
    size = F.ceil(F.col("points") / F.lit(float(bins)))
    chunks = curve.groupBy(*by, F.floor(F.col("idx") / size).alias("__chunk")).agg(
        F.sum("p").alias("p"),
        F.sum("n").alias("n"),
        F.max("tp").alias("tp"),
        F.max("fp").alias("fp"),
        F.first("pos_total").alias("pos_total"),
        F.first("neg_total").alias("neg_total"),
    )
    return curve_areas(chunks, by).select(*by, "auc", "aupr")
