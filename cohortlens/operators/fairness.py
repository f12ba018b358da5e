"""Group fairness metrics over a scored table, all as one-pass aggregations.

Everything starts from the confusion counts per group: a single ``groupBy``
with conditional counts, combined on the map side, so a metric over any
number of models, folds or strategies is one shuffle of a few rows per task.
Rates, gaps, tests and sweeps are column arithmetic on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rates import safe_rate

RATES = ("positive_rate", "tpr", "fpr", "precision")
GAP_NAMES = {
    "positive_rate": "demographic_parity_gap",
    "tpr": "equal_opportunity_gap",
    "fpr": "fpr_gap",
    "precision": "precision_gap",
}
# Two-sided 5% critical value of the standard normal distribution.
Z_CRITICAL = 1.959964


def confusion_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Aggregates n, pos, tp, fp, fn, tn and the predicted positives ``pp``."""
    y, p = F.col(label), F.col(prediction)
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("pos"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if(p == 1).alias("pp"),
        F.count(p).alias("n_pred"),
    ]


def confusion_counts(scored: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per ``by`` group: n, pos, tp, fp, fn, tn (plus helper columns pp, n_pred)."""
    return scored.groupBy(*by).agg(*confusion_aggs(label, prediction))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add positive_rate, tpr, fpr, precision, fnr and accuracy to confusion counts.

    A rate with an empty denominator is 0.0, so the counts travel beside it;
    positive_rate is NULL only when every prediction of the group is NULL.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        F.try_divide(F.col("pp").cast("double"), F.col("n_pred").cast("double")).alias("positive_rate"),
        safe_rate(tp, tp + fn).alias("tpr"),
        safe_rate(fp, fp + tn).alias("fpr"),
        safe_rate(tp, tp + fp).alias("precision"),
        safe_rate(fn, tp + fn).alias("fnr"),
        safe_rate(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def group_metrics(scored: DataFrame, by: Sequence[str] = ("model_name", "gender")) -> DataFrame:
    """Size, confusion cells and the four audit rates per group."""
    metrics = with_rates(confusion_counts(scored, by))
    return metrics.select(*by, "n", "tp", "fp", "fn", "tn", *RATES)


def group_error_rates(scored: DataFrame, model: str = "model_name", group: str = "gender") -> DataFrame:
    """fnr and accuracy per (model, group) and per model over all rows (group NULL)."""
    counts = scored.rollup(model, group).agg(*confusion_aggs()).where(F.col(model).isNotNull())
    return with_rates(counts).select(model, group, "tp", "fp", "fn", "tn", "fnr", "accuracy")


def _pair_value(metrics: DataFrame, group: str, value: str, member: str) -> Column:
    return F.max(F.when(F.col(group) == member, F.col(value)))


def fairness_gaps(
    metrics: DataFrame,
    by: Sequence[str] = ("model_name",),
    group: str = "gender",
    pair: tuple[str, str] = ("M", "F"),
    strict: bool = True,
) -> DataFrame:
    """Absolute gaps of the four rates between the two groups of ``pair``.

    Other groups are ignored.  With ``strict`` a missing group fails the job
    with an error naming it; otherwise its gaps are NULL.
    """
    a, b = pair
    has_a = F.max(F.when(F.col(group) == a, F.lit(1))).alias("__has_a")
    has_b = F.max(F.when(F.col(group) == b, F.lit(1))).alias("__has_b")
    aggs = [has_a, has_b]
    for rate in RATES:
        aggs.append(_pair_value(metrics, group, rate, a).alias(f"__{rate}_a"))
        aggs.append(_pair_value(metrics, group, rate, b).alias(f"__{rate}_b"))
    wide = metrics.groupBy(*by).agg(*aggs)
    gaps = [F.abs(F.col(f"__{r}_a") - F.col(f"__{r}_b")).alias(GAP_NAMES[r]) for r in RATES]
    if strict:
        check = (
            F.when(F.col("__has_a").isNull(), F.raise_error(F.lit(f"missing group {a!r} for fairness gaps")))
            .when(F.col("__has_b").isNull(), F.raise_error(F.lit(f"missing group {b!r} for fairness gaps")))
        )
        gaps = [
            F.when(check.isNull(), F.abs(F.col(f"__{r}_a") - F.col(f"__{r}_b"))).alias(GAP_NAMES[r])
            for r in RATES
        ]
    return wide.select(*by, *gaps)


def equalized_odds_gap(gaps: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """The larger of the true and false positive rate gaps of ``fairness_gaps``."""
    return gaps.select(*by, F.greatest("equal_opportunity_gap", "fpr_gap").alias("equalized_odds_gap"))


def calibration(scored: DataFrame, by: Sequence[str] = ("model_name", "gender")) -> DataFrame:
    """Observed outcome rate against mean score in ten equal score bins, for rows with label 0 or 1.

    Bin k holds scores from k / 10 up to the next bin; the outer bins also take scores outside [0, 1].
    """
    edges = [(F.col("score") >= k / 10).cast("int") for k in range(1, 10)]
    rows = scored.where(F.col("label").isin(0, 1)).withColumn("bin", sum(edges[1:], edges[0]))
    return rows.groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )


def pooled_z(x_a: Column, m_a: Column, x_b: Column, m_b: Column) -> Column:
    """Pooled two-proportion z statistic; NULL for an empty group or zero variance."""
    xa, ma, xb, mb = (c.cast("double") for c in (x_a, m_a, x_b, m_b))
    q = F.try_divide(xa + xb, ma + mb)
    var = q * (1 - q) * (F.try_divide(F.lit(1.0), ma) + F.try_divide(F.lit(1.0), mb))
    diff = F.try_divide(xa, ma) - F.try_divide(xb, mb)
    return F.when((ma > 0) & (mb > 0) & (var > 0), diff / F.sqrt(var))


def gap_significance(
    counts: DataFrame,
    by: Sequence[str] = ("model_name",),
    group: str = "gender",
    pair: tuple[str, str] = ("M", "F"),
    z_crit: float = Z_CRITICAL,
) -> DataFrame:
    """z test of each rate gap between the pair, one row per (model, metric).

    Successes and trials per metric: positive_rate pp of n, tpr tp of tp+fn,
    fpr fp of fp+tn, precision tp of tp+fp.  Rows are assumed independent.
    """
    a, b = pair
    parts = {
        "positive_rate": (F.col("pp"), F.col("n")),
        "tpr": (F.col("tp"), F.col("tp") + F.col("fn")),
        "fpr": (F.col("fp"), F.col("fp") + F.col("tn")),
        "precision": (F.col("tp"), F.col("tp") + F.col("fp")),
    }
    aggs = []
    for metric, (x, m) in parts.items():
        for tag, member in (("a", a), ("b", b)):
            aggs.append(F.sum(F.when(F.col(group) == member, x)).alias(f"x_{metric}_{tag}"))
            aggs.append(F.sum(F.when(F.col(group) == member, m)).alias(f"m_{metric}_{tag}"))
    wide = counts.groupBy(*by).agg(*aggs)
    rows = []
    for metric in parts:
        xa, ma = F.coalesce(F.col(f"x_{metric}_a"), F.lit(0)), F.coalesce(F.col(f"m_{metric}_a"), F.lit(0))
        xb, mb = F.coalesce(F.col(f"x_{metric}_b"), F.lit(0)), F.coalesce(F.col(f"m_{metric}_b"), F.lit(0))
        z = pooled_z(xa, ma, xb, mb)
        rows.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.try_divide(xa.cast("double"), ma.cast("double")).alias("p_m"),
                F.try_divide(xb.cast("double"), mb.cast("double")).alias("p_f"),
                z.alias("z"),
                F.coalesce(F.abs(z) > F.lit(z_crit), F.lit(False)).alias("significant"),
            )
        )
    return wide.select(*by, F.explode(F.array(*rows)).alias("t")).select(*by, "t.*")


def threshold_sweep(
    scored: DataFrame,
    by: Sequence[str] = ("model_name", "gender"),
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Group metrics at each threshold (default k/20 for k = 1..19).

    Each row is paired with the thresholds through an array column, so the
    sweep stays one aggregation with one row per (group, threshold).
    """
    ts = list(thresholds) if thresholds is not None else [k / 20 for k in range(1, 20)]
    swept = scored.select(*by, "label", "score", F.explode(F.array(*[F.lit(float(t)) for t in ts])).alias("threshold"))
    swept = swept.withColumn("prediction", F.when(F.col("score") > F.col("threshold"), 1).otherwise(0))
    metrics = with_rates(confusion_counts(swept, [*by, "threshold"]))
    return metrics.select(*by, "threshold", "n", *RATES)


def max_pairwise_gaps(
    metrics: DataFrame, group: str = "race", by: Sequence[str] = ("model_name",), min_n: int = 100
) -> DataFrame:
    """Per (model, rate) the widest gap between any two groups with ``n >= min_n``.

    The extremes come from ``max``/``min`` over (value, group) structs, so no
    pair of groups is ever formed.  Ties go to the group first in code-point
    order, NULL first of all.
    """
    big = metrics.where(F.col("n") >= min_n)
    long = big.select(
        *by,
        F.col(group).alias("__group"),
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("metric"), F.col(r).cast("double").alias("value")) for r in RATES])
        ).alias("t"),
    ).select(*by, "__group", "t.metric", "t.value")
    # Ties: NULL group first, then groups in code-point (UTF-8 byte) order.
    has = F.col("__group").isNotNull()
    high_key = F.struct((-F.col("value")).alias("v"), has.alias("h"), F.col("__group").alias("g"))
    low_key = F.struct(F.col("value").alias("v"), has.alias("h"), F.col("__group").alias("g"))
    return long.groupBy(*by, "metric").agg(
        (F.max("value") - F.min("value")).alias("max_gap"),
        F.min_by("__group", high_key).alias("high_group"),
        F.min_by("__group", low_key).alias("low_group"),
        F.count(F.lit(1)).alias("n_groups"),
    )
