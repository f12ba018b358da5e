"""Fairness gaps with both groups given the same mix of cases.

If one group's patients are older or come as emergencies more often, its rates
differ even when the model treats equal patients equally.  Direct
standardisation removes that part: rates are taken within strata of like cases
and averaged with one set of weights for both groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rates import safe_rate
from cohortlens.operators.fairness import GAP_NAMES, RATES, confusion_counts, fairness_gaps, with_rates

#: Numerator and denominator of each rate in the confusion counts.
RATE_PARTS = {
    "positive_rate": (("pp",), ("n",)),
    "tpr": (("tp",), ("tp", "fn")),
    "fpr": (("fp",), ("fp", "tn")),
    "precision": (("tp",), ("tp", "fp")),
}


def adjusted_gaps(
    scored: DataFrame,
    strata: Sequence[str],
    by: Sequence[str] = ("model_name",),
    group: str = "gender",
    pair: tuple[str, str] = ("M", "F"),
) -> DataFrame:
    """Per (model, metric) the crude gap of ``pair`` and the gap with equal weights per stratum.

    A stratum counts if both groups have a rate in it, and weighs as many rows
    as the rate rests on in both.  ``covered`` is the share of those rows that
    lies in counted strata; without any, the adjusted values are NULL.  A
    missing group fails the job.  NULL is a stratum value of its own.
    """
    by, strata = list(by), list(strata)
    cells = confusion_counts(scored, [*by, *strata, group])
    sums = [F.sum(name).alias(name) for name in ("n", "tp", "fp", "fn", "tn", "pp", "n_pred")]
    crude = fairness_gaps(with_rates(cells.groupBy(*by, group).agg(*sums)), by, group, pair)
    crude = crude.select(
        *by, F.explode(F.array(*[F.struct(F.lit(r).alias("metric"), F.col(GAP_NAMES[r]).alias("crude_gap")) for r in RATES])).alias("t")
    ).select(*by, "t.*")

    parts = [
        F.struct(F.lit(rate).alias("metric"), sum(map(F.col, x)).alias("x"), sum(map(F.col, m)).alias("m"))
        for rate, (x, m) in RATE_PARTS.items()
    ]
    long = cells.where(F.col(group).isin(*pair)).select(*by, *strata, group, F.explode(F.array(*parts)).alias("t"))
    sides = [
        F.coalesce(F.sum(F.when(F.col(group) == member, F.col(f"t.{part}"))), F.lit(0)).alias(f"{part}_{side}")
        for side, member in zip("ab", pair) for part in "xm"
    ]
    strata_rates = long.groupBy(*by, *strata, F.col("t.metric").alias("metric")).agg(*sides)
    weight = (F.col("m_a") + F.col("m_b")).cast("double")
    counted = (F.col("m_a") > 0) & (F.col("m_b") > 0)
    kept = F.sum(F.when(counted, weight))
    means = [
        (F.sum(F.when(counted, weight * F.col(f"x_{side}") / F.col(f"m_{side}"))) / kept).alias(f"adjusted_{member.lower()}")
        for side, member in zip("ab", pair)
    ]
    adjusted = strata_rates.groupBy(*by, "metric").agg(
        *means, F.count_if(counted).alias("n_strata"), safe_rate(F.coalesce(kept, F.lit(0.0)), F.sum(weight)).alias("covered")
    )
    a, b = (f"adjusted_{member.lower()}" for member in pair)
    return crude.join(adjusted, [*by, "metric"]).select(
        *by, "metric", "crude_gap", a, b, F.abs(F.col(a) - F.col(b)).alias("adjusted_gap"), "n_strata", "covered"
    )
