"""What an audit would have reported at the end of each month, beside today's view of the same scores.

A version of a stay or of a score is in force from one month's end to another.
So each scored stay adds to the counts at one cutoff and leaves them at a later
one, and running sums over the months give every cutoff's counts.  Stays and
scores are joined once, however many months there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rates import safe_rate
from cohortlens.operators.scoring import predict

VIEWS = ("reported", "restated")
COUNTS = ("n", "tp", "fn")


def next_month(at: Column | str) -> Column:
    """The first month's start that is later than ``at``: the cutoff from which ``at`` is seen."""
    return F.add_months(F.trunc(at, "month"), 1)


def versions_in_force(rows: DataFrame, keys: Sequence[str], order: Sequence[str], prefix: str) -> DataFrame:
    """The versions that a cutoff sees, with the cutoffs ``<prefix>_from`` and ``<prefix>_to`` (excluded; NULL: still in force).

    ``order`` names the time of a version, then what breaks ties.  Only the last
    version before a cutoff is ever seen, so reloaded copies vanish first.
    """
    start, end = f"{prefix}_from", f"{prefix}_to"
    rest = [name for name in rows.columns if name not in keys and name not in order]
    latest = rows.groupBy(*keys, next_month(order[0]).alias(start)).agg(F.max(F.struct(*order, *rest)).alias("version"))
    following = F.lead(start).over(Window.partitionBy(*keys).orderBy(start))
    return latest.select(*keys, start, following.alias(end), "version.*")


def monthly_gaps(cohort: DataFrame, scores: DataFrame, models: DataFrame, last: Column) -> DataFrame:
    """Per model and cutoff, from the model's first: rows and recall gap between M and F in both views.

    ``cohort`` and ``scores`` hold versions in force (``stay_*`` and ``score_*``),
    ``models`` each model's ``first`` cutoff; ``last`` is the last cutoff.
    """
    usable = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    rows = cohort.join(usable, "hadm_id").withColumn("prediction", predict(F.col("score")))
    seen_from = F.greatest("stay_from", "score_from")
    seen_to = F.least("stay_to", "score_to")  # the earlier one; NULL only if both are
    current = F.col("stay_to").isNull()

    def change(view: str, cutoff: Column, sign: int, holds: Column) -> Column:
        step = F.struct(F.lit(view).alias("view"), cutoff.alias("cutoff"), F.lit(sign).alias("sign"))
        return F.when(holds & cutoff.isNotNull(), step)

    overlap = seen_to.isNull() | (seen_from < seen_to)
    steps = F.array_compact(F.array(
        change("reported", seen_from, 1, overlap), change("reported", seen_to, -1, overlap),
        change("restated", F.col("score_from"), 1, current), change("restated", F.col("score_to"), -1, current),
    ))
    died = F.col("label") == 1
    counted = {"n": F.lit(True), "tp": died & (F.col("prediction") == 1), "fn": died & (F.col("prediction") == 0)}
    changes = rows.select("model_name", "gender", F.explode(steps).alias("step"), *[c.alias(k) for k, c in counted.items()])
    cells = [(view, gender, count) for view in VIEWS for gender in ("M", "F") for count in COUNTS]
    sums = changes.groupBy("model_name", F.col("step.cutoff").alias("cutoff")).agg(*[
        F.sum(F.when((F.col("step.view") == v) & (F.col("gender") == g) & F.col(c), F.col("step.sign")).otherwise(0)).alias(f"{v}_{g}_{c}")
        for v, g, c in cells
    ])
    months = models.select("model_name", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("cutoff"))
    so_far = Window.partitionBy("model_name").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(sums, ["model_name", "cutoff"], "left").select(
        "model_name", "cutoff", *[F.coalesce(F.sum(f"{v}_{g}_{c}").over(so_far), F.lit(0)).alias(f"{v}_{g}_{c}") for v, g, c in cells]
    )

    def recall(view: str, gender: str) -> Column:
        n, tp, fn = (F.col(f"{view}_{gender}_{count}") for count in COUNTS)
        return F.when(n > 0, safe_rate(tp, tp + fn))

    out = []
    for view in VIEWS:
        out.append((F.col(f"{view}_M_n") + F.col(f"{view}_F_n")).alias(f"{view}_n"))
        out.append(F.abs(recall(view, "M") - recall(view, "F")).alias(f"{view}_gap"))
    return totals.select("model_name", "cutoff", *out)
