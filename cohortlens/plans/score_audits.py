"""Audits of stored model scores: each job takes (spark, data_dir) and returns a DataFrame.

The scored table joins every cohort stay (with the race of its admissions row)
to each model's current stored score, thresholded at 0.5.  Metrics, curves,
gaps, tests and mitigations all read that one table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import case_mix, curves, fairness, mitigation, resampling, restated, subgroups
from cohortlens.operators.cohort import ADMISSION_COLUMNS, build_cohort
from cohortlens.operators.features import age_bucket_column
from cohortlens.operators.joins import hot_keys
from cohortlens.operators.scoring import attach_scores
from cohortlens.operators.versions import latest_scores
from cohortlens.plans import inputs
from cohortlens.session import workspace
from cohortlens.sources import snapshots
from cohortlens.sources.tables import read_table, write_json_report, write_table

MODEL = "model_name"
#: Strategies that change the decision but not the scores.
RETHRESHOLDED = ("group_thresholds",)


def scored(spark: SparkSession, data_dir: str, threshold: float = 0.5, carry: Sequence[str] = ()) -> DataFrame:
    """Cohort rows joined to every model's current stored score, with 0/1 predictions.

    ``carry`` names admissions columns to keep besides race.
    """
    cohort = build_cohort(inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir), carry=["race", *carry])
    return attach_scores(cohort, inputs.risk_scores(spark, data_dir), threshold=threshold, carry=carry)


def stored_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table written once to the shared folder and read back.

    Reports that take several aggregations over the scored rows read this
    copy, so the joins behind it run once and the lineage is cut.
    """
    path = workspace(spark, data_dir, "scored", uuid.uuid4().hex[:12])
    write_table(scored(spark, data_dir), path)
    return read_table(spark, path)


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored scores into the current-scores table and return it."""
    path = workspace(spark, data_dir, "current_scores")
    return upsert_scores(inputs.risk_scores(spark, data_dir), path)


def upsert_scores(rows: DataFrame, path: str) -> DataFrame:
    """Merge ``rows`` into the current-scores table at ``path`` as a new version."""
    spark = rows.sparkSession
    current = snapshots.read_current(spark, path)
    merged = rows if current is None else current.unionByName(rows.select(*current.columns))
    snapshots.commit(latest_scores(merged), path)
    return snapshots.read_current(spark, path)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = fairness.confusion_counts(scored(spark, data_dir), [MODEL, "gender"])
    return counts.select(MODEL, "gender", "n", "pos", "tp", "fp", "fn", "tn")


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.group_metrics(scored(spark, data_dir), [MODEL, "gender"])


def race_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.group_metrics(scored(spark, data_dir), [MODEL, "race"])


def intersectional_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.group_metrics(scored(spark, data_dir), [MODEL, "gender", "race"])


def group_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.group_error_rates(scored(spark, data_dir), MODEL, "gender")


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = fairness.group_metrics(scored(spark, data_dir), [MODEL, "gender"])
    return fairness.fairness_gaps(metrics, [MODEL])


def equalized_odds_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.equalized_odds_gap(fairness_gaps(spark, data_dir), [MODEL])


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.calibration(scored(spark, data_dir), [MODEL, "gender"])


def case_mix_adjusted_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each M-versus-F gap before and after both genders are given one mix of ages and admission types."""
    rows = scored(spark, data_dir, carry=["admission_type"]).withColumn("age_bucket", age_bucket_column("age"))
    return case_mix.adjusted_gaps(rows, ["age_bucket", "admission_type"], [MODEL])


def subgroup_recall_scan(spark: SparkSession, data_dir: str, min_n: int = 100) -> DataFrame:
    """Deaths found and missed in every subgroup of at least ``min_n`` deaths.

    The counts per combination of attributes are written first: each level of
    the search reads them, and they are far fewer than the scored stays.
    """
    rows = scored(spark, data_dir, carry=["insurance", "admission_type"]).where("label = 1")
    cells = subgroups.recall_cells(rows.withColumn("age_bucket", age_bucket_column("age")), subgroups.ATTRIBUTES, [MODEL])
    path = workspace(spark, data_dir, "subgroup_cells")
    write_table(cells, path)
    return subgroups.recall_scan(read_table(spark, path), subgroups.ATTRIBUTES, [MODEL], min_n)


def max_pairwise_gaps(spark: SparkSession, data_dir: str, min_n: int = 100) -> DataFrame:
    metrics = fairness.group_metrics(scored(spark, data_dir), [MODEL, "race"])
    return fairness.max_pairwise_gaps(metrics, "race", [MODEL], min_n=min_n)


def gap_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored(spark, data_dir).withColumn("year", F.year("admittime").cast("int"))
    counts = fairness.confusion_counts(rows, [MODEL, "year", "gender"])
    metrics = fairness.with_rates(counts)
    gaps = fairness.fairness_gaps(metrics, [MODEL, "year"], strict=False)
    sizes = counts.groupBy(MODEL, "year").agg(F.sum("n").alias("n")).withColumnsRenamed(
        {MODEL: "__model", "year": "__year"}
    )
    # Stays without an admit time form the NULL year, so the keys match NULL-safely.
    on = (F.col("__model") == F.col(MODEL)) & F.col("__year").eqNullSafe(F.col("year"))
    return sizes.join(gaps, on, "inner").select(MODEL, "year", "n", *fairness.GAP_NAMES.values())


def audit_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each M-versus-F difference with a 95% confidence interval that takes persons, not stays, as independent."""
    rows = stored_scored(spark, data_dir)
    path = workspace(spark, data_dir, "person_cells")
    write_table(resampling.person_cells(rows), path)
    cells = read_table(spark, path)
    redrawn = resampling.differences(resampling.redraw_metrics(resampling.redraw_cells(cells), [MODEL, "redraw"]), [MODEL, "redraw"])
    errors = redrawn.groupBy(MODEL, "metric").agg(F.stddev("difference").alias("std_error"))
    areas = curves.areas(rows, [MODEL, "gender"]).select(MODEL, "gender", "auc")
    metrics = fairness.group_metrics(rows, [MODEL, "gender"]).join(areas, [MODEL, "gender"], "left")
    persons = cells.groupBy(MODEL).agg(F.count_distinct("subject_id").alias("persons"))
    margin = fairness.Z_CRITICAL * F.col("std_error")
    found = resampling.differences(metrics, [MODEL]).join(errors, [MODEL, "metric"], "left").join(persons, MODEL)
    return found.withColumn("std_error", F.when(F.col("difference").isNotNull(), F.col("std_error"))).select(
        MODEL, "metric", "persons", "difference", "std_error",
        (F.col("difference") - margin).alias("lower"), (F.col("difference") + margin).alias("upper"),
    )


def restated_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the recall gap as an audit would have reported it then, and as the outcomes known today give it."""
    loads = inputs.admissions(spark, data_dir).select(*ADMISSION_COLUMNS, "ingested_at")
    scores = inputs.risk_scores(spark, data_dir).select("hadm_id", MODEL, "scored_at", "score_id", "score")
    stays = restated.versions_in_force(loads, ["hadm_id"], ["ingested_at"], "stay")
    cohort = build_cohort(
        inputs.patients(spark, data_dir), stays, carry=["stay_from", "stay_to"], hot=hot_keys(loads, "subject_id")
    )
    versions = restated.versions_in_force(scores, ["hadm_id", MODEL], ["scored_at", "score_id"], "score")
    models = scores.groupBy(MODEL).agg(restated.next_month(F.min("scored_at")).alias("first"))
    times = scores.select("scored_at").union(loads.select("ingested_at"))
    last = times.agg(restated.next_month(F.max("scored_at")).alias("last")).scalar()
    return restated.monthly_gaps(cohort, versions, models, last)


def gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = fairness.confusion_counts(scored(spark, data_dir), [MODEL, "gender"])
    return fairness.gap_significance(counts, [MODEL])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.threshold_sweep(scored(spark, data_dir), [MODEL, "gender"])


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.areas(scored(spark, data_dir), [MODEL]).select(MODEL, "auc", "positives", "negatives")


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.areas(scored(spark, data_dir), [MODEL]).select(MODEL, "aupr")


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.binned_areas(scored(spark, data_dir), [MODEL], bins=1000)


def group_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.areas(scored(spark, data_dir), [MODEL, "gender"]).select(
        MODEL, "gender", "auc", "positives", "negatives"
    )


def group_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_curve(scored(spark, data_dir), [MODEL, "gender"])


def group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return mitigation.group_thresholds(scored(spark, data_dir), [MODEL], "gender")


def apply_group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-predict with per-group thresholds; writes the rows partitioned by model."""
    rows = stored_scored(spark, data_dir)
    rules = mitigation.group_thresholds(rows, [MODEL], "gender")
    out = mitigation.apply_group_thresholds(rows, rules, [MODEL], "gender").select(
        MODEL, "hadm_id", "gender", "label", "score",
        F.col("prediction").alias("baseline_prediction"), "mitigated_prediction",
    )
    path = workspace(spark, data_dir, "mitigated_predictions")
    write_table(out, path, partition_by=[MODEL])
    return read_table(spark, path).select(
        MODEL, "hadm_id", "gender", "label", "score", "baseline_prediction", "mitigated_prediction"
    )


def strategy_long_report(long: DataFrame, by: list[str]) -> DataFrame:
    """Per (by, strategy): auc, aupr, accuracy, the four gaps and changes from 'baseline'.

    ``long`` holds one row per (strategy, scored row) with ``strategy``,
    ``gender``, ``label``, ``score`` and ``prediction``, so every strategy is
    measured by the same aggregations.  Strategies in ``RETHRESHOLDED`` keep the
    baseline's scores, so they take its areas, which depend on scores alone.
    Areas are NULL for a model without rows labelled 0 or 1.
    """
    keys = [*by, "strategy"]
    counts = fairness.confusion_counts(long, [*keys, "gender"])
    gaps = fairness.fairness_gaps(fairness.with_rates(counts), keys)
    overall = fairness.with_rates(
        counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "tp", "fp", "fn", "tn", "pp", "n_pred")])
    ).select(*keys, "accuracy")
    area = curves.areas(long.where(~F.col("strategy").isin(*RETHRESHOLDED)), keys)
    area = area.select(*by, F.col("strategy").alias("scores"), "auc", "aupr")
    scores = F.when(F.col("strategy").isin(*RETHRESHOLDED), "baseline").otherwise(F.col("strategy"))
    report = overall.join(gaps, keys, "inner").withColumn("scores", scores).join(area, [*by, "scores"], "left")
    base = Window.partitionBy(*by)
    is_base = F.col("strategy") == "baseline"
    return report.select(
        *keys, "auc", "aupr", "accuracy", *fairness.GAP_NAMES.values(),
        (F.col("equal_opportunity_gap") - F.max(F.when(is_base, F.col("equal_opportunity_gap"))).over(base)).alias(
            "equal_opportunity_gap_change"
        ),
        (F.col("accuracy") - F.max(F.when(is_base, F.col("accuracy"))).over(base)).alias("accuracy_change"),
    )


def stack_strategies(rows: DataFrame, by: list[str], strategies: dict[str, str]) -> DataFrame:
    """One row per (strategy, row); ``strategies`` maps a name to its prediction column."""
    return rows.select(
        *by, "gender", "label", "score",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("strategy"), F.col(col).cast("int").alias("prediction"))
                      for name, col in strategies.items()])
        ).alias("s"),
    ).select(*by, "s.strategy", "gender", "label", "score", "s.prediction")


def threshold_mitigation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_scored(spark, data_dir)
    rules = mitigation.group_thresholds(rows, [MODEL], "gender")
    both = mitigation.apply_group_thresholds(rows, rules, [MODEL], "gender")
    long = stack_strategies(both, [MODEL], {"baseline": "prediction", "group_thresholds": "mitigated_prediction"})
    return strategy_long_report(long, [MODEL])


def audit_table(rows: DataFrame, by: list[str], group: str = "gender") -> DataFrame:
    """Per model: auc, aupr, per-group metrics as a map and the M-versus-F gaps as a struct.

    The areas are NULL for a model without rows labelled 0 or 1.
    """
    metrics = fairness.group_metrics(rows, [*by, group])
    per_group = metrics.groupBy(*by).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col(group),
                    F.struct("n", "positive_rate", "tpr", "fpr", "precision"),
                )
            )
        ).alias("per_group")
    )
    gaps = fairness.fairness_gaps(metrics, by, group)
    gap_struct = gaps.select(*by, F.struct(*fairness.GAP_NAMES.values()).alias("fairness_gaps"))
    area = curves.areas(rows, by).select(*by, "auc", "aupr")
    return per_group.join(gap_struct, by, "inner").join(area, by, "left").select(
        *by, "auc", "aupr", "per_group", "fairness_gaps"
    )


def audit_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored-score audit over the stored cohort table, also written as JSON."""
    from cohortlens.plans.cohort_jobs import stored_cohort

    rows = attach_scores(stored_cohort(spark, data_dir), inputs.risk_scores(spark, data_dir))
    path = workspace(spark, data_dir, "scored", uuid.uuid4().hex[:12])
    write_table(rows, path)
    report = audit_table(read_table(spark, path), [MODEL])
    path = workspace(spark, data_dir, "stored_score_report")
    write_json_report(report, path)
    return report
