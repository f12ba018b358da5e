"""What every training, scoring and report job promises, on the smallest tables.

Fitted models have no fixed outputs, so columns, row counts and the laws that
hold for any model are checked.
"""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cohortlens.operators import classifiers as M
from cohortlens.operators import curves
from cohortlens.plans import cohort_jobs, score_audits, training_jobs
from cohortlens.session import workspace

GAPS = ["demographic_parity_gap", "equal_opportunity_gap", "fpr_gap", "precision_gap"]
RATES = ["positive_rate", "tpr", "fpr", "precision"]


@pytest.fixture(scope="module")
def feature_rows(spark, tiny):
    return training_jobs.features(spark, tiny).cache()


@pytest.fixture(scope="module")
def test_rows(feature_rows):
    rows = training_jobs.labelled(feature_rows)
    return training_jobs.splits.split(rows, "hadm_id", 0.2, 42)[1].cache()


def assert_consistent(row, n: int) -> None:
    """An audit row: sizes add up, values are shares, gaps are those of the groups."""
    groups = row["per_group"]
    assert sum(g["n"] for g in groups.values()) == n
    assert all(0 <= g[rate] <= 1 for g in groups.values() for rate in RATES) and 0 <= row["auc"] <= 1 and 0 <= row["aupr"] <= 1
    for gap, rate in zip(GAPS, RATES):
        assert row["fairness_gaps"][gap] == pytest.approx(abs(groups["M"][rate] - groups["F"][rate]))


def read_json(path: str) -> dict:
    lines = [line for part in Path(path).glob("part-*") for line in part.read_text().splitlines()]
    return {row["model_name"]: row for row in map(json.loads, lines)}


@pytest.mark.parametrize("job", [training_jobs.train_forest, training_jobs.train_gbt])
def test_single_models(spark, tiny, test_rows, job):
    got = job(spark, tiny)
    assert got.columns == ["hadm_id", "subject_id", "gender", "label", "probability", "prediction"]
    got = got.join(test_rows.select("hadm_id", "age_bucket", "los_hours").distinct(), "hadm_id").cache()
    assert got.count() == test_rows.count()
    assert got.where("NOT probability BETWEEN 0 AND 1 OR prediction <> IF(probability > 0.5, 1, 0)").isEmpty()
    assert got.groupBy("age_bucket", "los_hours").agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()


def test_staged_training_and_scoring(spark, tiny, feature_rows, test_rows):
    sizes = {r.model_name: r for r in training_jobs.train_stage(spark, tiny).collect()}
    n = training_jobs.labelled(feature_rows).count()
    assert set(sizes) == set(M.MODEL_NAMES)
    for row in sizes.values():
        assert (row.n_test, row.n_train + row.n_test) == (test_rows.count(), n) and 0 <= row.auc <= 1 and 0 <= row.aupr <= 1

    scored = training_jobs.score_admissions(spark, tiny)
    assert scored.columns == ["model_name", "hadm_id", "subject_id", "gender", "label", "raw_score", "probability", "prediction"]
    pdf = scored.toPandas()
    assert pdf.groupby("model_name").size().to_dict() == dict.fromkeys(M.MODEL_NAMES, feature_rows.count())
    assert pdf.probability.between(0, 1).all() and ((pdf.probability > 0.5) == (pdf.prediction == 1)).all()
    for _, rows in pdf.groupby("model_name"):
        assert rows.sort_values(["raw_score", "probability"]).probability.is_monotonic_increasing
    columns = list(pdf.columns)
    again = training_jobs.score_admissions(spark, tiny).toPandas()
    assert again.sort_values(columns).reset_index(drop=True).equals(pdf.sort_values(columns).reset_index(drop=True))


def test_audit_of_new_models(spark, tiny, test_rows):
    report = training_jobs.audit_report(spark, tiny).collect()
    assert {r.model_name for r in report} == set(M.MODEL_NAMES)
    for row in report:
        assert_consistent(row, test_rows.count())
    written = read_json(workspace(spark, tiny, "audit_report"))
    assert {name: row["auc"] for name, row in written.items()} == {r.model_name: r.auc for r in report}


def test_audit_of_stored_scores(spark, tiny):
    sizes = {r.model_name: r["count"] for r in score_audits.scored(spark, tiny).groupBy("model_name").count().collect()}
    report = score_audits.audit_stored_scores(spark, tiny).collect()
    assert {r.model_name for r in report} == set(sizes)
    for row in report:
        assert_consistent(row, sizes[row.model_name])
    assert set(read_json(workspace(spark, tiny, "stored_score_report"))) == set(sizes)


def test_settings_by_name(spark, tiny):
    got = {r.spec_id: r for r in training_jobs.train_by_name(spark, tiny).collect()}
    specs = {r.spec_id: r.model_name for r in spark.read.parquet(f"{tiny}/model_specs.parquet").collect()}
    assert {i: r.model_name for i, r in got.items()} == specs
    for row in got.values():
        known = row.model_name in M.MODEL_NAMES
        assert row.status == ("fitted" if known else "unknown_model")
        assert 0 <= row.test_auc <= 1 if known else row.test_auc is None


@pytest.mark.parametrize("job", [training_jobs.class_weighted_training, training_jobs.reweighed_training])
def test_weighted_training(spark, tiny, job):
    got = job(spark, tiny)
    assert got.columns == ["model_name", "auc", "aupr", "equal_opportunity_gap"]
    rows = got.collect()
    assert sorted(r.model_name for r in rows) == sorted(M.MODEL_NAMES)
    assert all(0 <= value <= 1 for row in rows for value in row[1:])


def assert_strategies(rows, strategies, models) -> None:
    found = {(r.model_name, r.strategy): r for r in rows}
    assert len(found) == len(rows) and set(found) == {(m, s) for m in models for s in strategies}
    for (model, strategy), row in found.items():
        base = found[model, "baseline"]
        assert row.equal_opportunity_gap_change == row.equal_opportunity_gap - base.equal_opportunity_gap
        assert row.accuracy_change == row.accuracy - base.accuracy
        if strategy == "group_thresholds":
            assert (row.auc, row.aupr) == (base.auc, base.aupr)


def test_strategies_share_test_rows_and_areas(spark, tiny, sf001):
    stored = score_audits.threshold_mitigation_report(spark, sf001).collect()
    assert_strategies(stored, ["baseline", "group_thresholds"], {r.model_name for r in stored})
    compared = training_jobs.mitigation_comparison(spark, tiny).collect()
    assert_strategies(compared, ["baseline", "group_thresholds", "class_weights", "reweighing"], M.MODEL_NAMES)


def test_folds(spark, tiny, feature_rows):
    rows = training_jobs.cross_validation(spark, tiny).collect()
    n = training_jobs.labelled(feature_rows).count()
    assert sorted((r.model_name, r.fold) for r in rows) == sorted((m, k) for m in M.MODEL_NAMES for k in range(5))
    sizes = {(r.fold, r.n_rows) for r in rows}
    assert len(sizes) == 5 and sum(size for _, size in sizes) == n
    assert all(0 <= r.auc <= 1 and 0 <= r.aupr <= 1 for r in rows)


def test_tuning_picks_the_best_mean(spark, tiny, tmp_path):
    """Settings made up for the test: small models, two that tie and one that no classifier fits."""
    specs = [(1, "random_forest", '{"num_trees": 2, "max_depth": 2}'), (2, "random_forest", '{"num_trees": 2, "max_depth": 2}')]
    specs += [(3, "logistic_regression", None), (4, "svm", None)]
    for table in ("patients", "admissions"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{tiny}/{table}.parquet")
    spark.createDataFrame(specs, "spec_id bigint, model_name string, params string").write.parquet(f"{tmp_path}/model_specs.parquet")
    got = {r.model_name: r for r in training_jobs.tune_by_cross_validation(spark, str(tmp_path)).collect()}
    assert {name: (r.n_specs, r.best_spec_id) for name, r in got.items()} == {"random_forest": (2, 1), "logistic_regression": (1, 3)}
    assert all(0 <= r.mean_auc <= 1 for r in got.values())


def test_later_years_are_predicted_from_earlier_ones(spark, tiny):
    rows = sorted(training_jobs.prospective_validation(spark, tiny).collect())
    features = cohort_jobs.admission_time_features(spark, tiny).where("label IN (0, 1)")
    sizes = {r.year: r["count"] for r in features.groupBy(F.year("admittime").alias("year")).count().collect()}
    for name in M.MODEL_NAMES:
        mine = [r for r in rows if r.model_name == name]
        assert [r.year for r in mine] == sorted(sizes)[1:]
        for row in mine:
            assert (row.n_test, row.n_train) == (sizes[row.year], sum(n for year, n in sizes.items() if year < row.year))
            assert all(value is None or 0 <= value <= 1 for value in row[4:])
        model = PipelineModel.load(workspace(spark, tiny, "models", "prospective", name))
        latest = M.score(model, features.where(F.year("admittime") == max(sizes)), name, features.columns)
        auc = curves.areas(latest, score="probability").first().auc
        assert auc == pytest.approx(mine[-1].auc)


def test_vectors_with_categories(spark, tiny):
    cohort = cohort_jobs.cohort_with(spark, tiny, "admission_type", "insurance")
    got = training_jobs.featurize_with_categoricals(spark, tiny).toPandas()
    assert len(got) == cohort.where("los_hours IS NOT NULL").count()
    counts = {}
    for column in ("admission_type", "insurance"):
        counts[column] = cohort.where(F.col(column).isNotNull()).select(column).distinct().count()
    k, m = counts.values()
    for row in got.itertuples():
        for index, part in ((row.admission_type_idx, row.features[:k]), (row.insurance_idx, row.features[k : k + m])):
            assert list(part) == [float(i == index) for i in range(len(part))]
        assert len(row.features) == k + m + 2


def test_binned_areas_are_close(spark, sf001):
    binned = {r.model_name: r for r in score_audits.auc_binned(spark, sf001).collect()}
    exact = curves.areas(score_audits.scored(spark, sf001), ["model_name"]).collect()
    assert set(binned) == {r.model_name for r in exact}
    for row in exact:
        assert binned[row.model_name].auc == pytest.approx(row.auc, rel=0.01)
        assert binned[row.model_name].aupr == pytest.approx(row.aupr, rel=0.01)


def test_columns_and_length_profile(spark, tiny):
    found = cohort_jobs.required_columns(spark, tiny).collect()
    assert len(found) == 8 and all(r.present for r in found)
    profile = cohort_jobs.stay_length_profile(spark, tiny).collect()
    assert sum(r.stays for r in profile) == cohort_jobs.cohort_with(spark, tiny).where("los_hours IS NOT NULL").count()
    assert all(r.q1_los_hours <= r.median_los_hours <= r.q3_los_hours for r in profile)
