"""Feature, training, scoring and model-audit jobs: each takes (spark, data_dir).

The staged run is cohort -> features -> training, each stage reading the
stored table of the one before.  Feature vectors are prepared once for all
models of a job and released after the fits, which run as concurrent Spark
jobs; scores are stored before they are measured.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import classifiers as M
from cohortlens.operators import curves, fairness, mitigation, proxies, splits
from cohortlens.operators.cohort import GROUPS, build_cohort
from cohortlens.operators.features import category_index as index_categories
from cohortlens.operators.features import admission_recipe, feature_recipe, featurize, one_hot
from cohortlens.plans import inputs
from cohortlens.plans.cohort_jobs import admission_time_features, cohort_path, stored_cohort
from cohortlens.plans.score_audits import audit_table, strategy_long_report
from cohortlens.session import workspace
from cohortlens.sources.provenance import built_from, current_table, files_state, record_source
from cohortlens.sources.tables import read_table, write_json_report, write_table

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
CATEGORY_COLUMNS = ("admission_type", "insurance", "language", "marital_status", "race")


def features_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "features")


def featurize_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored cohort, write the feature table, log a five-row preview."""
    cohort = stored_cohort(spark, data_dir)
    state = files_state(spark, cohort_path(spark, data_dir))
    path = features_path(spark, data_dir)
    write_table(featurize(cohort), path)
    record_source(spark, path, state)
    stored = read_table(spark, path)
    for row in preview(stored).collect():
        log.info("feature row: %s", row.asDict())
    return stored


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table, built first when missing or older than the cohort."""
    stored_cohort(spark, data_dir)
    state = files_state(spark, cohort_path(spark, data_dir))
    stored = current_table(spark, features_path(spark, data_dir), state)
    return featurize_stage(spark, data_dir) if stored is None else stored


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from the inputs (not the stored copy)."""
    return featurize(build_cohort(inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir)))


def preview(table: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows by stay key, then group, label (NULL first) and vector."""
    return (
        table.orderBy(
            F.asc("hadm_id"), F.asc("gender"), F.asc_nulls_first("label"), F.asc("features")
        )
        .limit(n)
        .select("hadm_id", "gender", "label", "features")
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(features(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features(spark, data_dir)
    return splits.mark_split(rows, "hadm_id", TEST_FRACTION, SEED).select("hadm_id", "subject_id", "label", "is_test")


def split_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features(spark, data_dir)
    return splits.mark_split(rows, "subject_id", TEST_FRACTION, SEED).select("hadm_id", "subject_id", "label", "is_test")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_categories(inputs.admissions(spark, data_dir), CATEGORY_COLUMNS)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = inputs.admissions(spark, data_dir).select("hadm_id", "ingested_at", "admission_type", "insurance")
    index = index_categories(stays, ("admission_type", "insurance"))
    out = one_hot(one_hot(stays, index, "admission_type"), index, "insurance")
    return out.select(
        "hadm_id", "ingested_at", "admission_type_idx", "admission_type_enc", "insurance_idx", "insurance_enc"
    )


def _with_categoricals(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The categorical recipe, fitted on the whole cohort and saved, and the rows it gives."""
    cohort = build_cohort(
        inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir), carry=["admission_type", "insurance"]
    )
    recipe = feature_recipe(categorical=("admission_type", "insurance")).fit(cohort)
    recipe.write().overwrite().save(workspace(spark, data_dir, "recipes", "categorical"))
    return recipe, recipe.transform(cohort)


def featurize_with_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the categorical recipe on the whole cohort, save it, and return the vectors."""
    from pyspark.ml.functions import vector_to_array

    _, out = _with_categoricals(spark, data_dir)
    return out.select(
        "hadm_id", "subject_id", "gender", "label", "admission_type_idx", "insurance_idx",
        vector_to_array("features").alias("features"),
    )


def gender_proxy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well boosted trees tell a patient's gender from each model feature, and from all of them, on persons not seen before."""
    recipe, rows = _with_categoricals(spark, data_dir)
    path = workspace(spark, data_dir, "gender_proxies")
    marked = splits.mark_split(rows, "subject_id", TEST_FRACTION, SEED).select("gender", "features", "is_test")
    write_table(marked, f"{path}/rows")
    marked = read_table(spark, f"{path}/rows")
    # The vector holds one entry per admission type, one per insurance, the age band and the length of stay.
    types, insurances = (len(labels) for labels in recipe.stages[0].labelsArray)
    width = types + insurances
    feature_sets = {
        "admission_type": range(types), "insurance": range(types, width),
        "age_bucket": [width], "los_hours": [width + 1], "all": range(width + 2),
    }
    write_table(proxies.group_scores(marked, feature_sets), f"{path}/scores")
    areas = curves.areas(read_table(spark, f"{path}/scores"), ["feature_set"], score="probability")
    sizes = marked.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    names = sizes.select(F.explode(F.array(*map(F.lit, feature_sets))).alias("feature_set"), "n_train", "n_test")
    return names.join(areas, "feature_set", "left").select("feature_set", "n_train", "n_test", "auc")


# ---------------------------------------------------------------- training


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("label").isin(0, 1))


def training_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The labelled feature rows, stored once for all fits and scores of the job ``name``."""
    path = workspace(spark, data_dir, "training_rows", name)
    write_table(labelled(features(spark, data_dir)), path)
    return read_table(spark, path)


def fit_models(
    train: DataFrame,
    settings: Mapping[str, Mapping | None] | None = None,
    weight_col: str | None = None,
    parallelism: int = 3,
) -> dict[str, PipelineModel]:
    """Fit each named classifier on ``train``."""
    settings = settings if settings is not None else {name: None for name in M.MODEL_NAMES}
    jobs = {name: (name, params) for name, params in settings.items()}
    return M.fit_many(train, jobs, weight_col=weight_col, parallelism=parallelism)


def score_all(models: Mapping[str, PipelineModel], rows: DataFrame, keep: Iterable[str]) -> DataFrame:
    """All models' scores of ``rows`` stacked into one table with ``model_name``."""
    keep = list(keep)
    out = None
    for name, model in models.items():
        part = M.score(model, rows, name, keep)
        out = part if out is None else out.unionByName(part)
    return out


def _test_areas(scored: DataFrame, by: list[str]) -> DataFrame:
    return curves.areas(scored, by, score="probability")


def predictions_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "predictions")


def models_current(spark: SparkSession, data_dir: str) -> bool:
    """Whether the saved models and their predictions come from the stored features.

    The predictions are written last, so their record vouches for the models too.
    """
    stored_features(spark, data_dir)
    state = files_state(spark, features_path(spark, data_dir))
    return built_from(spark, predictions_path(spark, data_dir), state)


def train_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored features, fit the three models, save them and the test predictions."""
    rows = labelled(stored_features(spark, data_dir))
    state = files_state(spark, features_path(spark, data_dir))
    train, test = splits.split(rows, "hadm_id", TEST_FRACTION, SEED)
    models = fit_models(train)
    for name, model in models.items():
        model.write().overwrite().save(workspace(spark, data_dir, "models", name))
    keep = ["hadm_id", "subject_id", "gender", "age", "label", "los_hours"]
    preds_path = predictions_path(spark, data_dir)
    write_table(score_all(models, test, keep), preds_path, partition_by=["model_name"])
    record_source(spark, preds_path, state)
    preds = read_table(spark, preds_path)
    sizes = rows.agg(
        F.count_if(~splits.is_test("hadm_id", TEST_FRACTION, SEED)).alias("n_train"),
        F.count_if(splits.is_test("hadm_id", TEST_FRACTION, SEED)).alias("n_test"),
    ).first()
    areas = _test_areas(preds, ["model_name"])
    return areas.select(
        "model_name",
        F.lit(sizes["n_train"]).cast("bigint").alias("n_train"),
        F.lit(sizes["n_test"]).cast("bigint").alias("n_test"),
        "auc",
        "aupr",
    )


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, PipelineModel]:
    """The three models saved by ``train_stage``, trained first when missing or older than the features."""
    if not models_current(spark, data_dir):
        train_stage(spark, data_dir)
    return {n: PipelineModel.load(workspace(spark, data_dir, "models", n)) for n in M.MODEL_NAMES}


def score_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with each saved model; write the rows partitioned by model."""
    models = saved_models(spark, data_dir)
    rows = stored_features(spark, data_dir)
    keep = ["hadm_id", "subject_id", "gender", "age", "label", "los_hours"]
    path = workspace(spark, data_dir, "scored_admissions")
    write_table(score_all(models, rows, keep), path, partition_by=["model_name"])
    return read_table(spark, path).select(
        "model_name", "hadm_id", "subject_id", "gender", "label", "raw_score", "probability", "prediction"
    )


def _single_model_test_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = training_rows(spark, data_dir, name)
    train, test = splits.split(rows, "hadm_id", TEST_FRACTION, SEED)
    model = fit_models(train, {name: None})[name]
    model.write().overwrite().save(workspace(spark, data_dir, "models", f"{name}_alone"))
    return M.score(model, test, name, ["hadm_id", "subject_id", "gender", "age", "label", "los_hours"]).select(
        "hadm_id", "subject_id", "gender", "label", "probability", "prediction"
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model_test_scores(spark, data_dir, "random_forest")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model_test_scores(spark, data_dir, "gbt")


def _coefficients_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(M.coefficients(model), "term string, coefficient double")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized logistic regression on all labelled feature rows; saved with its recipe."""
    rows = labelled(features(spark, data_dir))
    model = fit_models(rows, {"logistic_regression": {"tol": 1e-6}})["logistic_regression"]
    model.write().overwrite().save(workspace(spark, data_dir, "models", "logistic_all_rows"))
    return _coefficients_table(spark, model)


def weighted_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on all labelled rows, each weighted by its reweighing cell."""
    rows = labelled(features(spark, data_dir))
    weighted = mitigation.attach_weights(rows, mitigation.reweighing_weights(rows))
    model = fit_models(weighted, {"logistic_regression": {"tol": 1e-6}}, weight_col="weight")["logistic_regression"]
    return _coefficients_table(spark, model)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mitigation.class_weights(features(spark, data_dir), "gender", underserved="F", boost=2.0)


def reweighing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mitigation.reweighing_weights(features(spark, data_dir), "gender")


def _weighted_training(spark: SparkSession, data_dir: str, weigh: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    rows = training_rows(spark, data_dir, name)
    train, test = splits.split(rows, "hadm_id", TEST_FRACTION, SEED)
    weighted = mitigation.attach_weights(train, weigh(train))
    models = fit_models(weighted, weight_col="weight")
    scored = score_all(models, test, ["hadm_id", "gender", "age", "label", "los_hours"])
    path = workspace(spark, data_dir, name)
    write_table(scored.withColumn("prediction", F.col("prediction").cast("int")), path)
    scored = read_table(spark, path)
    metrics = fairness.group_metrics(scored, ["model_name", "gender"])
    gaps = fairness.fairness_gaps(metrics, ["model_name"])
    return _test_areas(scored, ["model_name"]).join(gaps, "model_name").select(
        "model_name", "auc", "aupr", "equal_opportunity_gap"
    )


def class_weighted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weighted_training(spark, data_dir, lambda t: mitigation.class_weights(t, "gender", "F", 2.0), "class_weighted_scores")


def reweighed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weighted_training(spark, data_dir, lambda t: mitigation.reweighing_weights(t, "gender"), "reweighed_scores")


def mitigation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, per-group thresholds, class weights and reweighing on the same test rows.

    One hash draw splits rows into training, calibration and test parts;
    weights come from training rows, thresholds from calibration rows.
    """
    marked = splits.three_way(labelled(features(spark, data_dir)), "hadm_id", 0.2, 0.2, SEED)
    rows_path = workspace(spark, data_dir, "mitigation_rows")
    write_table(marked, rows_path, partition_by=["part"])
    train, calibration, test = (read_table(spark, rows_path).where(F.col("part") == part) for part in ("train", "calibration", "test"))
    weights = {
        "class_weights": mitigation.class_weights(train, "gender", "F", 2.0),
        "reweighing": mitigation.reweighing_weights(train, "gender"),
    }
    keep = ["hadm_id", "gender", "age", "label", "los_hours"]
    columns = ["model_name", "strategy", "part", "gender", "label", "score", F.col("prediction").cast("int").alias("prediction")]

    def scores(models: Mapping[str, PipelineModel], rows: DataFrame, strategy: str, part: str) -> DataFrame:
        table = score_all(models, rows, keep).withColumnRenamed("probability", "score")
        return table.withColumns({"strategy": F.lit(strategy), "part": F.lit(part)}).select(*columns)

    base = fit_models(train)
    parts = [scores(base, calibration, "baseline", "calibration"), scores(base, test, "baseline", "test")]
    for strategy, table in weights.items():
        models = fit_models(mitigation.attach_weights(train, table), weight_col="weight")
        parts.append(scores(models, test, strategy, "test"))
    scored_path = workspace(spark, data_dir, "mitigation_scores")
    write_table(reduce(DataFrame.unionByName, parts), scored_path, partition_by=["part"])
    scored = read_table(spark, scored_path)
    rules = mitigation.group_thresholds(scored.where("part = 'calibration'"), ["model_name"], "gender")
    tested = scored.where("part = 'test'").drop("part")
    mitigated = mitigation.apply_group_thresholds(tested.where("strategy = 'baseline'"), rules, ["model_name"], "gender")
    mitigated = mitigated.withColumns({"strategy": F.lit("group_thresholds"), "prediction": F.col("mitigated_prediction")})
    long = tested.unionByName(mitigated.select(*tested.columns))
    path = workspace(spark, data_dir, "mitigation_comparison")
    write_table(strategy_long_report(long, ["model_name"]), path)
    return read_table(spark, path)


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full run: cohort, features, split, three models, then the audit written as JSON."""
    rows = training_rows(spark, data_dir, "audit_report")
    train, test = splits.split(rows, "hadm_id", TEST_FRACTION, SEED)
    models = fit_models(train)
    scored = score_all(models, test, ["hadm_id", "gender", "age", "label", "los_hours"])
    scored = scored.withColumn("score", F.col("probability")).withColumn("prediction", F.col("prediction").cast("int"))
    path = workspace(spark, data_dir, "audit_predictions")
    write_table(scored, path, partition_by=["model_name"])
    report = audit_table(read_table(spark, path), ["model_name"])
    out = workspace(spark, data_dir, "audit_report")
    write_json_report(report, out)
    return report


def prospective_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, models fitted on all earlier years rank that year's admissions by risk.

    Only what is known at admission is a feature, and never gender.  Years
    whose earlier years lack one of the outcomes are left out.  The models of
    the latest year are saved with their recipe under ``models/prospective``.
    """
    rows_path = workspace(spark, data_dir, "admission_time_rows")
    rows = labelled(admission_time_features(spark, data_dir)).withColumn("year", F.year("admittime").cast("int"))
    # Rebalanced into files of a good size: each task of the many fits has enough rows to be worth starting.
    write_table(rows.hint("rebalance"), rows_path)
    rows = read_table(spark, rows_path)
    # One row per calendar year: the loop below is over years, not over data.
    outcomes = rows.groupBy("year").agg(F.count_if(F.col("label") == 0).alias("survived"), F.count_if(F.col("label") == 1).alias("died"))
    tested, parts, models = [], [], {}
    survived = died = 0
    for year in outcomes.orderBy("year").collect():
        if survived and died:
            models = M.fit_many(rows.where(F.col("year") < year["year"]), {name: (name, None) for name in M.MODEL_NAMES}, admission_recipe())
            parts.append(score_all(models, rows.where(F.col("year") == year["year"]), rows.columns))
            tested.append((year["year"], survived + died, year["survived"] + year["died"]))
        survived, died = survived + year["survived"], died + year["died"]
    sizes = spark.createDataFrame(tested, "year int, n_train bigint, n_test bigint")
    for name, model in models.items():
        model.write().overwrite().save(workspace(spark, data_dir, "models", "prospective", name))
    scores_path = workspace(spark, data_dir, "prospective_scores")
    none = rows.limit(0).select(F.lit("").alias("model_name"), "year", "gender", "label", F.lit(0.0).alias("probability"))
    write_table(reduce(DataFrame.unionByName, [part.select(*none.columns) for part in parts], none), scores_path)
    scored = read_table(spark, scores_path)
    keys = ["model_name", "year"]
    of_gender = curves.areas(scored, [*keys, "gender"], score="probability").groupBy(*keys).agg(
        *[F.max(F.when(F.col("gender") == value, F.col("auc"))).alias(f"auc_{value.lower()}") for value in GROUPS]
    )
    areas = curves.areas(scored, keys, score="probability")
    return areas.join(of_gender, keys).join(sizes, "year").select(
        "model_name", "year", "n_train", "n_test", "auc", "aupr", "auc_m", "auc_f"
    )


# ---------------------------------------------------------------- settings and folds


def _specs(spark: SparkSession, data_dir: str) -> list[tuple[int, str | None, dict | None]]:
    """The stored classifier settings (a small configuration table) as Python values."""
    out = []
    for r in inputs.model_specs(spark, data_dir).select("spec_id", "model_name", "params").collect():
        params = None
        if r["params"] is not None:
            try:
                loaded = json.loads(r["params"])
                params = loaded if isinstance(loaded, dict) else None
            except ValueError:
                params = None
            if params is None:
                log.warning("setting %s: params are no JSON object, defaults are used", r["spec_id"])
        out.append((int(r["spec_id"]), r["model_name"], params))
    return out


def _usable(spec_id: int, name: str, params: dict | None) -> dict:
    """Overrides the classifier accepts; unknown keys and unusable values are dropped."""
    known = M.known_params(name)
    kept = {}
    for k, v in (params or {}).items():
        try:
            if k not in known:
                raise ValueError("no such parameter")
            M.build_estimator(name, {k: v})
        except (TypeError, ValueError) as error:
            log.warning("setting %s: %s is left out: %s", spec_id, k, error)
        else:
            kept[k] = v
    return kept


def train_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir, "train_by_name")
    train, test = splits.split(rows, "hadm_id", TEST_FRACTION, SEED)
    specs = _specs(spark, data_dir)
    fitted = {sid: (name, _usable(sid, name, params)) for sid, name, params in specs if name in M.MODEL_NAMES}
    models = M.fit_many(train, fitted) if fitted else {}
    results = []
    aucs = {}
    if models:
        scored = None
        for sid, model in models.items():
            part = M.score(model, test, fitted[sid][0], ["hadm_id", "label", "los_hours", "age"]).withColumn(
                "spec_id", F.lit(sid).cast("bigint")
            )
            scored = part if scored is None else scored.unionByName(part)
        path = workspace(spark, data_dir, "scores_by_name")
        write_table(scored, path)
        scored = read_table(spark, path)
        aucs = {r["spec_id"]: r["auc"] for r in curves.areas(scored, ["spec_id"], score="probability").collect()}
    for sid, name, _ in specs:
        ok = sid in fitted
        results.append((sid, name, "fitted" if ok else "unknown_model", aucs.get(sid) if ok else None))
    return spark.createDataFrame(results, "spec_id bigint, model_name string, status string, test_auc double")


def _fold_scores(spark: SparkSession, data_dir: str, jobs: Mapping[str, tuple[str, dict | None]], name: str) -> DataFrame:
    """Out-of-fold scores of all labelled feature rows: each fold is scored by models fitted on the others.

    The rows are stored and prepared once for all folds, and the scores stored once for all that is measured on them.
    """
    marked = labelled(features(spark, data_dir)).withColumn("fold", splits.fold_of("hadm_id", FOLDS, SEED))
    rows_path = workspace(spark, data_dir, name, "rows")
    write_table(marked, rows_path, partition_by=["fold"])
    marked = read_table(spark, rows_path)
    keep = ["hadm_id", "label", "los_hours", "age", "fold"]
    parts = []
    for fold, models in M.fit_folds(marked, jobs).items():
        rows = marked.where(F.col("fold") == fold)
        parts += [M.score(model, rows, jobs[key][0], keep).withColumn("job", F.lit(key)) for key, model in models.items()]
    scores_path = workspace(spark, data_dir, name, "scores")
    write_table(reduce(DataFrame.unionByName, parts), scores_path)
    return read_table(spark, scores_path)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _fold_scores(spark, data_dir, {name: (name, None) for name in M.MODEL_NAMES}, "cross_validation_folds")
    keys = ["model_name", "fold"]
    sizes = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    areas = curves.areas(scored, keys, score="probability")
    path = workspace(spark, data_dir, "cross_validation")
    write_table(sizes.join(areas, keys).select("model_name", F.col("fold").cast("int").alias("fold"), "n_rows", "auc", "aupr"), path)
    return read_table(spark, path)


def tune_by_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = [(sid, name, _usable(sid, name, params)) for sid, name, params in _specs(spark, data_dir) if name in M.MODEL_NAMES]
    if not specs:
        return spark.createDataFrame([], "model_name string, n_specs bigint, best_spec_id bigint, mean_auc double")
    jobs = {str(sid): (name, params) for sid, name, params in specs}
    per_fold = curves.areas(_fold_scores(spark, data_dir, jobs, "tuning_folds"), ["job", "fold"], score="probability")
    names = spark.createDataFrame([(str(sid), name) for sid, name, _ in specs], "job string, model_name string")
    means = per_fold.groupBy("job").agg(F.avg("auc").alias("mean_auc")).join(names, "job")
    means = means.withColumn("spec_id", F.col("job").cast("bigint"))
    best = means.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_specs"),
        F.min_by("spec_id", F.struct(-F.col("mean_auc"), F.col("spec_id"))).alias("best_spec_id"),
        F.max("mean_auc").alias("mean_auc"),
    )
    return best.select("model_name", "n_specs", "best_spec_id", "mean_auc")
