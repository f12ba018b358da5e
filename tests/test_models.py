"""Trained models have no fixed outputs, so they are checked by invariants.

Logistic regression is compared with an independent Newton solve; the trees
must beat chance on held-out rows, stay in [0, 1], give equal features equal
scores, and score identically after a save and reload.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortlens.operators import classifiers as M
from cohortlens.operators import curves, mitigation, splits
from cohortlens.operators.features import feature_recipe
from cohortlens.plans import training_jobs


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return training_jobs.labelled(training_jobs.features(spark, sf001)).cache()


def _newton(x, y, w):
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (y - p))
        hess = (x * (w * p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(hess, grad)
    return beta


def _design(pdf):
    x = np.column_stack([np.ones(len(pdf)), pdf["age_bucket"].to_numpy(float), pdf["los_hours"].to_numpy(float)])
    return x, pdf["label"].to_numpy(float)


def test_logistic_matches_newton(spark, sf001, rows):
    got = {r["term"]: r["coefficient"] for r in training_jobs.train_logistic(spark, sf001).collect()}
    x, y = _design(rows.select("age_bucket", "los_hours", "label").toPandas())
    want = _newton(x, y, np.ones(len(y)))
    for term, value in zip(["intercept", "age_bucket", "los_hours"], want):
        assert abs(got[term] - value) <= 1e-4 * max(1.0, abs(value)), term


def test_weighted_logistic_matches_newton(spark, sf001, rows):
    got = {r["term"]: r["coefficient"] for r in training_jobs.weighted_logistic_coefficients(spark, sf001).collect()}
    weighted = mitigation.attach_weights(rows, mitigation.reweighing_weights(rows))
    pdf = weighted.select("age_bucket", "los_hours", "label", "weight").toPandas()
    x, y = _design(pdf)
    want = _newton(x, y, pdf["weight"].to_numpy(float))
    for term, value in zip(["intercept", "age_bucket", "los_hours"], want):
        assert abs(got[term] - value) <= 1e-4 * max(1.0, abs(value)), term


@pytest.mark.parametrize("name", ["random_forest", "gbt"])
def test_trees_beat_chance_and_reload(spark, rows, name):
    train, test = splits.split(rows)
    params = {"num_trees": 20} if name == "random_forest" else {"max_iter": 10}
    model = M.fit(name, train, params)
    scored = M.score(model, test, name, ["hadm_id", "gender", "age", "label", "los_hours"])
    stats = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    auc = curves.areas(scored, ["model_name"], score="probability").first()["auc"]
    assert auc >= 0.6
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), name)
    model.write().overwrite().save(path)
    again = M.score(PipelineModel.load(path), test, name, ["hadm_id", "gender", "age", "label", "los_hours"])
    diff = scored.alias("a").join(again.alias("b"), ["hadm_id", "age", "los_hours", "label", "gender"]).where(
        F.col("a.probability") != F.col("b.probability")
    )
    assert diff.count() == 0
    same_features = scored.groupBy("age", "los_hours").agg(F.countDistinct("probability").alias("k"))
    assert same_features.where(F.col("k") > 1).count() == 0


def test_alike_rows_count_fully_and_train_trees_as_good(spark):
    """Made-up stays: the risk rises with the band and with the hours, which differ in every row."""
    made = spark.range(20_000).select(
        (F.col("id") % 5 * 15 + 20).alias("age"), (F.col("id") * 7919 % 20_000 / 37.0).alias("los_hours"), F.xxhash64("id").alias("draw")
    )
    risk = F.col("age") * 4 + F.col("los_hours")
    train = made.select("age", "los_hours", (F.pmod("draw", F.lit(1000)) < risk).cast("double").alias("label"))
    vectors = feature_recipe().fit(train).transform(train).select("features", "label").cache()
    grouped = M.alike_rows(vectors, ranges=100).cache()
    assert grouped.count() <= 5 * 100 * 2
    assert grouped.schema["features"].metadata == vectors.schema["features"].metadata

    def sizes(rows, n):
        band = vector_to_array("features")[0].alias("band")
        return {(r["band"], r["label"]): r["n"] for r in rows.groupBy(band, "label").agg(n.alias("n")).collect()}

    assert sizes(grouped, F.sum("weight")) == sizes(vectors, F.count("*"))
    data, weight = M.tree_rows(vectors, single_rows=1000)
    assert weight == "weight" and M.tree_rows(vectors)[1] is None

    def error(rows, column):
        """How far predictions are from the risk that the labels were drawn with."""
        x = vector_to_array("features")
        true = F.least(F.lit(1.0), ((x[0] * 15 + 20) * 4 + x[1]) / 1000)
        scored = M.build_estimator("gbt", {"max_iter": 20}, column).fit(rows).transform(vectors)
        return scored.agg(F.avg(F.abs(vector_to_array("probability")[1] - true))).first()[0]

    assert error(data, weight) < error(vectors, None) + 0.005


def _made_up_stays(spark, n, deaths):
    """Made-up stays in five folds; ``deaths`` of 1000 at most, more of them in longer stays."""
    made = spark.range(n).select(
        (F.col("id") % 5 * 15 + 20).alias("age"), (F.col("id") * 7919 % n / n * 100).alias("los_hours"),
        (F.col("id") % 7 % 5).cast("int").alias("fold"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("draw"),
    )
    return made.withColumn("label", (F.col("draw") < F.col("los_hours") / 100 * deaths).cast("int")).drop("draw").cache()


@pytest.mark.parametrize("single_rows", [0, 10**6])
def test_folds_are_fitted_on_all_other_folds(spark, single_rows):
    rows = _made_up_stays(spark, 5000, 600)
    jobs = {"lr": ("logistic_regression", None), "trees": ("gbt", {"max_iter": 2, "max_depth": 2})}
    folds = M.fit_folds(rows, jobs, single_rows=single_rows)
    assert sorted(folds) == list(range(5))
    for fold in (0, 3):
        alone = M.fit_many(rows.where(F.col("fold") != fold), jobs)
        found = M.coefficients(folds[fold]["lr"])
        assert found == [(term, pytest.approx(value, rel=1e-6)) for term, value in M.coefficients(alone["lr"])]
        old, new = (
            M.score(models["trees"], rows, "gbt", ["age", "los_hours"]).agg(F.avg("probability"), F.stddev("probability")).first()
            for models in (alone, folds[fold])
        )
        assert new == pytest.approx(old, abs=1e-3)


def test_forest_ranks_rows_where_no_leaf_has_a_majority_of_deaths(spark):
    rows = _made_up_stays(spark, 20_000, 200)
    model = M.fit_many(rows, {"forest": ("random_forest", {"num_trees": 5, "max_depth": 3})})["forest"]
    scored = M.score(model, rows, "random_forest", ["age", "los_hours", "label"])
    assert curves.areas(scored, score="probability").first()["auc"] >= 0.6
    short, long = (scored.where(hours).agg(F.avg("probability")).first()[0] for hours in ("los_hours < 20", "los_hours > 80"))
    assert short == pytest.approx(0.02, abs=0.02) and long == pytest.approx(0.18, abs=0.03)


@pytest.mark.parametrize("name", ["random_forest", "gbt"])
def test_trees_score_each_cell_between_their_cuts_once(spark, name):
    """Repeats stay, values on a cut too, and every score is that of the model itself."""
    rows = _made_up_stays(spark, 5000, 600)
    sizes = {"num_trees": 4} if name == "random_forest" else {"max_iter": 4}
    model = M.fit_many(rows, {"trees": (name, {**sizes, "max_depth": 4})})["trees"]
    cuts = [(20, float(cut), 0, 0) for cut in set(re.findall(r"feature 1 <= (\S+)\)", model.stages[-1].toDebugString))]
    assert cuts
    tested = rows.union(rows.where("fold = 1")).union(spark.createDataFrame(cuts, rows.schema))
    vectors = PipelineModel(model.stages[:-1]).transform(tested)
    assert vectors.select("features").distinct().count() > 1000

    def counted(scored):
        return Counter(map(str, scored.select("age", "los_hours", *scores).collect()))

    scores = ["prediction", *(["probability", "rawPrediction"] if name == "gbt" else [])]
    once = M.tree_scores(model.stages[-1], vectors)
    assert counted(once) == counted(model.transform(tested)) == counted(M.tree_scores(model.stages[-1], vectors, cells=3))
    assert "Join" in once._jdf.queryExecution().optimizedPlan().toString()


def test_unknown_model_name_raises():
    with pytest.raises(KeyError):
        M.build_estimator("svm")
    est = M.build_estimator("random_forest", {"num_trees": 7, "colour": "blue"})
    assert est.getNumTrees() == 7
    with pytest.raises(ValueError):
        M.build_estimator("random_forest", {"colour": "blue"}, strict=True)


def test_protected_column_is_never_a_feature():
    with pytest.raises(ValueError):
        feature_recipe(categorical=["gender"])
