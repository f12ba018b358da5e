"""The three mortality classifiers, chosen by name, fitted and applied with Spark ML.

Each classifier is fitted together with the feature recipe as one Spark ML
``Pipeline``, so a saved model scores raw cohort rows.  Scoring turns the
model output into the scored-table layout: ``probability`` (class 1),
``raw_score`` (the raw margin or vote for class 1) and a 0/1 ``prediction``
that is 1 only when the probability exceeds 0.5.

The forest averages the death rates of its trees' leaves.  Trees of class votes
would merge neighbouring leaves that vote alike; where deaths are rare all leaves
do, and every row would get the same score.

Trees compare a feature with a few dozen cuts at most, so many rows are alike to
them.  ``alike_rows`` makes one weighted row of those, and fitting trees takes
about the same time however many rows there are.  ``tree_scores`` asks fitted
trees once for all rows that lie between the same cuts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.features import feature_recipe

# Default settings of each classifier, as snake_case parameter names.
DEFAULTS: dict[str, dict] = {
    "logistic_regression": {"max_iter": 100, "reg_param": 0.0, "elastic_net_param": 0.0},
    "random_forest": {"num_trees": 100, "max_depth": 8, "seed": 42},
    "gbt": {"max_iter": 50, "max_depth": 5, "step_size": 0.1, "seed": 42},
}
MODEL_NAMES = tuple(DEFAULTS)
TREES = ("random_forest", "gbt")

#: Trees are fitted on single rows up to this many, and on weighted ones beyond.
SINGLE_ROWS = 200_000
#: A feature with more distinct values than this is cut into as many ranges of about equally many rows.
RANGES = 5_000
#: Rows are looked up by the cuts around them if there are no more combinations than this.
CELLS = 100_000
#: Settings that only a forest of class votes has, or that mean something else to it.
FOREST_CLASS_SETTINGS = {"impurity", "min_info_gain", "thresholds", "probability_col", "raw_prediction_col"}
_CLASSES = {
    "logistic_regression": LogisticRegression,
    "random_forest": RandomForestClassifier,
    "gbt": GBTClassifier,
}


def _camel(key: str) -> str:
    head, *rest = key.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def known_params(name: str) -> set[str]:
    """The snake_case parameter names the classifier accepts."""
    est = _CLASSES[name]()
    return {re.sub(r"(?<!^)(?=[A-Z])", "_", p.name).lower() for p in est.params}


def build_estimator(
    name: str, params: Mapping | None = None, weight_col: str | None = None, strict: bool = False
):
    """The named classifier with its defaults, overridden by ``params``.

    Any name other than the three known ones raises ``KeyError``.  Keys the
    classifier does not have are ignored, or raise ``ValueError`` with
    ``strict``; a value of the wrong type for a known key also raises.
    """
    if name not in _CLASSES:
        raise KeyError(f"unknown model {name!r}; expected one of {sorted(_CLASSES)}")
    settings = {**DEFAULTS[name], **dict(params or {})}
    if name == "random_forest" and not FOREST_CLASS_SETTINGS & set(settings):
        est = RandomForestRegressor(featuresCol="features", labelCol="label", featureSubsetStrategy="sqrt")
    else:
        est = _CLASSES[name](featuresCol="features", labelCol="label")
    for key, value in settings.items():
        camel = _camel(str(key))
        if not est.hasParam(camel):
            if strict:
                raise ValueError(f"{name} has no parameter {key!r}")
            continue
        est.set(est.getParam(camel), value)
    if weight_col:
        est.set(est.getParam("weightCol"), weight_col)
    return est


def build_pipeline(
    name: str,
    params: Mapping | None = None,
    weight_col: str | None = None,
    categorical: Sequence[str] = (),
    strict: bool = False,
) -> Pipeline:
    """Feature recipe followed by the named classifier, fitted as one unit."""
    recipe = feature_recipe(categorical)
    return Pipeline(stages=[*recipe.getStages(), build_estimator(name, params, weight_col, strict)])


def fit(
    name: str,
    train: DataFrame,
    params: Mapping | None = None,
    weight_col: str | None = None,
    categorical: Sequence[str] = (),
) -> PipelineModel:
    """Fit the named classifier on rows labelled 0 or 1."""
    rows = (
        train.drop("features", "age_bucket")
        .where(F.col("label").isin(0, 1))
        .withColumn("label", F.col("label").cast("double"))
    )
    return build_pipeline(name, params, weight_col, categorical).fit(rows)


def alike_rows(vectors: DataFrame, weight_col: str | None = None, ranges: int = RANGES, by: Sequence[str] = ()) -> DataFrame:
    """One row for all with the same label and features: ``features``, ``label`` and ``weight``, their number or summed weight.

    Every row counts.  Features with more than ``ranges`` distinct values count
    as the same within a range, which is far narrower than the distance
    between the cuts that trees try, and take its smallest value.  Rows that
    differ in a column named in ``by`` stay apart and keep it.
    """
    values, about = vector_to_array("features"), vectors.schema["features"].metadata
    names = [f"x{i}" for i in range(vectors.select(F.size(values)).first()[0])]
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    rows = vectors.select("label", weight.alias("weight"), *by, *[values[i].alias(name) for i, name in enumerate(names)])
    distinct = rows.agg(*[F.approx_count_distinct(name).alias(name) for name in names]).first()
    wide = [name for name in names if distinct[name] > ranges]
    if wide:
        found = [sorted(set(edges)) for edges in rows.approxQuantile(wide, [k / ranges for k in range(ranges)], 0.5 / ranges)]
        cuts = [[-float("inf"), *edges, float("inf")] for edges in found]
        rows = Bucketizer(splitsArray=cuts, inputCols=wide, outputCols=[f"{name}_range" for name in wide]).transform(rows)
        # The first edge is the smallest value of all, so no row lies in the range before it.
        places = {name: F.col(f"{name}_range").cast("int") - 1 for name in wide}
        rows = rows.withColumns({name: F.get(F.lit(np.array(edges)), places[name]) for name, edges in zip(wide, found)})
    groups = rows.groupBy("label", *by, *names).agg(F.sum("weight").alias("weight"))
    return groups.select(array_to_vector(F.array(*names)).alias("features", metadata=about), "label", *by, "weight")


def tree_rows(vectors: DataFrame, weight_col: str | None = None, single_rows: int = SINGLE_ROWS) -> tuple[DataFrame, str | None]:
    """What to fit trees on, and its weight column: ``vectors``, or alike rows as one if there are many."""
    if vectors.count() <= single_rows:
        return vectors, weight_col
    # A fit runs hundreds of short jobs on these few rows, so they need no more tasks than can run at once.
    return alike_rows(vectors, weight_col).coalesce(vectors.sparkSession.sparkContext.defaultParallelism), "weight"


def fit_many(
    train: DataFrame,
    jobs: Mapping[object, tuple[str, Mapping | None]],
    recipe: Pipeline | None = None,
    weight_col: str | None = None,
    parallelism: int = 3,
) -> dict:
    """Fit several classifiers, as concurrent Spark jobs, on vectors that are prepared once.

    ``jobs`` maps a key to a classifier name and its overrides.  ``recipe``
    (default: ``feature_recipe``) is fitted on rows labelled 0 or 1, and its
    output is kept for all fits and released in any case.  Every result is the
    recipe with its classifier, so it scores raw rows.  Trees are fitted on
    ``tree_rows``, unless a setting counts the rows of a node.
    """
    rows = train.drop("features").where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))
    if recipe is None:
        recipe, rows = feature_recipe(), rows.drop("age_bucket")
    columns = ["features", "label", *([weight_col] if weight_col else [])]
    fitted = recipe.fit(rows)
    vectors = fitted.transform(rows).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    grouped = vectors

    def run(job: tuple[str, Mapping | None]) -> PipelineModel:
        name, params = job
        data, weight = (grouped, grouped_weight) if _of_alike_rows(*job) else (vectors, weight_col)
        return PipelineModel([*fitted.stages, build_estimator(name, params, weight).fit(data)])

    try:
        if any(_of_alike_rows(*job) for job in jobs.values()):
            grouped, grouped_weight = tree_rows(vectors, weight_col)
            grouped.persist(StorageLevel.MEMORY_AND_DISK)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return dict(zip(jobs, pool.map(run, jobs.values())))
    finally:
        grouped.unpersist()
        vectors.unpersist()


def _of_alike_rows(name: str, params: Mapping | None) -> bool:
    """Whether one weighted row can stand for several in a fit with these settings."""
    return name in TREES and "min_instances_per_node" not in (params or {})


def fit_folds(
    rows: DataFrame,
    jobs: Mapping[object, tuple[str, Mapping | None]],
    fold: str = "fold",
    parallelism: int = 6,
    single_rows: int = SINGLE_ROWS,
) -> dict[int, dict]:
    """For each value of ``fold``, the classifiers of ``jobs`` fitted on the rows of all other folds.

    As ``fit_many`` with the default recipe, which learns nothing from the rows.
    So vectors and alike rows are prepared once for all folds, not once for each.
    """
    known = rows.drop("features", "age_bucket").where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))
    recipe = feature_recipe().fit(known)
    vectors = recipe.transform(known).select("features", "label", fold).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [vectors]
    try:
        sizes = {r[fold]: r["count"] for r in vectors.groupBy(fold).count().collect()}
        many = sum(sizes.values()) > single_rows and any(_of_alike_rows(*job) for job in jobs.values())
        trained = {}
        if many:
            tasks = rows.sparkSession.sparkContext.defaultParallelism
            alike = alike_rows(vectors, by=[fold]).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(alike)
            for k in sizes:
                others = alike.where(F.col(fold) != k).groupBy("features", "label").agg(F.sum("weight").alias("weight"))
                trained[k] = others.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
            kept.extend(trained.values())

        def run(task: tuple[int, object]) -> PipelineModel:
            k, (name, params) = task[0], jobs[task[1]]
            alone = not (many and _of_alike_rows(name, params))
            data = vectors.where(F.col(fold) != k) if alone else trained[k]
            return PipelineModel([*recipe.stages, build_estimator(name, params, None if alone else "weight").fit(data)])

        fits = [(k, key) for key in jobs for k in sorted(sizes)]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            models = dict(zip(fits, pool.map(run, fits)))
        return {k: {key: models[k, key] for key in jobs} for k in sorted(sizes)}
    finally:
        for table in kept:
            table.unpersist()


def tree_scores(trees: Model, vectors: DataFrame, cells: int = CELLS) -> DataFrame:
    """``trees.transform(vectors)``, but computed once for all rows that no tree can tell apart.

    Trees only ask on which side of a cut a value lies.  So each value is raised
    to the next cut, or to infinity after the last one, and the few different
    rows this leaves are scored and joined back.  With more than ``cells`` of
    them, every row is scored by itself.
    """
    questions = re.findall(r"If \(feature (\d+) (<=|in) (\S+)\)", trees.toDebugString)
    cuts = defaultdict(set)
    for place, kind, value in questions:
        cuts[int(place)] |= {float(value)} if kind == "<=" else set()
    categories = {int(place) for place, kind, _ in questions if kind == "in"}
    if not cuts:
        return trees.transform(vectors)

    def raised(place: int) -> Column:
        value, out = F.col("values")[place], F
        for cut in sorted(cuts[place]):
            out = out.when(value <= cut, cut)
        return value if place in categories else out.otherwise(float("inf"))

    names = {place: f"cell_{place}" for place in sorted(cuts)}
    placed = vectors.withColumn("values", vector_to_array("features"))
    placed = placed.withColumns({name: raised(place) for place, name in names.items()}).drop("values", "features")
    found = placed.select(*names.values()).distinct().limit(cells + 1).collect()
    if len(found) > cells:
        return trees.transform(vectors)
    known = vectors.sparkSession.createDataFrame(found, placed.select(*names.values()).schema)
    values = [F.col(names[i]) if i in names else F.lit(0.0) for i in range(trees.numFeatures)]
    scored = trees.transform(known.withColumn("features", array_to_vector(F.array(*values)))).drop("features")
    return placed.join(F.broadcast(scored), list(names.values())).drop(*names.values())


def score(model: PipelineModel, rows: DataFrame, name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Score ``rows`` with a fitted pipeline.

    Returns ``model_name``, the ``keep`` columns (default: every input column
    except a stored ``features`` array), ``raw_score``, ``probability`` and
    ``prediction`` (1.0 when probability > 0.5).  Rows without a length of
    stay are skipped by the recipe.
    """
    cols = list(keep) if keep is not None else [c for c in rows.columns if c not in ("features", "age_bucket")]
    inputs = rows.select(*cols)
    if name in TREES:
        out = tree_scores(model.stages[-1], PipelineModel(model.stages[:-1]).transform(inputs))
    else:
        out = model.transform(inputs)
    if "probability" in out.columns:
        prob = vector_to_array("probability").getItem(1)
        raw = vector_to_array("rawPrediction").getItem(1)
    else:
        prob = F.col("prediction")
        raw = prob * model.stages[-1].getNumTrees
    return out.select(
        F.lit(name).alias("model_name"),
        *cols,
        raw.alias("raw_score"),
        prob.alias("probability"),
        F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def coefficients(model: PipelineModel, terms: Sequence[str] = ("age_bucket", "los_hours")) -> list[tuple[str, float]]:
    """(term, coefficient) rows of a fitted logistic regression, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (t, float(c)) for t, c in zip(terms, lr.coefficients.toArray(), strict=True)
    ]
