"""Whether features give away a protected group, although the group itself is not among them.

A classifier is asked to tell the group from some of the features alone.  An
area of one half means that they say nothing about it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.classifiers import TREES, build_estimator, tree_rows, tree_scores


def group_scores(
    rows: DataFrame,
    feature_sets: Mapping[str, Sequence[int]],
    group: str = "gender",
    pair: tuple[str, str] = ("M", "F"),
    model: str = "gbt",
    params: Mapping | None = None,
    parallelism: int = 3,
) -> DataFrame:
    """``feature_set``, ``label`` (1 for the second group) and ``probability`` of every test row, for each feature set.

    ``rows`` hold a vector ``features``, the group and ``is_test``; they are read
    once per fit, so they should be a stored table.  ``feature_sets`` maps a name
    to positions in the vector.  Training rows that lack a group raise ``ValueError``.
    """
    labelled = rows.select("features", "is_test", (F.col(group) == pair[1]).cast("double").alias("label"))
    train, test = labelled.where("NOT is_test"), labelled.where("is_test")
    known = {int(row["label"]) for row in train.where("label IS NOT NULL").select("label").distinct().collect()}
    for number, name in enumerate(pair):
        if number not in known:
            raise ValueError(f"no training rows have {group} {name!r}")

    def run(name: str) -> DataFrame:
        slicer = VectorSlicer(inputCol="features", outputCol="part", indices=list(feature_sets[name]))
        seen, unseen = (slicer.transform(part).select(F.col("part").alias("features"), "label") for part in (train, test))
        known_rows, weight = tree_rows(seen)
        known_rows.persist()
        fitted = build_estimator(model, params, weight).fit(known_rows)
        known_rows.unpersist()
        scored = tree_scores(fitted, unseen) if model in TREES else fitted.transform(unseen)
        return scored.select(F.lit(name).alias("feature_set"), "label", vector_to_array("probability")[1].alias("probability"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, feature_sets))
