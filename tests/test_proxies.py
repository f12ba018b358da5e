"""Features that give away a group are found, and others are not."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortlens.operators import curves, proxies
from cohortlens.plans import training_jobs


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the first feature is the gender, the second has nothing to do with it."""
    made = spark.range(2000).withColumn("gender", F.when(F.col("id") % 2 == 0, "F").otherwise("M"))
    telling, noise = (F.col("gender") == "F").cast("double"), (F.xxhash64("id") % 7).cast("double")
    return made.select("gender", array_to_vector(F.array(telling, noise)).alias("features"), (F.col("id") % 10 < 4).alias("is_test"))


def test_telling_features_stand_out(rows):
    scores = proxies.group_scores(rows, {"telling": [0], "noise": [1], "both": [0, 1]}, params={"max_iter": 5})
    areas = {row["feature_set"]: row["auc"] for row in curves.areas(scores, ["feature_set"], score="probability").collect()}
    assert areas["telling"] == 1.0 and areas["both"] == 1.0 and 0.4 < areas["noise"] < 0.6


def test_missing_group_is_named(rows):
    with pytest.raises(ValueError, match="'F'"):
        proxies.group_scores(rows.where("is_test OR gender = 'M'"), {"noise": [1]})


def test_audit_covers_every_feature(spark, tiny):
    got = {row["feature_set"]: row for row in training_jobs.gender_proxy_audit(spark, tiny).collect()}
    assert set(got) == {"admission_type", "insurance", "age_bucket", "los_hours", "all"}
    marks = training_jobs.split_by_patient(spark, tiny).groupBy("is_test").count().collect()
    sizes = {row["is_test"]: row["count"] for row in marks}
    for row in got.values():
        assert (row["n_train"], row["n_test"]) == (sizes[False], sizes[True]) and 0 <= row["auc"] <= 1
