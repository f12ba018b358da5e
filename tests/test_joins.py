"""Joins that split hot keys or spare a shuffle give the rows of the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import features, mitigation
from cohortlens.operators.joins import hot_keys, join_small, skew_split_join
from tests.compare import rows_of


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stays(spark):
    """1,000 stays of person a, 100 of b, one each of 300 others, and some without a person."""
    person = F.when(F.col("id") < 1000, "a").when(F.col("id") < 1100, "b").when(F.col("id") < 1400, F.col("id").cast("string"))
    return spark.range(1450).select(F.col("id").alias("stay"), person.alias("person"))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_same_rows_as_the_plain_join(spark, stays, how):
    people = spark.createDataFrame([("a", 1), ("a", 2), ("1200", 3), ("none", 4)], "person string, age int")
    got = skew_split_join(stays, people, "person", spread_by=["stay"], how=how, rows_per_part=50)
    assert rows_of(got.toPandas()) == rows_of(stays.join(people, "person", how).toPandas())


def test_parts_follow_the_size_of_the_key(spark, stays):
    hot = hot_keys(stays, "person")
    assert hot == {"a": 1000, "b": 100}
    people = spark.createDataFrame([("a", 1), ("b", 2)], "person string, age int")
    # Each task marks its rows, so the marks per person count the tasks that its stays were joined in.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        joined = skew_split_join(stays, people, "person", hot=hot, spread_by=["stay"], rows_per_part=20)
        tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("person").agg(F.count_distinct("task").alias("n"))
        found = {r.person: r.n for r in tasks.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert 30 <= found["a"] <= 50 and 3 <= found["b"] <= 5


def test_small_lookups_do_not_shuffle_the_rows(spark, stays):
    rows = stays.select("stay", "person", F.lit("F").alias("gender"), F.lit(1).alias("label"), F.lit(0.4).alias("score"))
    rows = rows.where("stay < 1400")
    weights = spark.createDataFrame([("F", 1, 2.0)], "gender string, label int, weight double")
    weighted = mitigation.attach_weights(rows, weights)
    index = features.category_index(rows, ["gender"])
    encoded = features.one_hot(rows, index, "gender")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "Exchange hashpartitioning(gender" not in plan(weighted) and "SortMergeJoin" not in plan(encoded)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert weighted.count() == encoded.where("gender_idx = 0.0").count() == 1400
    assert join_small(rows, weights, ["gender", "label"], limit=0).count() == 1400
