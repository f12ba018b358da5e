"""Hand-sized cases with values worked out by hand.

All rows here are made up for the tests: a ten-person cohort with dirty
values, and sixteen scored stays in two groups.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort as C
from cohortlens.operators import curves, fairness, mitigation
from cohortlens.operators.features import category_index, featurize, one_hot
from cohortlens.operators.splits import fold_of, mark_split
from cohortlens.sources.tables import load_table

PATIENTS_CSV = """subject_id,gender,anchor_age
1,F,18
2,M,95
3,F,17
4,M,96
5,f,40
6,,40
7,M,abc
8,F,29.7
9,M,60
10,M,30
"""

ADMISSIONS_CSV = """subject_id,hadm_id,admittime,dischtime,hospital_expire_flag
1,101,2020-01-01 00:00:00,2020-01-02 12:00:00,0
1,102,2020-02-01 00:00:00,,0
2,103,2020-01-01 08:00:00,2020-01-01 08:30:00,1
3,104,2020-01-01 00:00:00,2020-01-02 00:00:00,0
4,105,2020-01-01 00:00:00,2020-01-02 00:00:00,0
5,106,2020-01-01 00:00:00,2020-01-02 00:00:00,0
6,107,2020-01-01 00:00:00,2020-01-02 00:00:00,0
7,108,2020-01-01 00:00:00,2020-01-02 00:00:00,0
8,109,2020-01-01 10:00:00,2020-01-01 08:30:00,1
10,110,2020-01-01 00:00:00.9,2020-01-01 01:00:00.1,
99,111,2020-01-01 00:00:00,2020-01-02 00:00:00,0
01,112,2020-01-01 00:00:00,2020-01-02 00:00:00,0
"""

SCORES = [
    ("M", 0.9, 1), ("M", 0.8, 1), ("M", 0.7, 0), ("M", 0.6, 1), ("M", 0.4, 1), ("M", 0.3, 0), ("M", 0.2, 0),
    ("M", 0.1, 0), ("F", 0.9, 1), ("F", 0.7, 0), ("F", 0.5, 1), ("F", 0.4, 0), ("F", 0.3, 1), ("F", 0.2, 0),
    ("F", 0.2, 0), ("F", 0.1, 0),
]


@pytest.fixture(scope="module")
def hand_cohort(spark):
    folder = tempfile.mkdtemp(prefix="hand-")
    for name, text in (("patients.csv", PATIENTS_CSV), ("admissions.csv", ADMISSIONS_CSV)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    patients = load_table(spark, folder, "patients.csv")
    admissions = load_table(spark, folder, "admissions.csv")
    return C.build_cohort(patients, admissions)


@pytest.fixture(scope="module")
def hand_scores(spark):
    rows = [("m", g, s, y, 1 if s > 0.5 else 0) for g, s, y in SCORES]
    return spark.createDataFrame(rows, "model_name string, gender string, score double, label int, prediction int")


def test_cohort_is_exactly_five_rows(hand_cohort):
    got = {r["hadm_id"]: r for r in hand_cohort.collect()}
    assert sorted(got) == ["101", "102", "103", "109", "110"]
    assert (got["101"]["gender"], got["101"]["age"], got["101"]["label"], got["101"]["los_hours"]) == ("F", 18, 0, 36.0)
    assert got["102"]["los_hours"] is None
    assert (got["103"]["age"], got["103"]["label"], got["103"]["los_hours"]) == (95, 1, 0.5)
    assert (got["109"]["age"], got["109"]["los_hours"]) == (29, -1.5)
    assert (got["110"]["label"], got["110"]["los_hours"]) == (None, 1.0)


def test_features_drop_missing_stay(hand_cohort):
    feats = {r["hadm_id"]: list(r["features"]) for r in featurize(hand_cohort).collect()}
    assert feats == {"101": [0.0, 36.0], "103": [4.0, 0.5], "109": [0.0, -1.5], "110": [1.0, 1.0]}


def test_missing_columns_are_named_patients_first(spark):
    p = spark.createDataFrame([("1", "F")], "subject_id string, Gender string")
    a = spark.createDataFrame([("1",)], "subject_id string")
    with pytest.raises(ValueError, match="patients is missing required columns: \\['gender', 'anchor_age'\\]"):
        C.build_cohort(p, a)


def test_group_metrics_by_hand(hand_scores):
    m = {r["gender"]: r for r in fairness.group_metrics(hand_scores, ["model_name", "gender"]).collect()}
    assert (m["M"]["tp"], m["M"]["fp"], m["M"]["fn"], m["M"]["tn"]) == (3, 1, 1, 3)
    assert (m["F"]["tp"], m["F"]["fp"], m["F"]["fn"], m["F"]["tn"]) == (1, 1, 2, 4)
    assert m["F"]["positive_rate"] == 0.25 and m["F"]["fpr"] == 0.2 and m["F"]["precision"] == 0.5
    assert m["M"]["tpr"] == 0.75 and round(m["F"]["tpr"], 6) == 0.333333


def test_gaps_by_hand(hand_scores):
    metrics = fairness.group_metrics(hand_scores, ["model_name", "gender"])
    g = fairness.fairness_gaps(metrics, ["model_name"]).first()
    got = [round(g[c], 6) for c in fairness.GAP_NAMES.values()]
    assert got == [0.25, 0.416667, 0.05, 0.25]


def test_gaps_fail_without_a_group(hand_scores):
    only_m = hand_scores.where(F.col("gender") == "M")
    metrics = fairness.group_metrics(only_m, ["model_name", "gender"])
    with pytest.raises(Exception, match="missing group 'F'"):
        fairness.fairness_gaps(metrics, ["model_name"]).collect()


def test_third_group_leaves_gaps(spark, hand_scores):
    extra = spark.createDataFrame([("m", "X", 0.95, 0, 1)], hand_scores.schema)
    metrics = fairness.group_metrics(hand_scores.unionByName(extra), ["model_name", "gender"])
    assert metrics.count() == 3
    g = fairness.fairness_gaps(metrics, ["model_name"]).first()
    assert round(g["equal_opportunity_gap"], 6) == 0.416667


def test_areas_by_hand(hand_scores):
    a = curves.areas(hand_scores, ["model_name"]).first()
    assert round(a["auc"], 6) == 0.841270
    assert round(a["aupr"], 6) == 0.809400


def test_binned_areas_equal_exact_on_few_scores(hand_scores):
    a = curves.binned_areas(hand_scores, ["model_name"], bins=1000).first()
    assert round(a["auc"], 6) == 0.841270 and round(a["aupr"], 6) == 0.809400


def test_single_class_areas(spark):
    pos = spark.createDataFrame([("m", 0.3, 1), ("m", 0.6, 1)], "model_name string, score double, label int")
    neg = spark.createDataFrame([("m", 0.3, 0), ("m", 0.6, 0)], "model_name string, score double, label int")
    assert (curves.areas(pos).first()["auc"], curves.areas(pos).first()["aupr"]) == (1.0, 1.0)
    assert (curves.areas(neg).first()["auc"], curves.areas(neg).first()["aupr"]) == (0.0, 0.0)


def test_auc_matches_pair_count_with_ties(spark):
    # Made-up scores with many ties and a few NULL labels, checked against all pairs.
    rows = [("m", float(i % 7) / 7, i % 3 == 0 and 1 or 0) for i in range(60)] + [("m", 0.5, None)]
    df = spark.createDataFrame(rows, "model_name string, score double, label int")
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(curves.areas(df, ["model_name"], ).first()["auc"] - brute) < 1e-12
    squashed = df.withColumn("score", F.col("score") * 3 + 10)
    assert abs(curves.areas(squashed).first()["auc"] - brute) < 1e-12


def test_group_thresholds_by_hand(hand_scores):
    rules = {r["gender"]: r for r in mitigation.group_thresholds(hand_scores, ["model_name"]).collect()}
    assert rules["M"]["rule"] == "gt" and rules["M"]["threshold"] == 0.5
    assert rules["F"]["rule"] == "ge" and rules["F"]["threshold"] == 0.3 and rules["F"]["tpr_after"] == 1.0
    assert rules["F"]["target_tpr"] == 0.75


def test_class_weights_by_hand(hand_scores):
    w = {(r["gender"], r["label"]): r["weight"] for r in mitigation.class_weights(hand_scores, boost=1.0).collect()}
    assert round(w[("M", 1)], 6) == 1.142857 and round(w[("M", 0)], 6) == 0.888889
    boosted = {(r["gender"], r["label"]): r["weight"] for r in mitigation.class_weights(hand_scores).collect()}
    assert round(boosted[("F", 1)], 6) == round(2 * 1.142857142857, 6)


def test_reweighing_by_hand(hand_scores):
    w = {(r["gender"], r["label"]): round(r["weight"], 6) for r in mitigation.reweighing_weights(hand_scores).collect()}
    assert w == {("M", 1): 0.875, ("M", 0): 1.125, ("F", 1): 1.166667, ("F", 0): 0.9}


def test_accuracy_and_significance_by_hand(hand_scores):
    overall = [r for r in fairness.group_error_rates(hand_scores).collect() if r["gender"] is None][0]
    assert overall["accuracy"] == 0.6875
    counts = fairness.confusion_counts(hand_scores, ["model_name", "gender"])
    z = {r["metric"]: r for r in fairness.gap_significance(counts).collect()}
    assert round(z["tpr"]["z"], 6) == 1.102396 and not z["tpr"]["significant"]


def test_high_threshold_gives_zero_precision(hand_scores):
    swept = fairness.threshold_sweep(hand_scores, ["model_name", "gender"], thresholds=[0.95]).collect()
    assert all(r["precision"] == 0.0 for r in swept)


def test_encoder_order_and_unknowns(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "v string")
    index = category_index(df, ["v"])
    assert {r["value"]: r["idx"] for r in index.collect()} == {"b": 0, "a": 1, "c": 2}
    probe = spark.createDataFrame([("a",), (None,), ("z",)], "v string")
    got = {r["v"]: (r["v_idx"], list(r["v_enc"])) for r in one_hot(probe, index, "v").collect()}
    assert got == {"a": (1.0, [0.0, 1.0, 0.0]), None: (3.0, [0.0, 0.0, 0.0]), "z": (3.0, [0.0, 0.0, 0.0])}


def test_hash_split_is_stable_and_complete(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("hadm_id"))
    a = {r["hadm_id"]: r["is_test"] for r in mark_split(rows).collect()}
    b = {r["hadm_id"]: r["is_test"] for r in mark_split(rows.repartition(7)).collect()}
    assert a == b and len(a) == 5000
    share = sum(a.values()) / 5000
    assert abs(share - 0.2) <= 3 * (0.16 / 5000) ** 0.5 + 1 / 5000
    folds = rows.select(fold_of("hadm_id").alias("f")).groupBy("f").count().collect()
    assert sorted(r["f"] for r in folds) == [0, 1, 2, 3, 4]


def test_calibration_bins_include_their_lower_edge(spark):
    rows = [("m", "F", 0.3, 1), ("m", "F", 0.35, 0), ("m", "F", 1.0, 1), ("m", "F", 0.29, None)]
    scored = spark.createDataFrame(rows, "model_name string, gender string, score double, label int")
    got = {r.bin: (r.n, r.observed_rate) for r in fairness.calibration(scored).collect()}
    assert got == {3: (2, 0.5), 9: (1, 1.0)}
