"""The shared copy of the cohort, and confidence intervals of the audit."""

from __future__ import annotations

import hashlib
import hmac

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import release, resampling
from cohortlens.plans import cohort_jobs, score_audits
from cohortlens.session import workspace

SECRET = "made up for this test"


def test_keyed_hash_is_hmac(spark):
    found = spark.range(1).select(release.keyed_hash(F.lit("ид 7"), SECRET)).first()[0]
    assert found == hmac.new(SECRET.encode(), "ид 7".encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_keeps_its_promises(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    shared = cohort_jobs.release_cohort(spark, data_dir, secret=SECRET).toPandas()
    withheld = spark.read.parquet(workspace(spark, data_dir, "release", "withheld")).toPandas()
    assert tuple(shared.columns) == release.RELEASE_COLUMNS

    loads = spark.read.parquet(f"{data_dir}/admissions.parquet").select("hadm_id", "race", "ingested_at").toPandas()
    race = loads.sort_values("ingested_at").drop_duplicates("hadm_id", keep="last").set_index("hadm_id")["race"]
    rows = cohort_jobs.current_cohort(spark, data_dir).toPandas()
    rows["race"] = rows["hadm_id"].map(race)
    rows["age_bucket"] = np.searchsorted([30, 45, 60, 75], rows["age"], side="right").astype(float)
    traits = ["gender", "age_bucket", "race"]
    for _ in range(2):  # races of rare cells go first, then what is still rare
        persons = rows.groupby(traits, dropna=False)["subject_id"].transform("nunique")
        kept = rows[persons >= 11]
        rows.loc[persons < 11, "race"] = None
    assert len(shared) == len(kept) and len(withheld) == len(rows) - len(kept)

    kept = kept.assign(person_key=[
        hmac.new(SECRET.encode(), f"person:{p}".encode(), hashlib.sha256).hexdigest() for p in kept["subject_id"]
    ], stay_key=[hmac.new(SECRET.encode(), f"stay:{h}".encode(), hashlib.sha256).hexdigest() for h in kept["hadm_id"]])
    same = ["person_key", "stay_key", *traits, "label", "los_hours"]
    left, right = (t[same].astype(object).where(t[same].notna(), None) for t in (shared, kept))
    assert sorted(map(repr, left.to_numpy().tolist())) == sorted(map(repr, right.to_numpy().tolist()))
    if len(shared):
        assert shared.groupby(traits, dropna=False)["person_key"].nunique().min() >= 11

    both = shared.merge(kept.drop_duplicates("stay_key")[["stay_key", "admittime", "dischtime"]], on="stay_key", suffixes=("", "_then"))
    for name in ("admittime", "dischtime"):
        both[f"by_{name}"] = both[f"{name}_then"] - both[name]
    moved = pd.concat([both[["person_key", f"by_{n}"]].set_axis(["person_key", "by"], axis=1) for n in ("admittime", "dischtime")]).dropna()
    assert (moved["by"] % pd.Timedelta(days=1) == pd.Timedelta(0)).all() and (moved["by"] != pd.Timedelta(0)).all()
    assert (moved.groupby("person_key")["by"].nunique() == 1).all()
    assert len(moved) == 0 or moved["by"].nunique() > 1


def plain_errors(rows: pd.DataFrame, redraws: int = 1500) -> dict[str, float]:
    """Standard errors from redraws of whole persons, one by one."""
    rng = np.random.default_rng(1)
    people = [g for _, g in rows.groupby("subject_id")]
    found = []
    for _ in range(redraws):
        drawn = pd.concat([people[i] for i in rng.integers(len(people), size=len(people))])
        values = {}
        for gender, g in drawn.groupby("gender"):
            label, hit, score = g["label"].to_numpy(), g["prediction"].to_numpy() == 1, g["score"].to_numpy()
            dead, alive = label == 1, label == 0
            ahead = score[dead][:, None] - score[alive][None, :]
            values[gender] = {
                "positive_rate": hit.mean(), "tpr": hit[dead].mean() if dead.any() else 0.0,
                "fpr": hit[alive].mean() if alive.any() else 0.0, "precision": dead[hit].mean() if hit.any() else 0.0,
                "auc": ((ahead > 0) + (ahead == 0) / 2).mean() if ahead.size else float(dead.any()),
            }
        if len(values) == 2:
            found.append({m: values["M"][m] - values["F"][m] for m in resampling.METRICS})
    return pd.DataFrame(found).std().to_dict()


def test_redraws_match_plain_ones(spark, monkeypatch):
    """Made-up scores of 150 persons, one of whom has a fifth of all stays; dealt into several blocks."""
    monkeypatch.setattr(resampling, "PERSONS_PER_BLOCK", 40)
    rng = np.random.default_rng(5)
    person = np.concatenate([rng.integers(150, size=480), np.full(120, 150)])
    label = rng.integers(2, size=600)
    score = np.round(np.clip(0.3 * label + rng.normal(0.35, 0.2, 600), 0, 1), 3)
    rows = pd.DataFrame({
        "model_name": "m", "subject_id": person.astype(str), "gender": np.where(person % 3 == 0, "F", "M"),
        "label": label, "score": score, "prediction": (score > 0.5).astype(int),
    })
    cells = resampling.person_cells(spark.createDataFrame(rows)).persist()
    redrawn = resampling.redraw_metrics(resampling.redraw_cells(cells), ["model_name", "redraw"])
    got = resampling.differences(redrawn, ["model_name", "redraw"]).groupBy("metric").agg(F.stddev("difference").alias("e"))
    got = {row["metric"]: row["e"] for row in got.collect()}
    cells.unpersist()
    for metric, error in plain_errors(rows).items():
        assert got[metric] == pytest.approx(error, rel=0.15), metric


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confidence_agrees_with_the_audit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = score_audits.audit_confidence(spark, data_dir).toPandas().set_index(["model_name", "metric"])
    metrics = score_audits.group_metrics(spark, data_dir).toPandas().set_index(["model_name", "gender"])
    metrics["auc"] = score_audits.group_auc(spark, data_dir).toPandas().set_index(["model_name", "gender"])["auc"]
    models = metrics.index.get_level_values(0).unique()
    assert sorted(got.index) == sorted((m, metric) for m in models for metric in resampling.METRICS)
    for (model, metric), row in got.iterrows():
        want = metrics[metric].get((model, "M"), np.nan) - metrics[metric].get((model, "F"), np.nan)
        assert row["difference"] == pytest.approx(want, nan_ok=True)
        assert row["upper"] - row["lower"] == pytest.approx(2 * 1.959964 * row["std_error"], nan_ok=True)


def test_stored_counts_of_persons_are_joined_without_shuffling_rows(spark, tmp_path):
    """Made-up rows: two cells, one of them without a race and with a person who has two stays."""
    made = [("aa", "F", 1.0, None), ("aa", "F", 1.0, None), ("bb", "F", 1.0, None), ("cc", "M", 2.0, "x")]
    spark.createDataFrame(made, "person_key string, gender string, age_bucket double, race string").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    release.cell_persons(rows).write.parquet(f"{tmp_path}/cells")
    found = release.with_persons(rows, spark.read.parquet(f"{tmp_path}/cells"))
    assert sorted((r.person_key, r.persons) for r in found.collect()) == [("aa", 2), ("aa", 2), ("bb", 2), ("cc", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
