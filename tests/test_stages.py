"""Stored stages are reused while their input stays the same, also by a later session."""

from __future__ import annotations

import shutil

import pytest

from cohortlens.plans import cohort_jobs, staged, training_jobs
from cohortlens.sources.provenance import built_from, files_state, record_source


@pytest.fixture
def inputs_copy(tiny, tmp_path):
    for name in ("patients", "admissions"):
        shutil.copy(f"{tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def statuses(spark, folder) -> list[str]:
    return [r["status"] for r in staged.staged_run_resume(spark, str(folder)).collect()]


def test_stages_run_again_only_after_a_change(spark, inputs_copy):
    assert statuses(spark, inputs_copy) == ["ran"] * 3
    # A later session sees the same configured folder, but has no tables in memory.
    assert statuses(spark.newSession(), inputs_copy) == ["reused"] * 3
    cohort_jobs.build_cohort(spark, str(inputs_copy))
    assert statuses(spark, inputs_copy) == ["reused", "ran", "ran"]


def test_changed_input_is_read_again(spark, tiny, inputs_copy):
    folder = str(inputs_copy)
    before = training_jobs.stored_features(spark, folder).count()
    half = spark.read.parquet(f"{tiny}/admissions.parquet").where("cast(hadm_id as bigint) % 2 = 0")
    half.write.mode("overwrite").parquet(f"{folder}/admissions.parquet")
    assert 0 < training_jobs.stored_features(spark, folder).count() < before


def test_overwriting_a_table_removes_its_record(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    record_source(spark, path, "a")
    assert built_from(spark, path, "a") and not built_from(spark, path, "b")
    assert spark.read.parquet(path).count() == 3
    state = files_state(spark, path)
    assert files_state(spark, path) == state
    spark.range(3).write.mode("overwrite").parquet(path)
    assert not built_from(spark, path, "a")
    assert files_state(spark, path) != state


def test_each_call_appends_one_window(spark, tiny, inputs_copy):
    folder, late = str(inputs_copy), "2023-01-01 00:00:00"
    first = cohort_jobs.incremental_cohort_append(spark, folder, late)
    assert first.count() > 0
    assert cohort_jobs.incremental_cohort_append(spark, folder, "2021-01-01 00:00:00").count() == 0
    everything = cohort_jobs.cohort_with(spark, folder, "ingested_at")
    for _ in range(2):
        rest = cohort_jobs.incremental_cohort_append(spark, folder)
        assert rest.count() == everything.count() - first.count() > 0
        assert first.union(rest).exceptAll(everything.select(*rest.columns)).isEmpty()


def test_append_after_a_stop_replaces_unfinished_rows(spark, inputs_copy, monkeypatch):
    folder = str(inputs_copy)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the mark was stored")

    with monkeypatch.context() as patch:
        patch.setattr(cohort_jobs.snapshots, "commit", stop)
        with pytest.raises(RuntimeError):
            cohort_jobs.incremental_cohort_append(spark, folder, "2022-01-01 00:00:00")
    rows = cohort_jobs.incremental_cohort_append(spark, folder).count()
    assert rows == cohort_jobs.cohort_with(spark, folder).count()
