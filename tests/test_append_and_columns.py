"""Load windows that arrive out of order, and the message for missing columns."""

from __future__ import annotations

import pytest

from cohortlens.operators.cohort import assert_required_columns
from cohortlens.plans import cohort_jobs, inputs
from cohortlens.sources.tables import read_table
from tests.compare import rows_of


def test_an_earlier_window_appends_nothing(spark, tiny, tmp_path):
    patients, admissions = inputs.patients(spark, tiny), inputs.admissions(spark, tiny)
    path, late = str(tmp_path / "cohort"), "2023-01-01 00:00:00"
    first = cohort_jobs.append_cohort_window(patients, admissions, path, late).count()
    assert cohort_jobs.append_cohort_window(patients, admissions, path, "2021-01-01 00:00:00").count() == 0
    assert cohort_jobs.append_cohort_window(patients, admissions, path, late).count() == first
    assert read_table(spark, f"{path}/rows").count() == first > 0


def test_windows_share_no_row_and_can_be_run_again(spark, tiny):
    ends = ["2021-06-01 00:00:00", "2023-01-01 00:00:00", None]
    windows = [rows_of(cohort_jobs.incremental_cohort_append(spark, tiny, until).toPandas()) for until in ends]
    again = [rows_of(cohort_jobs.incremental_cohort_append(spark, tiny, until).toPandas()) for until in ends]
    assert again == windows and all(windows)
    whole = rows_of(cohort_jobs.cohort_with(spark, tiny, "ingested_at").toPandas())
    assert sorted(sum(windows, []), key=repr) == whole


def test_message_names_all_missing_columns(spark, tiny):
    patients, admissions = inputs.patients(spark, tiny), inputs.admissions(spark, tiny)
    with pytest.raises(ValueError, match=r"patients is .*'gender'.*admissions is .*'hadm_id'"):
        assert_required_columns(patients.drop("gender"), admissions.drop("hadm_id"))
