"""Cohort jobs over an input folder: each takes (spark, data_dir) and returns a DataFrame.

Jobs that the staged run needs write their table under the session's shared
folder (see ``cohortlens.session.workspace``) and return it read back, so the
next stage starts from stored rows rather than re-running the lineage.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as C
from cohortlens.operators import release
from cohortlens.operators.features import age_bucket_column
from cohortlens.operators.history import prior_history
from cohortlens.operators.joins import hot_keys
from cohortlens.operators.survival import follow_up, survival_curve
from cohortlens.operators.waiting import emergency_visits, waits_by_crowding, with_crowding
from cohortlens.operators import versions as V
from cohortlens.plans import inputs
from cohortlens.session import workspace
from cohortlens.sources import snapshots
from cohortlens.sources.provenance import current_table, files_state, record_source
from cohortlens.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)


def cohort_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "cohort")


def cohort_inputs(spark: SparkSession, data_dir: str) -> str:
    """The present state of the files that the cohort is built from."""
    return files_state(spark, *(table_path(data_dir, f"{name}.parquet") for name in ("patients", "admissions")))


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, build and overwrite the stored cohort; log total and per-gender counts."""
    state = cohort_inputs(spark, data_dir)
    patients = inputs.patients(spark, data_dir)
    admissions = inputs.admissions(spark, data_dir)
    cohort = C.build_cohort(patients, admissions)
    path = cohort_path(spark, data_dir)
    write_table(cohort, path)
    record_source(spark, path, state)
    stored = read_table(spark, path)
    counts = {r["gender"]: r["rows"] for r in C.group_sizes(stored).collect()}
    log.info("cohort rows: total %s, per gender %s", counts.pop(None, 0), counts)
    return stored


def stored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cohort table, built first when missing or older than its inputs."""
    stored = current_table(spark, cohort_path(spark, data_dir), cohort_inputs(spark, data_dir))
    return build_cohort(spark, data_dir) if stored is None else stored


def cohort_with(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    """The cohort carrying extra admissions columns, built lazily from the inputs."""
    return C.build_cohort(inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir), carry=carry)


def typed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_admissions(inputs.admissions(spark, data_dir), carry=["ingested_at"])


def eligible_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.eligible_patients(inputs.patients(spark, data_dir))


def age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.eligible_patients(inputs.patients(spark, data_dir)).withColumn(
        "age_bucket", age_bucket_column("age")
    )


def stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stay_durations(inputs.admissions(spark, data_dir))


def admissions_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.admissions_with_patients(inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.required_columns_table(inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir))


def cohort_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined rows to their own table and return them."""
    rows = C.cohort_exclusions(inputs.patients(spark, data_dir), inputs.admissions(spark, data_dir))
    path = workspace(spark, data_dir, "cohort_exclusions")
    write_table(rows, path)
    return read_table(spark, path)


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.group_sizes(cohort_with(spark, data_dir))


def base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.base_rates(cohort_with(spark, data_dir))


def stay_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stay_length_profile(cohort_with(spark, data_dir))


def patient_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.patient_duplicates(inputs.patients(spark, data_dir))


def latest_admission_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all admissions loads into the current-stays table and return it."""
    path = workspace(spark, data_dir, "current_stays")
    return upsert_current_stays(inputs.admissions(spark, data_dir), path)


def upsert_current_stays(loads: DataFrame, path: str) -> DataFrame:
    """Merge ``loads`` into the current-stays table at ``path`` and commit a new version."""
    spark = loads.sparkSession
    current = snapshots.read_current(spark, path)
    merged = loads if current is None else current.unionByName(loads.select(*current.columns))
    snapshots.commit(V.latest_admission_versions(merged), path)
    return snapshots.read_current(spark, path)


def current_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort over the current version of each stay; overwrites the stored current cohort."""
    patients = inputs.patients(spark, data_dir)
    # Versions are unique per (hadm_id, ingested_at), so merging only the
    # columns the cohort reads picks the same rows and shuffles far less.
    loads = inputs.admissions(spark, data_dir).select(*C.ADMISSION_COLUMNS, "ingested_at")
    current = V.latest_admission_versions(loads)
    cohort = C.build_cohort(patients, current)
    path = workspace(spark, data_dir, "current_cohort")
    write_table(cohort, path)
    return read_table(spark, path)


def admission_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current stay of the cohort by what is known at admission, earlier stays of the person included."""
    loads = inputs.admissions(spark, data_dir).select(*C.ADMISSION_COLUMNS, "admission_type", "ingested_at")
    hot = hot_keys(loads, "subject_id")
    stays = prior_history(V.latest_admission_versions(loads).where(F.col("subject_id").isNotNull()))
    history = ["admission_type", "prior_stays", "hours_since_discharge"]
    cohort = C.build_cohort(inputs.patients(spark, data_dir), stays, carry=history, hot=hot)
    return cohort.select(
        "subject_id", "hadm_id", "gender", "admittime", "label", age_bucket_column("age").alias("age_bucket"), *history
    )


def outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current stays whose signs of death disagree to their own table and return them."""
    columns = ["hadm_id", "subject_id", "hospital_expire_flag", "deathtime", "discharge_location", "ingested_at"]
    current = V.latest_admission_versions(inputs.admissions(spark, data_dir).select(*columns))
    path = workspace(spark, data_dir, "outcome_conflicts")
    write_table(C.outcome_conflicts(current), path)
    return read_table(spark, path)


def emergency_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long women and men of the cohort wait in the emergency department when it is equally crowded."""
    loads = inputs.admissions(spark, data_dir).select(*C.ADMISSION_COLUMNS, "edregtime", "edouttime", "ingested_at")
    visits = with_crowding(emergency_visits(V.latest_admission_versions(loads)))
    cohort = C.build_cohort(inputs.patients(spark, data_dir), visits, carry=["crowding", "wait"], hot=hot_keys(loads, "subject_id"))
    return waits_by_crowding(cohort)


def survival_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of women and men still alive on each day after they first left hospital."""
    patients = inputs.patients(spark, data_dir)
    loads = inputs.admissions(spark, data_dir).select(*C.ADMISSION_COLUMNS, "ingested_at")
    cohort = C.build_cohort(patients, V.latest_admission_versions(loads), hot=hot_keys(loads, "subject_id"))
    return survival_curve(follow_up(cohort.where("label = 0"), patients))


def release_cohort(spark: SparkSession, data_dir: str, secret: str | None = None, k: int = 11) -> DataFrame:
    """Write a de-identified cohort that can be shared, and return it.

    Races that fewer than ``k`` persons share with a gender and age band become
    NULL; rows that still have fewer than ``k`` persons go to a quarantine table
    instead.  The same ``secret`` gives the same keys and dates again; without
    one, a new secret is drawn and forgotten.  No table holds the secret, but
    Spark's event log shows query plans and so must not be shared.
    """
    loads = inputs.admissions(spark, data_dir).select(*C.ADMISSION_COLUMNS, "race", "ingested_at")
    cohort = C.build_cohort(
        inputs.patients(spark, data_dir), V.latest_admission_versions(loads), carry=["race"], hot=hot_keys(loads, "subject_id")
    )
    # Both counts of persons read this table, so the joins behind it run once.
    draft, cells, cells_left, shared, withheld = (
        workspace(spark, data_dir, "release", name) for name in ("draft", "cells", "cells_left", "shared", "withheld")
    )
    write_table(release.deidentified(cohort, secret or secrets.token_hex(16)), draft)
    rows = read_table(spark, draft)
    write_table(release.cell_persons(rows), cells)
    rows = release.without_rare_races(rows, k, read_table(spark, cells))
    write_table(release.cell_persons(rows), cells_left)
    rows = release.with_persons(rows, read_table(spark, cells_left))
    write_table(rows.where(F.col("persons") < k).drop("persons"), withheld)
    write_table(rows.where(F.col("persons") >= k).drop("persons"), shared)
    return read_table(spark, shared)


def incremental_cohort_rows(
    patients: DataFrame, admissions: DataFrame, since=None, until=None, hot: Mapping | None = None
) -> DataFrame:
    """Cohort rows from admissions loaded in ``(since, until]``, each with its ingested_at."""
    loaded = F.col("ingested_at")
    window = F.lit(True)
    if since is not None:
        window = window & (loaded > F.lit(since).cast("timestamp"))
    if until is not None:
        window = window & (loaded <= F.lit(until).cast("timestamp"))
    return C.build_cohort(patients, admissions.where(window), carry=["ingested_at"], hot=hot)


def append_cohort_window(
    patients: DataFrame, admissions: DataFrame, path: str, until: str, hot: Mapping | None = None
) -> DataFrame:
    """Append the rows loaded since the stored high-water mark up to ``until`` and return them.

    The rows land in a folder named for the mark they start from, so a run after
    a stop replaces what the stopped one left and never doubles rows; ``until``
    becomes the new mark only after that write succeeds.  A window that was
    appended before gives its stored rows again and changes nothing.  Any other
    ``until`` that is not after the mark ends no window and gives no rows.
    """
    spark = patients.sparkSession
    base = path.rstrip("/")
    marks = snapshots.committed_marks(spark, f"{base}/_marks")
    known = marks.index(until) if until in marks else len(marks)
    since = marks[known - 1] if known else None
    start = (since or "start").replace(" ", "T").replace(":", "")
    window = f"{base}/rows/window=from-{start}"
    if known < len(marks):
        return read_table(spark, window)
    rows = incremental_cohort_rows(patients, admissions, since, until, hot=hot)
    if since is not None:
        times = F.lit(until).cast("timestamp") > F.lit(since).cast("timestamp")
        if not spark.range(1).select(times).first()[0]:
            return rows.limit(0)
    write_table(rows, window)
    snapshots.commit(spark.range(0).select(F.lit(until).alias("until")), f"{base}/_marks", mark=until)
    return read_table(spark, window)


def incremental_cohort_append(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Append the loads since the last call, up to ``until``, to the stored table and return what this window holds.

    ``until`` is the last load time unless given.  The table and its marks are
    kept between calls and sessions; the windows of consecutive calls share no
    row, and calling again for the same window returns the same rows.
    """
    patients = inputs.patients(spark, data_dir)
    admissions = inputs.admissions(spark, data_dir)
    if until is None:
        last = F.date_format(F.max("ingested_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        until = admissions.select(last.alias("last")).first()["last"]
        if until is None:
            return incremental_cohort_rows(patients, admissions)
    return append_cohort_window(patients, admissions, workspace(spark, data_dir, "incremental_cohort"), until)
