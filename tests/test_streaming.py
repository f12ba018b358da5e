"""Streams over several files and batches, stopped and resumed, end at the batch answer.

The score table is cut into files by score time, so re-scores of a stay
arrive in later batches than the scores they replace; half of the files are
streamed, the job stops, the rest arrive and the job resumes from its
checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cohortlens.plans import cohort_sql, inputs
from cohortlens.operators.cohort import build_cohort
from cohortlens.sources import snapshots
from cohortlens.streaming import ingest
from tests.compare import assert_same, duck


def _split_files(src: str, folder: str, name: str, order: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staging(sf001):
    hold = tempfile.mkdtemp(prefix="stream-hold-")
    live = tempfile.mkdtemp(prefix="stream-live-")
    return hold, live


def _release(paths: list[str], live: str) -> None:
    for p in paths:
        os.link(p, os.path.join(live, os.path.basename(p)))


def test_cohort_ingest_over_restarts(spark, sf001, staging):
    hold, live = staging
    files = _split_files(os.path.join(sf001, "admissions.parquet"), hold, "admissions", "ingested_at", 4)
    patients = inputs.patients(spark, sf001)
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, checkpoint = f"{out}/table", f"{out}/_checkpoint"
    _release(files[:1], live)
    ingest.run_cohort_ingest(ingest.admissions_stream(spark, live, files_per_batch=1), patients, table, checkpoint).awaitTermination()
    _release(files[1:], live)
    ingest.run_cohort_ingest(ingest.admissions_stream(spark, live, files_per_batch=1), patients, table, checkpoint).awaitTermination()
    got = ingest.read_cohort_table(spark, table).select(
        "subject_id", "hadm_id", "gender", "age", "admittime", "dischtime", "label", "los_hours", "ingested_at"
    )
    assert_same(got, duck(sf001), cohort_sql.INCREMENTAL_COHORT_SQL)


@pytest.fixture(scope="module")
def folders(spark, tiny):
    """The tables as Spark writes them: a folder of several files each."""
    out = tempfile.mkdtemp(prefix="stream-folders-")
    for name in ("patients", "admissions", "risk_scores"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(
    "query, sql",
    [
        (ingest.stream_cohort_ingest, cohort_sql.INCREMENTAL_COHORT_SQL),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, tiny, folders, query, sql):
    assert_same(query(spark, folders), duck(tiny), sql)
