"""Streaming cohort ingest: admissions arrive as a stream, eligible stays are appended.

Each micro-batch is a static DataFrame inside ``foreachBatch``, so it goes
through the same ``build_cohort`` as a batch run, hot-person split included.
Every batch writes its rows to a folder named for its batch id, overwriting
that folder only, so a batch that is replayed after a failure replaces its
own rows and is never counted twice; the checkpoint records which batches
are done.  No watermark is set: late rows, however late, are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.cohort import build_cohort
from cohortlens.plans import inputs
from cohortlens.session import configure, workspace
from cohortlens.sources.tables import read_table, table_path

# Declared stream schema: the text export's columns plus the typed load time.
ADMISSIONS_SCHEMA = (
    "subject_id string, hadm_id string, admittime string, dischtime string, deathtime string, "
    "admission_type string, admission_location string, discharge_location string, insurance string, "
    "language string, marital_status string, race string, edregtime string, edouttime string, "
    "hospital_expire_flag string, ingested_at timestamp"
)


def admissions_stream(spark: SparkSession, folder: str, pattern: str = "admissions*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Admissions tables in ``folder`` matching ``pattern``, each a file or a folder of files, as a stream with the declared schema."""
    reader = spark.readStream.schema(ADMISSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, pattern))


def run_cohort_ingest(
    stream: DataFrame, patients: DataFrame, table: str, checkpoint: str, available_now: bool = True
):
    """Start (or resume) the ingest of ``stream`` into the cohort table at ``table``.

    Returns the started query; with ``available_now`` it stops by itself once
    every file present at start has been processed.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = build_cohort(patients, batch, carry=["ingested_at"])
        rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cohort_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).drop("batch")


def stream_cohort_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every admissions row of ``data_dir`` as a stream, stopping and resuming once.

    The second start resumes from the checkpoint and finds nothing new, so
    the final table equals a single uninterrupted run.
    """
    configure(spark)
    patients = inputs.patients(spark, data_dir)
    base = workspace(spark, data_dir, "stream_cohort")
    table, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    for _ in range(2):
        query = run_cohort_ingest(admissions_stream(spark, data_dir), patients, table, checkpoint)
        query.awaitTermination()
    return read_cohort_table(spark, table).select(
        "subject_id", "hadm_id", "gender", "age", "admittime", "dischtime", "label", "los_hours", "ingested_at"
    )
