"""Keyed tables that are replaced as a whole, one committed version at a time.

An upsert reads the current version, merges the new rows into it and writes
the result as the next version; a version counts only once its number is in
the table's commit log, which is itself written by Spark after the data.
A job stopped half way leaves an uncommitted folder that readers ignore and
the next commit overwrites, so every commit is all-or-nothing.  The same log
records high-water marks for incremental loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def committed_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version number, or None for a new table."""
    try:
        log = spark.read.schema("version BIGINT, mark STRING").json(_log_path(path))
        row = log.agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return None if row is None or row["v"] is None else int(row["v"])


def committed_marks(spark: SparkSession, path: str) -> list[str | None]:
    """The marks of all committed versions, oldest first: one short text per load."""
    if committed_version(spark, path) is None:
        return []
    log = spark.read.schema("version BIGINT, mark STRING").json(_log_path(path))
    return [row["mark"] for row in log.orderBy("version").collect()]


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version, or None when nothing is committed yet."""
    version = committed_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(version_path(path, version))


def commit(df: DataFrame, path: str, mark: str | None = None) -> int:
    """Write ``df`` as the next version, then record it in the commit log."""
    spark = df.sparkSession
    current = committed_version(spark, path)
    version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(version_path(path, version))
    entry = spark.createDataFrame([(version, mark)], "version BIGINT, mark STRING")
    entry.coalesce(1).write.mode("append").json(_log_path(path))
    return version
