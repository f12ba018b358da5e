"""Which input files a stored table was built from, so that stale tables are rebuilt.

A stage records the state of its input files (paths, sizes, change times) inside
the folder of the table it wrote.  Overwriting the table removes the record
first, so a write that stops half way leaves a table without one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

_RECORD = "_built_from"


def files_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when any file below ``paths`` is added, removed or rewritten.

    Spark lists the files in any store it can read; their content is not read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    )
    found = files.agg(F.count("*").alias("files"), F.sum("file").alias("total")).first()
    return f"{found['files']}:{found['total']}"


def record_source(spark: SparkSession, path: str, state: str) -> None:
    """Note in the finished table at ``path`` the state of the files it was built from."""
    row = spark.createDataFrame([(state,)], "state string")
    row.coalesce(1).write.mode("overwrite").json(f"{path}/{_RECORD}")


def built_from(spark: SparkSession, path: str, state: str) -> bool:
    """Whether the table at ``path`` is finished and was built from files in this ``state``."""
    try:
        row = spark.read.schema("state string").json(f"{path}/{_RECORD}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return row is not None and row["state"] == state


def current_table(spark: SparkSession, path: str, state: str) -> DataFrame | None:
    """The table at ``path`` if it was built from files in this ``state``, else None."""
    return read_table(spark, path) if built_from(spark, path, state) else None
