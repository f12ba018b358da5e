"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage of a long job: if an executor is lost, later
steps read the files again instead of recomputing everything before them.

Operators delete their tables once nothing reads them.  What a returned result
still reads stays; ``remove_all_stored`` deletes it when the result is no
longer needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import shared_dir

#: Names of the folders that this process has made and not deleted.
_made: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    folder = f"{name}-{uuid.uuid4().hex}"
    _made.add(folder)
    return f"{shared_dir(spark)}/corpus/{folder}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` in this process that nothing reads any more."""
    for table in tables:
        folders = {name.rsplit("/", 2)[-2] for name in table.inputFiles()}
        if folders - _made:
            raise ValueError(f"not made by this process: {sorted(folders - _made)}")
        for folder in folders:
            _remove(table.sparkSession, folder)


def remove_all_stored(spark: SparkSession) -> None:
    """Delete all folders that this process has made; results that read them can't be used any more."""
    for folder in list(_made):
        _remove(spark, folder)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/corpus/{folder}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(folder)
