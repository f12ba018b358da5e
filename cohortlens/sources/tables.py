"""Readers and writers for the engine's input and stage tables.

Inputs are CSV exports (every column text, exactly as written) or Parquet.
Stage outputs are Parquet folders that later stages, or a later run, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FORMATS = {".csv": "csv", ".parquet": "parquet", ".json": "json", ".orc": "orc"}


def table_path(base: str, name: str) -> str:
    """``<base>/<name>`` with the base's trailing slashes removed."""
    return f"{base.rstrip('/')}/{name}"


def format_of(name: str, fmt: str | None = None) -> str:
    """The reader for ``name``: an explicit ``fmt`` wins, else the file extension."""
    if fmt:
        return fmt
    for ext, found in _FORMATS.items():
        if name.lower().endswith(ext):
            return found
    raise ValueError(f"cannot tell the format of {name!r}; pass fmt='csv' or fmt='parquet'")


def load_table(spark: SparkSession, base: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one input table.

    CSV is read with a header and no type inference, so every column is text,
    untrimmed; Parquet and the other columnar formats keep their own schema.
    """
    path = table_path(base, name)
    kind = format_of(name, fmt)
    if kind == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.format(kind).load(path)


def as_text(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every column as text, except those named in ``keep``.

    Text columns are left untouched, so a CSV export and a Parquet copy of the
    same rows give the same values.
    """
    kept = set(keep)
    return df.select(
        [
            F.col(f.name) if f.name in kept or f.dataType.simpleString() == "string"
            else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Iterable[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write a stage table; ``partition_by`` lays it out for partition pruning."""
    writer = df.write.mode(mode).format(fmt)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stage table written by ``write_table``."""
    return spark.read.format(fmt).load(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a report table as JSON lines, one object per row, overwriting."""
    df.write.mode("overwrite").json(path)
