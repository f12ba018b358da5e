"""Loading the engine's input tables from one folder.

``patients`` and ``admissions`` are read as text exports; ``risk_scores`` and
``model_specs`` are typed.  Each table is ``<data_dir>/<name>.<ext>``; the
extension (``parquet`` by default, or ``csv``) picks the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import configure
from cohortlens.sources.tables import as_text, load_table


def patients(spark: SparkSession, data_dir: str, ext: str = "parquet") -> DataFrame:
    configure(spark)
    return as_text(load_table(spark, data_dir, f"patients.{ext}"))


def admissions(spark: SparkSession, data_dir: str, ext: str = "parquet") -> DataFrame:
    """Admissions as text; the load time ``ingested_at`` keeps its type."""
    configure(spark)
    return as_text(load_table(spark, data_dir, f"admissions.{ext}"), keep=["ingested_at"])


def risk_scores(spark: SparkSession, data_dir: str, ext: str = "parquet") -> DataFrame:
    configure(spark)
    return load_table(spark, data_dir, f"risk_scores.{ext}")


def model_specs(spark: SparkSession, data_dir: str, ext: str = "parquet") -> DataFrame:
    configure(spark)
    return load_table(spark, data_dir, f"model_specs.{ext}")
