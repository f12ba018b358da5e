"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
all their columns; the last returns where every piece of every document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.digest_index import drop_exact_duplicates
from cohortlens.llm.languages import keep_known_languages
from cohortlens.llm.mixing import keep_mix
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that poor and toxic text have at most their target shares of tokens."""
    return keep_mix(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("near dedup", dissimilar_texts),
    ("source mixing", target_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
