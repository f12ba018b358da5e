"""Exact duplicate removal against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by the
text's SHA-256.  Each batch of documents is reduced to one row per digest,
anti-joined with the index, and what is new is appended.  The index side of
that join is already bucketed by its key, so only the batch is shuffled.

Texts are equal when identical after lower-casing A-Z only; a null text counts
as empty.  Of equal texts in a batch the largest ``doc_id`` stays, unless an
earlier batch brought the text already: then that batch's document stays.
Rows that repeat a ``doc_id`` and its text are one document and share its
decision.  Columns other than id and text are never looked at.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import new_folder, stored

#: What ``exact_duplicates`` returns, in DuckDB SQL over the documents table.
EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.sha2(lowered, 256)


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """The catalog name of the index at ``path``, created empty if there is none.

    An index must always be opened with the number of buckets it began with.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def add_documents(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Add a batch to the index; one row per document says whether it stays.

    Columns: doc_id, keep_id (the document that stays for this text),
    group_size (documents of this batch with the text), kept, text_sha256.
    Running the same batch again changes neither the index nor the decisions.
    """
    spark = docs.sparkSession
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    groups = digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    new = groups.join(spark.table(index), "text_sha256", "left_anti").select("text_sha256", "keep_id")
    new.repartition(buckets, "text_sha256").write.insertInto(index)
    spark.catalog.refreshTable(index)
    # Stored, so that both sides of the last join are shuffled and a text with
    # very many copies can be split between tasks.
    decided = stored(
        groups.drop("keep_id").join(spark.table(index), "text_sha256"), "digest-groups"
    )
    return digests.join(decided, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions for every row of ``documents`` against a new, empty index."""
    return _against_new_index(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = _against_new_index(docs).where("kept").select(F.col("doc_id").alias("__kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id")), "left_semi")


def _against_new_index(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return add_documents(docs, open_index(spark, new_folder(spark, "digest-index"), buckets), buckets)
