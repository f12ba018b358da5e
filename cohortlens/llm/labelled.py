"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % FOLDS == HELD_OUT_FOLD


def class_sample(rows: DataFrame, label: str, per_class: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of every non-null label value, the same ones each time.

    Rows are drawn by a hash of their id, so the sample does not depend on how
    the table is partitioned.  The label must have few distinct values.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows.limit(0)
    shares = [F.when(F.col(label) == value, min(1.0, per_class / n)) for value, n in sizes.items()]
    draw = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_003)) / 1_000_003
    return rows.where(draw < F.coalesce(*shares))
