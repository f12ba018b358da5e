"""Arrow batches of whole texts, cut into blocks of bounded size, and per-word lookups.

Text operators that need numpy run through ``map_texts``: Spark partitions the
rows, and each task handles one block of texts at a time, so memory depends on
the block size and the longest single text, never on the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000


def blocks(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes, one row at least."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    schema: str,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``compute`` to blocks of rows with columns ``keep`` and then the text.

    ``compute`` returns the new columns of its block; the result has ``keep``
    as they were and then those of ``schema``.  Null texts arrive as null.
    """
    spark = rows.sparkSession
    fields = [rows.schema[name] for name in keep]
    new = spark.createDataFrame([], schema).schema
    names = new.names
    kept = len(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, kept):
                made = compute(block)
                columns = [*block.columns[:kept], *(_arrow(made[name]) for name in names)]
                yield pa.RecordBatch.from_arrays(columns, [*block.schema.names[:kept], *names])

    out = type(new)([*fields, *new.fields])
    return rows.select(*keep, F.col(text_col).cast("string").alias("__text")).mapInArrow(run, out)


def _arrow(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class WordTable:
    """Numbers distinct words and keeps arrays with one row for each of them.

    ``compute`` turns a list of new words into a tuple of arrays.  The table
    starts afresh once it holds more than ``limit`` words, which bounds memory.
    """

    def __init__(self, compute: Callable[[list], tuple], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.known = _Numbers()
        self.columns: tuple = ()

    def look_up(self, texts: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all words of all texts in order, and the words of each text."""
        if len(self.known) > self.limit:
            self.known, self.columns = _Numbers(), ()
        known, before = self.known, len(self.known)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if len(known) > before or not self.columns:
            new = self.compute(list(islice(known, before, None)))
            self.columns = tuple(map(np.concatenate, zip(self.columns, new))) if self.columns else new
        return rows, counts


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each run of ``counts`` items begins when the runs are laid end to end."""
    return np.cumsum(counts) - counts


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; runs without items give 0."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts_of(counts)[full])
    return out
