"""Removing long passages that occur more than once in a corpus.

A window is 35 consecutive words of one text.  Every word inside a window whose
words also start anywhere else, in the same text or another, is removed.

Comparing all windows would move the corpus many times over.  Instead each text
is recompressed into grammar symbols (see ``recompression``), about one for
five words.  Two equal windows share the symbols whose reach lies inside them,
so a window can repeat only if each of these symbols occurs twice; windows
without such a symbol stand for themselves.  Those candidates are then compared by
their own words.  Spark counts names and windows; a passage that very many
texts share is one count, and its rows can be split between tasks.

Symbols only choose candidates, so 64-bit hashes do for them.  What is removed is
decided by 96 bits a window, a hash and a check: with 64, a corpus of trillions of
windows would hold unequal ones with one hash, and lose their words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.near_duplicates import mixed
from cohortlens.llm.recompression import reaches
from cohortlens.llm.storage import remove_stored, stored
from cohortlens.llm.text_blocks import WordTable, map_texts, starts_of

WINDOW = 35

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each word."""
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
    return both[:, 0].copy(), both[:, 1].copy()


def stretch_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the words from ``first`` to ``last`` (both included), wherever they stand."""
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    back = np.append(np.uint64(1), np.cumprod(np.full(len(words), _INVERSE, np.uint64)))
    return mixed((sums[last + 1] - sums[first]) * back[first] + (last - first + 1).astype(np.uint64))


def named_stretches(words: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> tuple:
    """Stretches that decide which windows may repeat: hash, text, and the window starts that hold each."""
    ends = np.repeat(np.cumsum(counts), counts)
    low, high, text = reaches(words, counts)
    start_of, end_of = starts_of(counts)[text], np.cumsum(counts)[text]
    from_, to = np.maximum(high - window + 1, start_of), np.minimum(low, end_of - window)
    inside = (from_ <= to) & (high < end_of) & (low >= start_of)
    low, high, text, from_, to = (x[inside] for x in (low, high, text, from_, to))
    size = len(words) + 1
    held = np.cumsum(np.bincount(from_, minlength=size) - np.bincount(to + 1, minlength=size))[:-1] > 0
    alone = np.flatnonzero(~held & (np.arange(len(words)) + window <= ends))
    text_of = np.repeat(np.arange(len(counts)), counts)
    hashes = stretch_hashes(words, np.append(low, alone), np.append(high, alone + window - 1))
    return hashes, np.append(text, text_of[alone]), np.append(from_, alone), np.append(to, alone)


def at_most_twice(text: np.ndarray, n_texts: int, *parts: np.ndarray) -> list[pa.Array]:
    """Per text its distinct items, those that occur in it more than once listed twice.

    An item is one hash or several; the result has one column of lists for each.
    """
    order = np.lexsort((*parts, text))
    text, parts = text[order], [part[order] for part in parts]
    third = np.zeros(len(text), bool)
    third[2:] = np.all([part[2:] == part[:-2] for part in (text, *parts)], axis=0)
    ends = np.append(0, np.cumsum(np.bincount(text[~third], minlength=n_texts))).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, pa.array(part[~third])) for part in parts]


def _hashed(texts: list[list[bytes]], table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both hashes of every word, and the words of each text."""
    rows, counts = table.look_up(texts)
    words, checks = (column[rows] for column in table.columns)
    return words, checks, counts


def _words(column: pa.Array) -> list[list[bytes]]:
    return [(text or b"").split() for text in column.cast(pa.binary()).to_pylist()]


def _is_listed(hashes: np.ndarray, text: np.ndarray, column: pa.ListArray, n_texts: int) -> np.ndarray:
    """Whether each hash is among those listed for its own text."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    listed = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    listed = mixed(listed) + np.repeat(np.arange(n_texts), sizes).astype(np.uint64)
    return np.isin(mixed(hashes.view(np.uint64)) + text.astype(np.uint64), listed)


def _window_hashes(words: np.ndarray, checks: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and an independent 32-bit check of the windows that start at ``at``."""
    hashes, checks = (stretch_hashes(part, at, at + window - 1) for part in (words, checks))
    return hashes.view(np.int64), checks.astype(np.uint32).view(np.int32)


def _candidate_windows(words: np.ndarray, counts: np.ndarray, listed: pa.ListArray, window: int) -> np.ndarray:
    """Starts of the windows whose stretches are all listed for their text."""
    hashes, text, from_, to = named_stretches(words, counts, window)
    other = ~_is_listed(hashes, text, listed, len(counts))
    size = len(words) + 1
    held, unlisted = (
        np.cumsum(np.bincount(from_[chosen], minlength=size) - np.bincount(to[chosen] + 1, minlength=size))[:-1]
        for chosen in (slice(None), other)
    )
    return np.flatnonzero((held > 0) & (unlisted == 0))


def seen_twice(lists: DataFrame, columns: list[str], name: str) -> DataFrame:
    """The items that occur twice or more in columns of lists; items at the same place belong together."""
    items = lists.select(F.inline(F.arrays_zip(*columns)))
    return stored(items.groupBy(*columns).count().where("count > 1").select(*columns), name)


def listed_by_document(lists: DataFrame, chosen: DataFrame, value: Column) -> DataFrame:
    """doc_id and the ``value`` of the chosen hashes among its own, for documents that have any."""
    rows = lists.select("doc_id", F.explode("hash").alias("hash"))
    return rows.join(chosen, "hash").groupBy("doc_id").agg(F.collect_set(value).alias("listed"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 of the words that stay, and kept_text.

    ``kept_text`` is null where nothing is removed.  Words are runs of anything
    but ASCII white space, and are joined by one blank.  A null text has no
    words.  Rows that repeat a doc_id and text count as separate occurrences.
    Rows without a doc_id are compared but never cut.
    """

    def name_text(block: pa.RecordBatch) -> dict:
        words, _, counts = _hashed(_words(block.column(1)), table)
        hashes, text, _, _ = named_stretches(words, counts, window)
        return {"hash": at_most_twice(text, len(counts), hashes.view(np.int64))[0]}

    def name_windows(block: pa.RecordBatch) -> dict:
        words, checks, counts = _hashed(_words(block.column(2)), table)
        at = _candidate_windows(words, counts, block.column(1), window)
        text = np.repeat(np.arange(len(counts)), counts)[at]
        lists = at_most_twice(text, len(counts), *_window_hashes(words, checks, at, window))
        return dict(zip(("hash", "check"), lists))

    def cut(block: pa.RecordBatch) -> dict:
        texts = _words(block.column(2))
        words, checks, counts = _hashed(texts, table)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(np.arange(len(words)) + window <= np.repeat(np.cumsum(counts), counts))
        hashes, checks = _window_hashes(words, checks, at, window)
        found = _is_listed(hashes ^ (checks.astype(np.int64) << 32), text[at], block.column(1), len(counts))
        size = len(words) + 1
        edges = np.bincount(at[found], minlength=size) - np.bincount(at[found] + window, minlength=size)
        stays = np.split(np.cumsum(edges)[:-1] == 0, np.cumsum(counts)[:-1])
        kept = [b" ".join([word for word, stay in zip(own, mask) if stay]) for own, mask in zip(texts, stays)]
        return {
            "whole_sha256": [hashlib.sha256(b" ".join(own)).hexdigest() for own in texts],
            "n_removed": pa.array([int((~mask).sum()) for mask in stays], pa.int64()),
            "cut_text": pa.array([text.decode() for text in kept], pa.string()),
            "cut_sha256": [hashlib.sha256(text).hexdigest() for text in kept],
        }

    def summary(block: pa.RecordBatch) -> dict:
        texts = _words(block.column(1))
        return {
            "n_words": pa.array(list(map(len, texts)), pa.int64()),
            "whole_sha256": [hashlib.sha256(b" ".join(own)).hexdigest() for own in texts],
        }

    table = WordTable(word_hashes)
    names = stored(map_texts(docs, name_text, "hash array<bigint>"), "names")
    shared = seen_twice(names, ["hash"], "shared-names")
    texts = docs.select("doc_id", "text").join(listed_by_document(names, shared, F.col("hash")), "doc_id")
    texts = stored(texts, "texts-with-shared-names")
    remove_stored(names, shared)
    windows = map_texts(texts, name_windows, "hash array<bigint>, check array<int>", keep=["doc_id", "listed"])
    windows = stored(windows.drop("listed"), "windows")
    repeated = seen_twice(windows, ["hash", "check"], "repeated-windows")
    # One number for both: windows of one text with the same hash but another check differ in it.
    both = F.col("hash").bitwiseXOR(F.shiftleft(F.col("check").cast("bigint"), 32))
    found = texts.drop("listed").join(listed_by_document(windows, repeated, both), "doc_id")
    changed = map_texts(
        found, cut, "whole_sha256 string, n_removed bigint, cut_text string, cut_sha256 string", keep=["doc_id", "listed"]
    )
    changed = stored(changed.drop("listed").dropDuplicates(["doc_id", "whole_sha256"]), "cut-texts")
    remove_stored(texts, windows, repeated)
    whole = map_texts(docs, summary, "n_words bigint, whole_sha256 string")
    return whole.join(changed, ["doc_id", "whole_sha256"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
        F.col("cut_text").alias("kept_text"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every row of ``documents``."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_text")
