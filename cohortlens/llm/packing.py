"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Which lengths go together is planned on the histogram of piece
lengths alone, so planning costs the same for any number of documents:

1. list patterns of one to three lengths that fill a sequence exactly;
2. fit how often to use each by non-negative least squares to the histogram;
3. round to whole numbers that the histogram can supply;
4. pack what remains by best fit, longest first.

The plan is a list of slots: the pieces of one length, numbered, from some
number on go to consecutive sequences at one offset.  Spark numbers the pieces
of each length in parallel and looks each up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.text_blocks import WordTable, map_texts, starts_of, sum_by_text

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 800_000  # a worker's table of encoded words then takes about 150 MB

_SPLIT_ONLY_BY_PYTHON = re.compile("[\x1c-\x1f]")
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
_MARK_AFTER_WORD = re.compile(r"(?<=[a-zß-öø-ÿ])(?=[^\w\s])")


@cache
def _word_tokens(tokenizer_file: str) -> tuple:
    """The tokenizer and a table of the ids of each blank-separated word, one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    ends_word = np.zeros(1 + max(tokenizer.get_vocab().values()), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words of letters only end in one closing token each, so many can be encoded as one text.
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        plain = list(compress(words, letters))
        _, ids = ids_of([" ".join(plain[at : at + 100]) for at in range(0, len(plain), 100)])
        ends = np.flatnonzero(ends_word[ids]) + 1
        if len(ends) != len(plain):
            return ids_of(words)
        other_sizes, other_ids = ids_of(list(compress(words, ~letters)))
        sizes = np.empty(len(words), np.int64)
        sizes[letters], sizes[~letters] = np.diff(ends, prepend=0), other_sizes
        own = np.repeat(letters, sizes)
        merged = np.empty(len(own), np.uint32)
        merged[own], merged[~own] = ids, other_ids
        return sizes, merged

    return tokenizer, WordTable(encode, limit=KNOWN_WORDS)


def token_ids(texts: list[str | None], tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each text closed by an end mark, and the ids of each.

    The vocabulary splits at white space before anything else, so a text's ids
    are those of its words; each distinct word is encoded once per worker.  Marks after
    a word are words of their own to the vocabulary, and are set apart here too.
    """
    tokenizer, table = _word_tokens(tokenizer_file)
    texts = [text or "" for text in texts]
    # The vocabulary lowers all letters itself.  Doing so first leaves fewer distinct
    # words; beyond Latin-1 letters may change with their neighbours, and special
    # tokens are matched by case, so such texts stay as they are.
    latin = [not ("<|" in t or (not t.isascii() and _BEYOND_LATIN.search(t))) for t in texts]
    plain = [_MARK_AFTER_WORD.sub(" ", t.lower()) if simple else t for t, simple in zip(texts, latin)]
    odd = [i for i, text in enumerate(texts) if _SPLIT_ONLY_BY_PYTHON.search(text)]
    for i in odd:
        plain[i] = ""
    rows, counts = table.look_up([text.split() for text in plain])
    sizes, flat = table.columns
    starts = starts_of(sizes)
    taken = sizes[rows]
    ids = flat[np.repeat(starts[rows] - starts_of(taken), taken) + np.arange(int(taken.sum()))]
    lengths = sum_by_text(taken, counts)
    ends = np.cumsum(lengths)
    if odd:
        parts = np.split(ids, ends[:-1])
        for i in odd:
            parts[i] = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        ids, lengths = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths)
    return np.insert(ids, ends, END_OF_DOCUMENT).astype("<u4"), lengths + 1


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked, the ids.

    A null text counts as empty and gives one piece that holds only the end mark.
    """

    def run(block: pa.RecordBatch) -> dict:
        ids, lengths = token_ids(block.column(1).to_pylist(), tokenizer_file)
        per_text = -(-lengths // capacity)
        piece = np.arange(int(per_text.sum())) - np.repeat(starts_of(per_text), per_text)
        size = np.minimum(np.repeat(lengths, per_text) - piece * capacity, capacity)
        first = starts_of(size)
        columns = [
            pa.array(piece, pa.int32()),
            pa.array(piece * capacity, pa.int64()),
            pa.array(size, pa.int64()),
            pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(first, size)], pa.int64()),
        ]
        names = ["piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(np.append(first, len(ids)).astype(np.int32), ids.astype(np.int32)))
            names.append("ids")
        made = pa.StructArray.from_arrays(columns, names)
        return {"pieces": pa.ListArray.from_arrays(np.append(0, np.cumsum(per_text)).astype(np.int32), made)}

    ids_field = ",ids:array<int>" if with_ids else ""
    schema = f"pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint{ids_field}>>"
    return map_texts(docs, run, schema).select("doc_id", F.inline("pieces"))


def full_patterns(lengths: np.ndarray, capacity: int, step: int = 32) -> np.ndarray:
    """Rows of three lengths, 0 for none, that add up to ``capacity`` and all occur.

    The middle length of a triple is a multiple of ``step``, which keeps the list short.
    """
    occurs = np.zeros(capacity + 1, bool)
    occurs[lengths] = True
    occurs[0] = True
    a, b = np.meshgrid(np.arange(1, capacity + 1), np.arange(0, capacity, step), indexing="ij")
    rows = np.stack([a.ravel(), b.ravel(), capacity - a.ravel() - b.ravel()], 1)
    rows = rows[(rows[:, 2] >= 0)]
    rows = rows[occurs[rows].all(1)]
    return np.unique(np.sort(rows, 1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative repeat counts whose use of each length is closest to the histogram.

    Multiplicative least-squares updates keep every count at or above 0.
    """
    wanted = histogram.astype(float).copy()
    wanted[0] = 0

    def per_pattern(by_length: np.ndarray) -> np.ndarray:
        return by_length[patterns].sum(1)

    target = per_pattern(wanted)
    repeats = target / max(1, len(patterns))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram))
        used[0] = 0
        repeats *= target / np.maximum(per_pattern(used), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Slots (length, first number, repeats, first sequence, offset) that place every piece.

    ``histogram[n]`` is the number of pieces of length ``n``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    next_number = np.zeros(capacity + 1, np.int64)
    slots: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, repeats: int, sequence: int, offset: int) -> None:
        slots.append((length, int(next_number[length]), repeats, sequence, offset))
        next_number[length] += repeats
        left[length] -= repeats

    if left[capacity]:
        sequences = int(left[capacity])
        place(capacity, sequences, 0, 0)
    patterns = full_patterns(np.flatnonzero(left), capacity) if left.any() else np.zeros((0, 3), int)
    whole = np.diff(np.floor(np.cumsum(fit_repeats(patterns, left)) + 1e-6), prepend=0).astype(np.int64)
    for k in np.flatnonzero(whole):
        members = [int(n) for n in patterns[k] if n]
        repeats = min(int(whole[k]), *(int(left[n]) // members.count(n) for n in members))
        if repeats > 0:
            offset = 0
            for n in members:
                place(n, repeats, sequences, offset)
                offset += n
            sequences += repeats

    # Best fit, longest first: open[r] lists ranges of sequences with r tokens free.
    free = bytearray(capacity + 1)
    open_: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def reopen(room: int, sequence: int, count: int) -> None:
        if room and count:
            open_[room].append((sequence, count))
            free[room] = 1

    for n in range(capacity, 0, -1):
        while left[n]:
            room = free.find(1, n)
            if room < 0:
                count = -(-int(left[n]) // (capacity // n))
                reopen(capacity, sequences, count)
                sequences += count
                continue
            sequence, count = open_[room].pop()
            free[room] = bool(open_[room])
            used = min(count, int(left[n]))
            place(n, used, sequence, capacity - room)
            reopen(room, sequence + used, count - used)
            reopen(room - n, sequence, used)
    return np.array(slots, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_group: int = 4000) -> DataFrame:
    """Add sequence_id and offset to a table of pieces with doc_id, piece and length.

    Pieces of one length are numbered in groups of about ``rows_per_group``, so
    a length that very many documents share is spread over tasks.  Equal rows
    are packed one by one.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length").count().collect()  # one row per length: at most ``capacity``
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in sizes:
        histogram[length] = count
    slots = plan_sequences(histogram, capacity)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    groups = spark.createDataFrame(
        [(length, -(-count // rows_per_group)) for length, count in sizes], "length bigint, __groups bigint"
    )
    spread = pieces.join(F.broadcast(groups), "length").withColumn(
        "__group", F.pmod(F.xxhash64("doc_id", "piece"), F.col("__groups"))
    )
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        spread.groupBy("length", "__group")
        .count()
        .select("length", "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    )
    within = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    numbered = (
        spread.withColumn("__number", F.row_number().over(within))
        .join(firsts, ["length", "__group"])
        .select(*pieces.columns, (F.col("__first") + F.col("__number") - 1).alias("__number"))
    )
    slot_lengths, slot_numbers = slots[:, 0], slots[:, 1]
    key = slot_lengths * (1 << 50) + slot_numbers

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("__number").to_numpy()
            found = np.searchsorted(key, batch.column("length").to_numpy() * (1 << 50) + number, "right") - 1
            sequence = slots[found, 3] + number - slots[found, 1]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(slots[found, 4])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    placed = pieces.withColumn("sequence_id", F.lit(0).cast("bigint")).withColumn("offset", F.lit(0).cast("bigint"))
    return numbered.mapInArrow(look_up, placed.schema)


def sequences(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed training sequences themselves: sequence_id, ids and the doc_id of each piece."""
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, with_ids=True), "pieces")
    placed = pack(pieces.drop("ids"), capacity).select("doc_id", "piece", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.select("doc_id", "piece", "ids")
        .join(placed, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes: one row per piece, see ``token_pieces`` and ``pack``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(stored(token_pieces(docs, tokenizer_file), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
