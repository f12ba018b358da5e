"""Keeping documents that are mostly content, judged line by line.

Counts over the whole text reject documents that are too short or repeat
themselves.  For the rest a linear-chain conditional random field labels each
line as content or boilerplate: it scores simple traits of the line, and how
likely the labels of neighbouring lines follow each other, and Viterbi decoding
finds the best labelling of all lines together.  A document stays if content
lines hold at least half of its letters.

Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import class_sample
from cohortlens.llm.near_duplicates import mixed
from cohortlens.llm.text_blocks import WordTable, map_texts, starts_of, sum_by_text

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?.,;:-_=/()[]{}'\"0123456789"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Each trait of a line takes one of this many values.
TRAITS, VALUES = 7, 8
RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double"
)


@dataclass
class LineModel:
    """Score of content over boilerplate for each trait value, and of label pairs (from, to)."""

    traits: np.ndarray
    follows: np.ndarray


def _eighths(part: int, whole: int) -> int:
    """0 for none, then up to 7 for ever larger shares."""
    return 0 if part <= 0 else 1 + min(6, 14 * part // whole)


def line_traits(line: bytes, words: list[bytes], repeated: bool) -> tuple[int, ...]:
    """What the model sees of one line that has words."""
    size = len(line)
    return (
        min(7, size.bit_length() - 1) if size > 1 else 0,
        _eighths(size - len(line.translate(None, SYMBOLS)), size),
        _eighths(size - len(line.translate(None, CAPITALS)), size),
        _eighths(size - len(line.translate(None, MARKS)), size),
        _eighths(len(words) - len(set(words)), len(words)),
        min(7, size // len(words) // 2),
        2 * repeated + (line.rstrip()[-1:] in b".!?"),
    )


def read_lines(text: bytes) -> tuple[list[tuple[int, ...]], list[int], int]:
    """Traits and sizes of the lines that have words, and how many equal an earlier one."""
    traits, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        if words := line.split():
            traits.append(line_traits(line, words, line in seen))
            sizes.append(len(line))
            seen.add(line)
    return traits, sizes, len(traits) - len(seen)


def repeated_words(words: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words inside windows of words that its text holds twice or more."""
    n = len(words)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
    at = np.flatnonzero(left >= window)
    hashes = mixed(text[at].astype(np.uint64) + np.uint64(1 << 40))
    spread = mixed(words.astype(np.uint64) + np.uint64(1))
    for k in range(window):
        hashes += spread[at + k] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.bincount(at[twice], minlength=n + window) - np.bincount(at[twice] + window, minlength=n + window)
    return sum_by_text((np.cumsum(edges)[:n] > 0).astype(np.int64), counts)


def decode(scores: np.ndarray, counts: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Viterbi labels (1 is content) of the lines of all texts; the texts advance together."""
    order = np.argsort(-counts, kind="stable")
    first, sizes = starts_of(counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    total = np.zeros((len(sizes), 2))
    came_from = np.zeros((len(scores), 2), np.int8)
    for t in range(longest):
        now, at = total[: active[t]], first[: active[t]] + t
        steps = now[:, :, None] + (follows if t else 0)
        came_from[at] = steps.argmax(1)
        now[:] = steps.max(1)
        now[:, 1] += scores[at]
    labels, state = np.zeros(len(scores), np.int8), total.argmax(1)
    for t in range(longest - 1, -1, -1):
        at = first[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = came_from[at, state[: active[t]]]
    return labels


def fit(texts: list[bytes], content: list[bool], length: int = 24, rounds: int = 200) -> LineModel:
    """Learn the field's weights by gradient ascent on the likelihood of line labels.

    Every line takes the label of its document.  Lines of documents drawn by
    turns follow each other in the training sequences, so that changes occur.
    """
    rng = np.random.default_rng(7)
    parts = []
    for text, label in zip(texts, content):
        traits = read_lines(text)[0]
        parts += [(traits[i : i + 8], label) for i in range(0, len(traits), 8)]
    if not parts:
        return LineModel(np.zeros((TRAITS, VALUES)), np.zeros((2, 2)))
    order = rng.permutation(len(parts))
    seen = np.array([row for i in order for row in parts[i][0]])
    label = np.array([parts[i][1] for i in order for _ in parts[i][0]], int)
    short = -len(seen) % length
    seen = np.concatenate([seen, np.resize(seen, (short, TRAITS))]).reshape(-1, length, TRAITS)
    label = np.concatenate([label, np.resize(label, short)]).reshape(-1, length)
    slots = seen + VALUES * np.arange(TRAITS)
    # Both labels weigh the same, however many lines each has.
    share = label.mean()
    balance = np.log((1 - share + 1e-3) / (share + 1e-3))
    weights, follows, n = np.zeros(TRAITS * VALUES), np.zeros((2, 2)), label.size
    pairs = np.bincount((2 * label[:, :-1] + label[:, 1:]).ravel(), minlength=4).reshape(2, 2)
    for _ in range(rounds):
        scores = weights[slots].sum(2)
        ahead, back = np.zeros((2, *label.shape, 2))
        for t in range(length):
            if t:
                ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1)
            ahead[:, t, 1] += scores[:, t]
        for t in range(length - 2, -1, -1):
            after = back[:, t + 1] + np.stack([np.zeros(len(label)), scores[:, t + 1]], 1)
            back[:, t] = np.logaddexp.reduce(follows + after[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole[:, None])
        after = back[:, 1:] + np.stack([np.zeros_like(scores[:, 1:]), scores[:, 1:]], 2)
        expected = np.exp(ahead[:, :-1, :, None] + follows + after[:, :, None, :] - whole[:, None, None, None]).sum((0, 1))
        slope = np.bincount(slots.ravel(), np.repeat((label - chance).ravel(), TRAITS), TRAITS * VALUES)
        weights += 4 * slope / n - 1e-3 * weights
        follows += 4 * (pairs - expected) / n
    weights[:VALUES] += balance
    return LineModel(weights.reshape(TRAITS, VALUES), follows)


def judge_documents(docs: DataFrame, model: LineModel, min_content: float = 0.5) -> DataFrame:
    """One row per document: its counts, whether they reject it, and whether it stays.

    A null or empty text has no words and is rejected by the counts.  Repeated
    rows are judged each.
    """

    def run(block: pa.RecordBatch) -> dict:
        texts = [text or b"" for text in block.column(1).cast(pa.binary()).to_pylist()]
        rows, n_words = table.look_up([text.split() for text in texts])
        repeats = repeated_words(rows, n_words)
        lines = [read_lines(text) for text in texts]
        counts = np.fromiter((len(traits) for traits, _, _ in lines), np.int64, len(lines))
        traits = np.array([row for found, _, _ in lines for row in found], np.int64).reshape(-1, TRAITS)
        labels = decode(model.traits[np.arange(TRAITS), traits].sum(1), counts, model.follows)
        sizes = np.array([size for _, found, _ in lines for size in found], np.int64)
        share = sum_by_text(labels * sizes, counts) / np.maximum(sum_by_text(sizes, counts), 1)
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
        inner = (text.translate(None, BLANKS) for text in texts)
        return {
            "n_words": n_words,
            "word_chars": pa.array([len(x) if x.isascii() else len(x.decode()) for x in inner], pa.int64()),
            "n_symbols": pa.array([len(x) - len(x.translate(None, SYMBOLS)) for x in texts], pa.int64()),
            "n_dup_lines": pa.array([equal for _, _, equal in lines], pa.int64()),
            "n_repeat_words": repeats,
            "base_failed": failed,
            "kept": ~failed & (share >= min_content),
            "content_share": share,
        }

    table = WordTable(lambda words: (np.zeros(len(words), np.int8),))
    return map_texts(docs, run, RESULT)


def learn_lines(docs: DataFrame, labels: DataFrame, per_class: int = 400) -> LineModel:
    """Fit on about ``per_class`` documents of each quality label."""
    chosen = class_sample(labels.select("doc_id", "quality").where("doc_id IS NOT NULL"), "quality", per_class)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("text", "quality").collect()
    return fit([row.text.encode() for row in rows], [row.quality == 1 for row in rows])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every row of ``documents``, with lines learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_documents(docs, learn_lines(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
