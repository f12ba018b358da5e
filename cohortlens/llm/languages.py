"""Language of each document, with spans where a text changes language.

Each word is scored for every language by its letters: the script it is written
in rules out languages that never use that script, and n-gram frequencies rank
the rest.  A Viterbi pass over the words then finds the best labelling, where
changing the language between two words costs a fixed penalty, so a stray
foreign word does not start a span but a quoted sentence does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import class_sample, held_out
from cohortlens.llm.text_blocks import WordTable, map_texts, starts_of, sum_by_text

UNKNOWN = "und"
RESULT = "lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,n_words:bigint>>"

#: First code point of each script's main blocks, in order; Latin comes first and 0 ends a range.
SCRIPT_STARTS = (
    (0x0000, 1),  # Latin
    (0x0370, 2),  # Greek
    (0x0400, 3),  # Cyrillic
    (0x0530, 4),  # Armenian
    (0x0590, 5),  # Hebrew
    (0x0600, 6),  # Arabic
    (0x0900, 7),  # Devanagari
    (0x0980, 8),  # other Indic scripts
    (0x0E00, 9),  # Thai and Lao
    (0x0F00, 10),  # other South-East Asian scripts
    (0x10A0, 11),  # Georgian
    (0x1100, 12),  # Hangul letters
    (0x1200, 13),  # Ethiopic and others
    (0x1E00, 1),  # Latin with more accents
    (0x1F00, 2),  # Greek with more accents
    (0x2000, 13),  # symbols and others
    (0x3040, 14),  # kana
    (0x3400, 15),  # Han
    (0xA000, 13),  # others
    (0xAC00, 12),  # Hangul
    (0xD7B0, 13),  # others
    (0xF900, 15),  # Han
    (0xFB00, 13),  # presentation forms and others
    (0x20000, 15),  # Han
)
N_SCRIPTS = 16
TABLE_BITS = 16


@dataclass
class LanguageModel:
    """Languages, n-gram log probabilities (slot, language) and allowed scripts (script, language)."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its letters and script; per letter position two table slots, words by sizes."""
    points = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    sizes = np.diff(np.flatnonzero(points == 10), prepend=-1)
    now = np.where(letter, points, 0).astype(np.uint64)
    one, two = np.roll(now, 1), np.roll(now, 2)
    two[one == 0] = 0
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - TABLE_BITS)
    pair = (now << np.uint64(21)) | one
    slots = np.stack([(pair * mix) >> shift, (((pair << np.uint64(21)) ^ (two + np.uint64(1))) * mix) >> shift])
    slots[:, (now == 0) & (one == 0)] = 1 << TABLE_BITS
    starts, numbers = zip(*SCRIPT_STARTS)
    script = np.where(letter, np.array(numbers)[np.searchsorted(starts, points, "right") - 1], 0)
    return (
        np.add.reduceat(letter.astype(np.int64), starts_of(sizes)),
        np.maximum.reduceat(script, starts_of(sizes)),
        slots.astype(np.int64),
        sizes,
    )


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn n-gram frequencies and the scripts of every language from labelled texts."""
    names = sorted(set(languages))
    counts = np.zeros((len(names), (1 << TABLE_BITS) + 1))
    scripts = np.zeros((N_SCRIPTS, len(names)))
    for text, language in zip(texts, languages):
        if words := text.lower().split():
            k = names.index(language)
            n_letters, script, slots, _ = _word_grams(words)
            counts[k] += np.bincount(slots.ravel(), minlength=counts.shape[1])
            scripts[:, k] += np.bincount(script, n_letters, N_SCRIPTS)
    counts = counts[:, :-1] + 0.5
    grams = np.log(counts / counts.sum(1, keepdims=True)) if names else counts
    used = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    grams = np.vstack([grams.T, np.zeros((1, len(names)))])
    return LanguageModel(names, grams.astype(np.float32), used)


def score_words(words: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log score of each word for every language, relative to its best, and its letters."""
    if not words:
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64)
    n_letters, script, slots, sizes = _word_grams(words)
    by_point = model.grams[slots[0]] + model.grams[slots[1]]
    scores = np.add.reduceat(by_point, starts_of(sizes))
    allowed = model.scripts[script]
    # A script that no language was learned with says nothing about the language.
    scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, -1e4)
    scores[~allowed.any(1)] = 0
    return (scores - scores.max(1, keepdims=True)).astype(np.float32), n_letters


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words of all texts, where a change of label costs ``penalty``.

    The texts advance together, one word at a time, longest first.
    """
    order = np.argsort(-counts, kind="stable")
    first, sizes = starts_of(counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    number = np.min_scalar_type(scores.shape[1])
    came_from = np.zeros(scores.shape, number)
    stay = np.arange(scores.shape[1], dtype=number)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at, now = first[:n] + t, total[:n]
        best = now.argmax(1)
        moved = now[np.arange(n), best] - penalty
        keep = now >= moved[:, None]
        came_from[at] = np.where(keep, stay, best[:, None])
        now[:] = np.where(keep, now, moved[:, None]) + scores[at]
    labels = np.zeros(len(scores), number)
    state = total.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and spans.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    them.  A null text and one without a letter give ``und``, score 0 and no
    spans; so does every text if nothing was learned.  A text only in unknown
    scripts gets the first language by name.  Repeated rows are scored each.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    n_languages = len(model.languages)

    def run(block: pa.RecordBatch) -> dict:
        texts = [(text or "").lower().split() if n_languages else [] for text in block.column(1).to_pylist()]
        rows, counts = table.look_up(texts)
        scores, n_letters = (column[rows] for column in table.columns)
        labels = best_path(scores, counts, penalty)
        letters = np.zeros((len(rows), max(1, n_languages)))
        letters[np.arange(len(rows)), labels] = n_letters
        by_text = sum_by_text(letters, counts)
        total = by_text.sum(1)
        known = total > 0
        # A span starts with each text and wherever the label changes.
        text_of = np.repeat(np.arange(len(counts)), np.where(known, counts, 0))
        shown = np.repeat(known, counts)
        labels, word = labels[shown], (np.arange(len(rows)) - np.repeat(starts_of(counts), counts))[shown]
        change = np.flatnonzero((np.diff(labels, prepend=255) != 0) | (word == 0))
        lengths = np.diff(change, append=len(labels))
        spans = pa.StructArray.from_arrays(
            [pa.array(names[labels[change]], pa.string()), pa.array(word[change]), pa.array(lengths)],
            ["lang", "first_word", "n_words"],
        )
        per_text = np.bincount(text_of[change], minlength=len(counts))
        return {
            "lang_pred": pa.array(np.where(known, names[by_text.argmax(1)], UNKNOWN), pa.string()),
            "score": by_text.max(1) / np.maximum(total, 1),
            "spans": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), spans),
        }

    table = WordTable(lambda words: score_words(words, model))
    return map_texts(docs, run, RESULT)


def learn_languages(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on about ``per_language`` documents of each ``lang`` value, none of them held out."""
    known = docs.where(~held_out() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sample = class_sample(known, "lang", per_language).select("text", "lang").collect()
    return fit([row.text for row in sample], [row.lang for row in sample])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from the rows not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = label_languages(docs, learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Texts that are null, empty or hold no letter go.
    """
    found = label_languages(docs.select("doc_id", "text"), learn_languages(docs))
    known = found.where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("__known_id"))
    return docs.join(known, F.col("doc_id") == F.col("__known_id"), "left_semi")
