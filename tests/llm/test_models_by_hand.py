"""Decoding and text filters against slow, plain versions, on random numbers and made-up words."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest

from cohortlens.llm import line_quality, toxicity


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    counts = np.array([3, 0, 7, 1, 5, 7])
    scores, follows = rng.normal(0, 1, counts.sum()), rng.normal(0, 1, (2, 2))
    labels = line_quality.decode(scores, counts, follows)

    def worth(own: np.ndarray, path: tuple) -> float:
        return sum(own[np.array(path) == 1]) + sum(follows[a, b] for a, b in itertools.pairwise(path))

    for end, size in zip(np.cumsum(counts), counts):
        own = scores[end - size : end]
        best = max(itertools.product((0, 1), repeat=int(size)), key=lambda path: worth(own, path)) if size else ()
        assert tuple(labels[end - size : end]) == best


def table_rows(word: str) -> list[int]:
    bare = word.strip(toxicity.PUNCTUATION)
    names = [bare] * bool(bare) + [f"{bare[:size]}*" for size in toxicity.STEMS if len(bare) >= size]
    return [zlib.crc32(name.encode()) % toxicity.GAP for name in names]


def test_filters_respond_as_if_slid_over_each_text():
    rng = np.random.default_rng(8)
    steps, filters = sum(toxicity.WIDTHS), toxicity.FILTERS * len(toxicity.WIDTHS)
    responses = rng.normal(0, 1, (toxicity.ROWS, steps, toxicity.FILTERS))
    responses[toxicity.GAP] = 0  # what lies beside a text says nothing
    model = toxicity.ToxicityModel(responses, rng.normal(0, 1, filters), rng.normal(0, 1, filters), 0.5)
    words = ["plain", "Words,", "wordless", "a", "--", "(and)", "gardens", "gardening"]
    texts = [" ".join(rng.choice(words, size)) for size in (1, 2, 3, 9, 40)] + ["", None]
    got = toxicity.raw_scores(model, texts, toxicity.response_table(model))
    for text, score in zip(texts, got):
        own = [table_rows(word) for word in (text or "").lower().split()]
        strongest, step = [], 0
        for width in toxicity.WIDTHS:
            slid = [np.zeros(toxicity.FILTERS)]  # the filters may also stand just after the text
            for at in range(len(own)):
                slid.append(sum(responses[row, step + k] for k, rows in enumerate(own[at : at + width]) for row in rows) + slid[0])
            strongest.append(np.max(slid, 0))
            step += width
        expected = np.maximum(np.concatenate(strongest) + model.bias, 0) @ model.weights + model.offset
        assert score == pytest.approx(expected)
