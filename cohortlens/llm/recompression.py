"""Grammar symbols that equal passages share, by recompression of word sequences.

Rounds replace symbols by longer ones.  A run round names each maximal run of
one symbol; a pair round splits the alphabet in two by hash and names each pair
of a left symbol followed by a right one.  A name is a hash of what it stands
for, so it is the same in every text without any exchange between tasks.

Equal passages therefore get equal symbols inside, wherever they stand; only
near their ends does the surrounding text matter.  Each symbol carries its
reach: the stretch of words that alone decided that it exists.  Two texts that
share the words of a reach share the symbol.
"""

from __future__ import annotations

import numpy as np

from cohortlens.llm.near_duplicates import mixed

#: "r" is a run round and "p" a pair round.
ROUNDS = "rpppppp"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _run_round(name: np.ndarray, text: np.ndarray) -> tuple:
    """Where each run starts, its size and name, and whether it looked before and after itself."""
    at = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])))
    size = np.diff(at, append=len(name))
    joined = np.where(size > 1, mixed(name[at] * _STEP + size.astype(np.uint64)), name[at])
    return at, size, joined, np.ones(len(at), bool), np.ones(len(at), bool)


def _pair_round(name: np.ndarray, text: np.ndarray, turn: int) -> tuple:
    """The same for pairs; a single left symbol looked after itself, a single right one before."""
    right = (mixed(name + np.uint64(turn) * _STEP) & np.uint64(1)).astype(bool)
    second = np.append(False, ~right[:-1] & right[1:] & (text[1:] == text[:-1]))
    at = np.flatnonzero(~second)
    size = np.diff(at, append=len(name))
    two = size > 1
    other = np.minimum(at + 1, len(name) - 1)
    joined = np.where(two, mixed(mixed(name[at]) + name[other] * _STEP), name[at])
    return at, size, joined, ~two & right[at], ~two & ~right[at]


def reaches(words: np.ndarray, counts: np.ndarray, rounds: str = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of the reach of every top symbol, and its text.

    A reach that needs to know that a text begins or ends goes one word beyond it.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    name, first, last = words, np.arange(len(words)), np.arange(len(words))
    begins, ends = np.cumsum(counts) - counts - 1, np.cumsum(counts)
    for turn, kind in enumerate(rounds if len(words) else ""):
        found = _run_round(name, text) if kind == "r" else _pair_round(name, text, turn)
        at, size, joined, before, after = found
        end = at + size
        low, high = np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)
        text_at = text[at]
        previous = np.maximum(at - 1, 0)
        seen = np.where((at > 0) & (text[previous] == text_at), first[previous], begins[text_at])
        low = np.where(before, np.minimum(low, seen), low)
        following = np.minimum(end, len(name) - 1)
        seen = np.where((end < len(name)) & (text[following] == text_at), last[following], ends[text_at])
        high = np.where(after, np.maximum(high, seen), high)
        name, first, last, text = joined, low, high, text_at
    return first, last, text
