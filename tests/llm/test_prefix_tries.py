"""The prefix trie against a plain dictionary of all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cohortlens.llm import prefix_tries

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(turns: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}

    def walk(node) -> tuple[int, int]:
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children[node]:
            more = walk(child)
            leaves, saved = leaves + more[0], saved + more[1]
        parent = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node)] = (parent, len(members[node]), len(children[node]), leaves, saved)
        return leaves, saved

    if members:
        walk(())
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_trie(spark, seed):
    """Turns made up for the test: few different texts, one very long conversation and one often repeated."""
    rng = random.Random(seed)
    turns = {}
    for conv_id in rng.sample(range(-50, 1000), 150):
        length = rng.choice([0, 1, 2, 3, 5, 9])
        turns[conv_id] = [(rng.choice(["user", ""]), rng.choice(["", "é", "hello"])) for _ in range(length)]
    same = [("user", f"t{i}") for i in range(130)]
    turns |= {2000: same, 2001: same[:129], 2002: [*same[:100], ("user", "other")]}
    turns |= {3000 + i: [("user", "hi"), ("assistant", "ho")] for i in range(60)}
    rows = [
        (conv_id, None if at == 0 else at, role or None, text or None)
        for conv_id, said in turns.items() for at, (role, text) in enumerate(said)
    ]
    rng.shuffle(rows)
    every = spark.createDataFrame([(conv_id,) for conv_id in turns], "conv_id bigint")
    trie = prefix_tries.prefix_trie(spark.createDataFrame(rows, TURNS), every)
    got = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars)
        for r in trie.nodes.collect()
    }
    assert got == plain_trie(turns)
    assert {r.conv_id: r.depth for r in trie.ends.collect()} == {c: len(said) for c, said in turns.items()}


def test_repeated_turns_extra_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "b"), (None, 0, "user", "x")], TURNS)
    rows = rows.selectExpr("*", "9 AS depth", "9 AS key_a")
    nodes = prefix_tries.prefix_trie(rows).nodes
    assert sorted((r.depth, r.n_convs, r.saved_chars) for r in nodes.collect()) == [(0, 1, 0), (1, 1, 0), (2, 1, 0)]
    assert prefix_tries.prefix_trie(rows.limit(0)).nodes.count() == 0
