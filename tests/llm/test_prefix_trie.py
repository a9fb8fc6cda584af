"""The trie of conversations against one built turn by turn, on short conversations made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from donorlens.llm.jobs import summarize_beginnings
from donorlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def made_up_turns() -> list[tuple]:
    """Conversations that share beginnings of all lengths: one long one, copies, empty and missing texts."""
    rng = random.Random(3)
    told = {c: [(rng.choice(["user", "assistant", None]), rng.choice(["é", "b", "", None])) for _ in range(rng.randrange(1, 12))] for c in range(2, 150)}
    told |= {c: [("user", "hi"), ("assistant", "hello")] for c in range(200, 240)}
    told[300] = [("user", str(i)) for i in range(60)]
    told[301] = told[300][:35]
    rows = [(c, t or None, role, text, "x", "y") for c, turns in told.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return [*rows, (None, 1, "user", "of nobody", "x", "y")]


def built_turn_by_turn(rows: list[tuple], silent: list[int]) -> list[tuple]:
    told = defaultdict(list, {c: [] for c in silent})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            told[c].append((turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in told.items():
        path = tuple(t[1:] for t in sorted(turns))
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        return sum(map(saved, children[node])) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)

    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return [
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves(node), saved(node), digest(node))
        for node, own in list(members.items())
    ]


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: (r[1], r[0]))


def test_counts_equal_a_trie_built_turn_by_turn(spark):
    rows, silent = made_up_turns(), [1, 400]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    every = turns.select("conv_id").union(spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert ordered(summarize_beginnings(turns, every).collect()) == ordered(built_turn_by_turn(rows, silent))


@pytest.mark.parametrize("height", [1, 2, 7, 100])
def test_band_height_changes_nothing(spark, height):
    rows = [r for r in made_up_turns() if r[0] is None or r[0] < 60]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), height=height)
    want = [r[:7] for r in built_turn_by_turn(rows, [])]
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert ordered(found.collect()) == ordered(want)
    assert ends.count() == len({r[0] for r in rows} - {None})


def test_no_conversations_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
