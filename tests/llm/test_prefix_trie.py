"""The prefix trie against a dictionary of all beginnings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lexicount.llm.prefix_trie import prefix_trie


def nodes(conversations: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, said in conversations.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(conv_id)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saving, out = {}, {}, set()
    for start in sorted(members, key=len, reverse=True):
        inside, below = members[start], children[start]
        leaves[start] = sum(leaves[c] for c in below) or 1
        size = len(start[-1][1].encode()) if start else 0
        saving[start] = (len(inside) - 1) * size + sum(saving[c] for c in below)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(inside), len(start), parent, len(inside), len(below), leaves[start], saving[start], sha))
    return out


def _check(spark, conversations: dict[int, tuple], container: int) -> None:
    rows = [(c, i or None, role, text, "other") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, heads string")
    known = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, known, container).collect()
    assert {tuple(r) for r in found} == nodes(conversations)
    assert len(found) == len(nodes(conversations))


@pytest.mark.parametrize("container", [3, 1000])
def test_trie_equals_all_beginnings(spark, container):
    dice = random.Random(7)
    start = [("user", "é" * 9), ("assistant", "b"), ("user", "")]
    said = {c: [("user", dice.choice("ab")) for _ in range(dice.randrange(5))] for c in range(0, 60_000, 1000)}
    said |= {c: start + [("assistant", dice.choice("abc"))] * dice.randrange(4) for c in range(1, 40)}
    said |= {c: said[1] for c in range(100, 130)}
    _check(spark, {c: tuple(s) for c, s in said.items()}, container)


def test_one_beginning_for_all(spark):
    same = (("user", "x" * 100_000), ("assistant", "y"))
    _check(spark, {1: same, 2: same, 3: (*same, ("user", "z"))}, 1)


def test_null_and_missing_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None), (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    known = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {tuple(r) for r in prefix_trie(turns, known).collect()}
    assert found == nodes({1: (("", ""),), 2: ()})
    assert prefix_trie(turns.limit(0), known.limit(0)).count() == 0
