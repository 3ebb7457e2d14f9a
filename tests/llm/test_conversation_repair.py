"""Cheapest repairs against dynamic programming over all edit strings. All turns are made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexicount.llm.conversation_repair import EditAuction, apply_edits, repair_conversations

turns = st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from(["", "", "", "truncated", "blank", "duplicate"])), max_size=60)
IN_ORDER = re.compile(r"(s?(ua)+)?")


def cheapest(marks) -> tuple[int, str]:
    """The least (cost, letters), by the last role's initial, from the end to the start."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best: dict[str, tuple] = {}
    for i in reversed(range(len(marks) + 1)):
        now = {}
        for last, role in after.items():
            ways = [(0, "")] if i == len(marks) and last in ("", "a") else []
            if i < len(marks):
                initial, problem = marks[i]
                ways.append((3 + best[last][0], "D" + best[last][1]))
                if problem in ("", "truncated"):
                    more = int(problem == "truncated")
                    ways.append((2 + more + best[role][0], "R" + best[role][1]))
                    if initial == role or (initial == "s" and last == ""):
                        ways.append((more + best[initial][0], "K" + best[initial][1]))
            now[last] = min(ways, default=(10**9, ""))
        for _ in range(4):
            for last, role in after.items():
                now[last] = min(now[last], (2 + now[role][0], "I" + now[role][1]))
        best = now
    return best[""]


@settings(max_examples=400, deadline=None)
@given(turns)
def test_auction_finds_the_least_of_the_cheapest_repairs(marks):
    assert EditAuction(marks).edits() == cheapest(marks)


@settings(max_examples=100, deadline=None)
@given(turns)
def test_repaired_roles_are_in_order(marks):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    said = [(roles[initial], str(i)) for i, (initial, _) in enumerate(marks)]
    left = apply_edits(said, EditAuction(marks).edits()[1])
    assert IN_ORDER.fullmatch("".join(role[0] for role, _ in left))


def test_long_conversation():
    marks = [("u", "")] * 3000
    assert EditAuction(marks).edits() == cheapest(marks)


def test_odd_rows(spark):
    rows = [
        (1, 4, "assistant", "Two."), (1, None, "system", "Be brief."), (1, 2, "user", "One and one?"), (1, 4, "assistant", "Two."),
        (2, 1, None, None), (3, 0, "user", "x" * 300_000), (None, 0, "user", "Hm."),
    ]
    df = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert tuple(found[1])[1:8] == (1, 0, 1, 0, 1, 3, "KKKD")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be brief."), ("user", "One and one?"), ("assistant", "Two.")]
    assert (found[2].blank, found[2].cost, found[2].audit, found[2].repaired) == (1, 3, "D", [])
    assert (found[3].truncated, found[3].cost, found[3].audit) == (1, 3, "D")
    assert found[None].audit == "KI"
    assert repair_conversations(df.limit(0)).count() == 0
