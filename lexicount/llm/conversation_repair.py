"""Repair of conversations at least cost, by an auction algorithm for shortest paths.

A conversation is in order if its roles read: nothing, or one system turn at
most and then user and assistant in turn, the assistant last. Each turn is
kept, given another role or deleted, and empty turns may be inserted. These
edits are the arcs of a lattice whose nodes are ``(turns passed, last role)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
LEGAL = {"su", "ua", "au"}
BLOCK_TURNS = 16
BATCH_CHARS = 1 << 22
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired array<struct<role:string,text:string>>"
)
ARROW = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def fault(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """The first fault of a turn: 'blank', 'duplicate' of one in ``seen``, 'truncated' (no closing mark), or ''."""
    end = text.rstrip(WHITE)[-1:]
    if not end:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if end in ".!?" else "truncated"


class EditAuction:
    """Cheapest edits of one conversation, given each turn's role initial and fault.

    Every node bids: its price is a lower bound on the cost from there to the
    end. A path grows from a node along the arc of least cost plus price. If
    that sum exceeds the node's own price, the price rises to it and the path
    steps back; prices never fall. A path that reaches a node of known price
    has shown its own nodes' prices to be exact. Among equally cheap arcs the
    one with the least letter is taken, so the path found spells the least of
    all cheapest edit strings.

    Prices become exact from the last turn to the first, a block of turns at a
    time, so paths stay short and the work grows with the conversation's length.
    """

    def __init__(self, turns: list[tuple[str, str]]):
        self.turns = turns
        self.price = [[0] * 4 for _ in range(len(turns) + 1)]

    def _open(self, start: int, known: int) -> None:
        """First prices of a block: what its faults cost at least, on top of the cheapest known node after it."""
        least = min(self.price[known])
        for at in range(known - 1, start - 1, -1):
            least += {"blank": 3, "duplicate": 3, "truncated": 1}.get(self.turns[at][1], 0)
            self.price[at] = [least] * 4

    def _arcs(self, at: int, last: int) -> Iterator[tuple[int, str, int, int]]:
        """``(cost, letter, turns passed, last role)`` of each edit, by letter: Delete, Insert, Keep, Rerole."""
        if at < len(self.turns):
            yield 3, "D", at + 1, last
        yield 2, "I", at, NEXT[last]
        if at < len(self.turns):
            initial, problem = self.turns[at]
            if problem in ("", "truncated"):
                extra = int(problem == "truncated")
                if initial == ROLES[NEXT[last]][0]:
                    yield extra, "K", at + 1, NEXT[last]
                elif initial == "s" and last == START:
                    yield extra, "K", at + 1, SYSTEM
                yield 2 + extra, "R", at + 1, NEXT[last]

    def _path(self, at: int, last: int, known: int) -> tuple[str, int, int]:
        """Edits from a node to the first one after ``known`` turns, or to the end, and where they lead."""
        path, n = [("", at, last)], len(self.turns)
        while True:
            _, at, last = path[-1]
            if at == known < n or (at == n and last in (START, ASSISTANT)):
                return "".join(letter for letter, _, _ in path), at, last
            best = min(((cost + self.price[i][q], letter, i, q) for cost, letter, i, q in self._arcs(at, last)))
            if best[0] > self.price[at][last]:
                self.price[at][last] = best[0]
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best[1:])

    def edits(self) -> tuple[int, str]:
        """The least cost and its edits' letters in order."""
        n = len(self.turns)
        for start in range((n - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
            self._open(start, min(n, start + BLOCK_TURNS))
            for last in range(4) if start else ():
                self._path(start, last, start + BLOCK_TURNS)
        at, last, letters = 0, START, []
        while at < n or last not in (START, ASSISTANT):
            more, at, last = self._path(at, last, at + BLOCK_TURNS)
            letters.append(more)
        return self.price[0][START], "".join(letters)


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns that a string of edits leaves."""
    out, at, last = [], 0, START
    for letter in letters:
        if letter == "I":
            last = NEXT[last]
            out.append((ROLES[last], ""))
            continue
        role, text = turns[at]
        at += 1
        if letter == "D":
            continue
        last = SYSTEM if letter == "K" and role[0] == "s" else NEXT[last]
        out.append((role if letter == "K" else ROLES[last], text))
    return out


def _report(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    seen: set[tuple[str, str]] = set()
    marks = []
    for role, text in turns:
        marks.append((role[:1], fault(role, text, seen)))
        seen.add((role, text))
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    faults = [m[1] for m in marks]
    illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(marks, marks[1:]))
    cost, letters = EditAuction(marks).edits()
    repaired = [{"role": r, "text": t} for r, t in apply_edits(turns, letters)]
    return (conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, repaired)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are not read.
    Turns come in the order of ``turn``, null first, ties by role and text, and
    null roles and texts count as empty. Rows without conv_id form one
    conversation. Keeping a turn is free, another role costs 2, deleting 3 and
    an inserted empty turn 2; blank and duplicate turns must go, and a truncated
    turn that stays adds 1. ``audit`` has one letter for each edit (K, R, D, I);
    of equally cheap repairs the one with the least string is taken.

    The rows are shuffled once. A task reads them in order and holds one
    conversation at a time, which has to fit its memory.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in filled.columns]

    def run(batches):
        done, size = [], 0
        conv_id, numbers, said = None, [], []

        def table():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), ARROW)], schema=ARROW)

        for batch in batches:
            for key, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if said and key != conv_id:
                    done.append(_report(conv_id, numbers, said))
                    numbers, said = [], []
                    if size > BATCH_CHARS:
                        yield table()
                        done, size = [], 0
                conv_id = key
                numbers.append(number)
                said.append((role, text))
                size += len(text) + 50
        if said:
            done.append(_report(conv_id, numbers, said))
        if done:
            yield table()

    return filled.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, REPORT)
