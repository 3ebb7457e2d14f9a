"""Keyword hits that readers of a page can see, and those in tags, scripts, styles and comments.

Whether a place is markup depends on everything before it. Each line is
reduced to what it does to the reading state: for every state it can begin in,
the state it ends in and the hits it shows. Such steps combine in order, first
within blocks of a page and then over its blocks, so that a page of any size
is spread over many tasks and no text is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.finder import keyword_finder
from lexicount.functions.text import may_hold_any, lower_text
from lexicount.sources.corpus import LINE_BLOCK_BYTES

TEXT, TAG, COMMENT, SCRIPT, STYLE = range(5)
OPENING = re.compile(r"<(?:(?P<comment>!--)|(?P<script>script)|(?P<style>style)|[a-z/!?])")
OPENS = {None: TAG, "comment": COMMENT, "script": SCRIPT, "style": STYLE}
CLOSING = {TAG: ">", COMMENT: "-->", SCRIPT: "</script>", STYLE: "</style>"}
SAME = list(range(5))

HITS = "array<struct<keyword:int,n:bigint,visible:array<bigint>>>"
STEP = pa.schema([
    ("doc_id", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("next", pa.list_(pa.int32())),
    ("hits", pa.list_(pa.struct([("keyword", pa.int32()), ("n", pa.int64()), ("visible", pa.list_(pa.int64()))]))),
])
STEP_COLUMNS = f"doc_id string, block bigint, place bigint, next array<int>, hits {HITS}"


def read_markup(line: str, state: int) -> tuple[int, list[int], list[int]]:
    """The state after a lower-cased line, and where its visible stretches start and end."""
    at, starts, ends = 0, [], []
    while True:
        if state != TEXT:
            closing = CLOSING[state]
            found = line.find(closing, at)
            if found < 0:
                return state, starts, ends
            at = found + len(closing)
        starts.append(at)
        opening = OPENING.search(line, at)
        if opening is None:
            ends.append(len(line))
            return TEXT, starts, ends
        ends.append(opening.start())
        state, at = OPENS[opening.lastgroup], opening.end()


def line_step(line: str, hits: dict[int, list[int]]) -> tuple[list[int], list[dict]]:
    """What a line does: the state after it for each state before it, and each keyword's hits and visible hits."""
    readings = [read_markup(line, state) for state in SAME]

    def visible(reading, places: list[int]) -> int:
        _, starts, ends = reading
        before = (bisect_right(starts, p) - 1 for p in places)
        return sum(k >= 0 and p < ends[k] for k, p in zip(before, places))

    counted = [{"keyword": k, "n": len(p), "visible": [visible(r, p) for r in readings]} for k, p in hits.items()]
    return [r[0] for r in readings], counted


def _combined(steps: DataFrame, keys: list[str]) -> DataFrame:
    """One step for all steps with equal ``keys``, taken by ``place``; a repeated place counts once."""

    def run(batches):
        done, key, last, after, totals = [], None, None, SAME, {}

        def result():
            hits = [{"keyword": k, "n": n, "visible": v} for k, (n, v) in totals.items()]
            return {"doc_id": key[0], "block": None, "place": key[1] if len(key) > 1 else None, "next": after, "hits": hits}

        for batch in batches:
            for doc_id, block, place, following, hits in zip(*(c.to_pylist() for c in batch.columns)):
                own = (doc_id, block)[: len(keys)]
                if own != key:
                    if key is not None:
                        done.append(result())
                    key, last, after, totals = own, None, SAME, {}
                if place == last:
                    continue
                last = place
                for hit in hits:
                    n, seen = totals.get(hit["keyword"], (0, [0] * 5))
                    totals[hit["keyword"]] = (n + hit["n"], [s + hit["visible"][q] for s, q in zip(seen, after)])
                after = [following[q] for q in after]
            if len(done) > 1000:
                yield pa.RecordBatch.from_pylist(done, schema=STEP)
                done = []
        if key is not None:
            done.append(result())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=STEP)

    return steps.repartition(*keys).sortWithinPartitions(*keys, "place").mapInArrow(run, STEP_COLUMNS)


def visible_keyword_hits(lines: DataFrame, keywords: Sequence[str], block_bytes: int = LINE_BLOCK_BYTES) -> DataFrame:
    """``(doc_id, keyword, n, n_visible)`` with ``n > 0``: each keyword's hits, and those that begin outside markup.

    ``lines`` is ``(doc_id, byte_offset, line)``, copies allowed. Every keyword
    is counted on its own. Markup is a comment, a script or style element, or
    any other tag; it can span lines, and what is never closed runs to the
    page's end.
    """
    keywords = tuple(keywords)
    low = F.col("low")
    # Other lines neither change the state nor hold a hit.
    needed = low.contains("<") | low.contains(">") | may_hold_any(low, keywords)
    block = F.floor(F.col("byte_offset") / block_bytes).cast("bigint")
    given = lines.select("doc_id", block.alias("block"), F.col("byte_offset").cast("bigint").alias("place"), lower_text(F.col("line")).alias("low"))

    def read(batches):
        finder = keyword_finder(keywords)
        for batch in batches:
            steps = [line_step(line, finder.hits(line)) for line in batch.column(3).to_pylist()]
            following, hits = (pa.array([s[k] for s in steps], STEP.field(3 + k).type) for k in range(2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], following, hits], names=STEP.names)

    steps = given.where(needed).mapInArrow(read, STEP_COLUMNS)
    blocks = _combined(steps, ["doc_id", "block"])
    pages = _combined(blocks, ["doc_id"])
    names = F.array(*map(F.lit, keywords))
    return pages.select("doc_id", F.inline("hits")).select(
        "doc_id", names[F.col("keyword")].alias("keyword"), "n", F.col("visible")[TEXT].alias("n_visible")
    )
