"""Index, visibility, words, trend and consensus against plain models of their rules, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from line_tables import lines_df

import model
from lexicount.functions.finder import KeywordFinder
from lexicount.operators.consensus import consensus_ranking, schulze_ranks
from lexicount.operators.placement import keyword_hits_by_section, shared_line_hits
from lexicount.operators.proximity import keyword_positions, keyword_proximity
from lexicount.operators.trend import dominant_keyword_trend
from lexicount.operators.visibility import visible_keyword_hits
from lexicount.sources.keywords import resolve_all_keyword_lists

FOLDERS = ("small_dir", "odd_dir")
WORD = regex.compile(r"[\p{L}\p{M}]+")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def table(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def corpus(spark, folder) -> dict[str, list[str]]:
    """Each page's lower-cased lines in order; null lines are empty."""
    pages = defaultdict(list)
    for (doc, _), line in sorted(model.distinct_lines(table(spark, folder, "page_lines")).items(), key=lambda x: x[0]):
        pages[doc].append((line or "").lower())
    return pages


def keyword_lists(spark, folder) -> dict[int, list[str]]:
    return resolve_all_keyword_lists(spark.read.parquet(f"{folder}/keyword_lists.parquet"))


def non_overlapping(text: str, keyword: str) -> list[int]:
    starts, at = [], text.find(keyword)
    while at >= 0:
        starts.append(at)
        at = text.find(keyword, at + len(keyword))
    return starts


@settings(max_examples=500, deadline=None)
@given(st.text("abé😀", max_size=40), st.lists(st.text("abé😀", min_size=1, max_size=4), min_size=1, max_size=6, unique=True))
def test_finder_finds_what_single_searches_find(text, keywords):
    expected = {i: starts for i, k in enumerate(keywords) if (starts := non_overlapping(text, k))}
    assert KeywordFinder(tuple(keywords)).hits(text) == expected


def visible_places(page: str) -> list[bool]:
    """For each character of a page whether it is outside markup, read from the start."""
    shown, at = [True] * len(page), 0
    while at < len(page):
        if page[at] == "<" and (page.startswith("<!--", at) or regex.match("[a-z/!?]", page[at + 1 : at + 2])):
            opening, closing = next(((o, c) for o, c in (("<!--", "-->"), ("<script", "</script>"), ("<style", "</style>")) if page.startswith(o, at)), ("<x", ">"))
            end = page.find(closing, at + len(opening))
            end = len(page) if end < 0 else end + len(closing)
            shown[at:end] = [False] * (end - at)
            at = end
        else:
            at += 1
    return shown


def visible_model(pages: dict[str, list[str]], keywords) -> set[tuple]:
    out = set()
    for doc, lines in pages.items():
        page = "\n".join(lines)
        shown = visible_places(page)
        for k in keywords:
            if hits := non_overlapping(page, k):
                out.add((doc, k, len(hits), sum(shown[h] for h in hits)))
    return out


PIECES = ["<!--", "-->", "<script", "</script>", "<style", "</style>", "<", ">", "<b>", "<!-", "-", "ab", "ab", "b", "A", " ", "\n", "\n", "\n", "\"", "<?"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=40), min_size=1, max_size=20))
def test_markup_over_many_lines_and_blocks(spark, pages):
    texts = {f"d{i}": "".join(p).lower().split("\n") for i, p in enumerate(pages)}
    rows = [(doc, 10 * k, line) for doc, lines in texts.items() for k, line in enumerate(lines)]
    found = visible_keyword_hits(lines_df(spark, rows + rows[::2]), ["ab", "b", "b>"], block_bytes=25).collect()
    assert {tuple(r) for r in found} == visible_model(texts, ["ab", "b", "b>"])


def word_around(line: str, at: int, keyword: str) -> str:
    start, end = at, at + len(keyword)
    while start and WORD.fullmatch(line[start - 1]):
        start -= 1
    while end < len(line) and WORD.fullmatch(line[end]):
        end += 1
    return line[start:end]


def hit_word_model(pages: dict[str, list[str]], keywords) -> set[tuple]:
    hits, docs = Counter(), defaultdict(set)
    for doc, lines in pages.items():
        for line in lines:
            for k in keywords:
                for at in non_overlapping(line, k):
                    key = (k, word_around(line, at, k))
                    hits[key] += 1
                    docs[key].add(doc)
    return {(*key, n, len(docs[key])) for key, n in hits.items()}


def trend_model(rows, updates, keywords) -> set[tuple]:
    """Every day's report from that day's corpus; ``updates`` are ``(id, path, op, fetched, arrived, type, body)``."""

    def winner(lines):
        counts = model.document_counts([("d", i, line) for i, line in enumerate(lines)], keywords)
        return min(((-n, k) for (_, k), n in counts.items()), default=(0, None))[1]

    pages = defaultdict(list)
    for (doc, _), line in model.distinct_lines(rows).items():
        pages[doc].append(line)
    base = {doc: winner(lines) for doc, lines in pages.items()}
    good = [u for u in updates if not model.hidden(u[1]) and (u[2] == "delete" or (u[2] == "put" and u[6] is not None))]
    won = {u[0]: winner(u[6].split("\n")) if u[2] == "put" else None for u in good}
    days = [u[4].date() for u in updates]
    out = set()
    for k in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(k)
        newest = {}
        for u in good:
            if u[4].date() <= day:
                newest[u[1]] = max(newest.get(u[1], (u[3], u[0])), (u[3], u[0]))
        now = Counter((base | {doc: won[v[1]] for doc, v in newest.items()}).values())
        out |= {(day, keyword, n) for keyword, n in now.items() if keyword}
    return out


def test_late_versions_count_from_their_arrival(spark):
    at = lambda day: dt.datetime(2024, 1, day, 12)
    updates = [
        (1, "a", "put", at(2), at(3), None, "sports"), (2, "a", "put", at(1), at(5), None, "politics"), (3, "a", "delete", at(3), at(8), None, None),
        (3, "a", "delete", at(3), at(8), None, None), (4, "b", "put", at(1), at(9), None, "politics sports"), (5, "b", "put", at(1), at(9), None, "x"),
        (6, "_c", "put", at(1), at(1), None, "sports"), (7, "d", "put", at(1), at(3), None, None),
    ]
    kinds = "update_id bigint, file_path string, op string, fetched_at timestamp, arrived_at timestamp, content_type string, body string"
    rows = [("a", 0, "politics"), ("d", 0, "sports")]
    df = spark.createDataFrame(updates, kinds)
    found = {tuple(r) for r in dominant_keyword_trend(lines_df(spark, rows), df, ["politics", "sports"]).collect()}
    assert found == trend_model(rows, updates, ["politics", "sports"])
    assert dominant_keyword_trend(lines_df(spark, rows), df.limit(0), ["sports"]).count() == 0


def test_consensus_where_majorities_run_in_a_circle(spark):
    assert schulze_ranks(np.array([[0, 7, 0], [0, 0, 6], [5, 0, 0]])) == [1, 2, 3]
    # Seven documents rank a, b, c; six b, c, a; five c, a, b. 'd' has no hit.
    profiles = [{"a": 3, "b": 2, "c": 1}] * 7 + [{"b": 2, "c": 1}] * 6 + [{"c": 5, "a": 4}] * 5
    rows = [(f"d{i}", k, n) for i, p in enumerate(profiles) for k, n in p.items()]
    counts = spark.createDataFrame(rows, "doc_id string, keyword string, n bigint")
    assert [tuple(r) for r in consensus_ranking(counts, list("cabd")).collect()] == [("c", 3), ("a", 1), ("b", 2), ("d", 4)]
    assert {r.rank for r in consensus_ranking(counts.limit(0), list("ab")).collect()} == {1}


def proximity_model(pages: dict[str, list[str]], keywords, distance: int) -> set[tuple]:
    out = set()
    for doc, lines in pages.items():
        tokens = [t for line in lines for t in regex.findall(r"[^ \t\n\r\f]+", line)]
        places = {k: [i for i, t in enumerate(tokens) if k in t] for k in keywords}
        for a in keywords:
            for b in keywords:
                if a < b and (gaps := [abs(i - j) for i in places[a] for j in places[b] if abs(i - j) <= distance]):
                    out.add((doc, a, b, len(gaps), min(gaps)))
    return out


@pytest.mark.parametrize("distance, bucket", [(0, 3), (2, 3), (7, 3), (10**9, 4)])
def test_proximity_across_lines_blocks_and_buckets(spark, distance, bucket):
    dice = np.random.default_rng(4)
    texts = {d: [" ".join(dice.choice(["ab", "b", "xcx", "x", "cb"], dice.integers(0, 6))) for _ in range(20)] for d in "de"}
    rows = [(d, 7 * i, line) for d, lines in texts.items() for i, line in enumerate(lines)]
    hits = keyword_positions(lines_df(spark, rows + rows[::3] + [("d", 999, None)]), ["c", "b", "a"], block_bytes=30)
    assert {tuple(r) for r in keyword_proximity(hits, distance, bucket).collect()} == proximity_model(texts, ["c", "b", "a"], distance)


def shared_model(rows, lists) -> set[tuple]:
    lines = {k: line for k, line in model.distinct_lines(rows).items() if line is not None}
    owners = defaultdict(set)
    for (doc, _), line in lines.items():
        owners[line.removesuffix("\r")].add(doc)
    common = [(d, o, line) for (d, o), line in lines.items() if len(owners[line.removesuffix("\r")]) > 1]
    out = set()
    for list_id, keywords in lists.items():
        shared = model.document_counts(common, keywords)
        out |= {(list_id, d, k, n, shared.get((d, k), 0)) for (d, k), n in model.document_counts(rows, keywords).items()}
    return out


def test_shared_lines_at_odd_places(spark):
    rows = [("a", 0, "sports"), ("a", 9, "sports"), ("b", 0, "x sports"), ("c", 0, "x sports\r"), ("c", 9, "X sports"), ("c", 9, "X sports"), ("d", 0, None)]
    lists = {5: ["sports"], 6: ["port", "x"]}
    assert {tuple(r) for r in shared_line_hits(lines_df(spark, rows), lists).collect()} == shared_model(rows, lists)


def section_model(rows, keywords) -> set[tuple]:
    sections = defaultdict(list)
    number, heading = Counter(), {}
    for (doc, offset), line in sorted(model.distinct_lines(rows).items()):
        if line is not None and (start := regex.search("(?i)<h2", line, flags=regex.ASCII)):
            number[doc] += 1
            end = regex.search("(?i)</h2", line, pos=start.end(), flags=regex.ASCII)
            text = regex.sub(r"(?s)<[^>]*(>|\Z)", "", line[start.start() : end.start() if end else len(line)])
            heading[doc, number[doc]] = text.strip(" \t\r")
        sections[doc, number[doc]].append((doc, offset, line))
    return {(*s, heading.get(s), k, n) for s, part in sections.items() for (_, k), n in model.document_counts(part, keywords).items()}


def test_sections_across_blocks(spark):
    texts = ["sports", "<H2 class=x> A <b>sports</b>\t</h2>sports <h2>no</h2>", "politics", None, "x<h2", "sports", "<h2>b<i sports", "</h2>", "sports politics"]
    rows = [(d, 10 * i, t) for d in "ab" for i, t in enumerate(texts)]
    found = keyword_hits_by_section(lines_df(spark, rows + rows[:5]), ["sports", "politics"], block_bytes=25).collect()
    assert {tuple(r) for r in found} == section_model(rows, ["sports", "politics"])


def candidate_model(pages) -> set[tuple]:
    texts = ["\n".join(lines) for lines in pages.values()]
    own = Counter(w for t in texts for w in WORD.findall(t))
    hits = {w: [n for t in texts if (n := t.count(w))] for w in own}
    return {(w, sum(hits[w]), n, len(hits[w])) for w, n in own.items()}
