"""Keyword hits in texts, as Arrow-batched functions for lists of any length.

A consuming hit is deleted from its token, which can join the text around it
into a new hit. Spark's own expressions copy the whole text at every deletion;
here a keyword passes over it once, whatever its length, and only keywords that
stand in the text are looked at. Callers send only lines or tokens that may
hold a keyword.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from lexicount.functions.finder import KeywordFinder, keyword_finder


def _consume(text: bytes, keyword: bytes) -> tuple[int, bytes, list[int]]:
    """The hits of one keyword, what they leave of the text, and where it was joined.

    ``kept`` never holds the keyword, so after a deletion the leftmost hit
    spans the cut or lies wholly behind it.
    """
    hits, at, width = 0, 0, len(keyword)
    kept, cuts = bytearray(), []
    found = text.find(keyword)
    while found >= 0:
        kept += text[at:found]
        at, hits = found + width, hits + 1
        while True:
            before = kept[max(0, len(kept) - width + 1) :]
            joined = (before + text[at : at + width - 1]).find(keyword)
            if joined < 0:
                break
            from_kept = len(before) - joined
            del kept[len(kept) - from_kept :]
            at, hits = at + width - from_kept, hits + 1
        while cuts and cuts[-1] >= len(kept):
            cuts.pop()
        cuts.append(len(kept))
        found = text.find(keyword, at)
    return hits, bytes(kept + text[at:]), cuts


def consume(text: str, finder: KeywordFinder) -> dict[int, int]:
    """Per keyword in order, by its place in the list: count and delete the leftmost occurrence while one remains.

    Keywords that a deletion brings about can only stand where the text was
    joined, so the finder reads the text once and then those places.
    """
    waiting = list(finder.present(text))
    heapify(waiting)
    # In UTF-8 a character never begins inside another, so bytes match where characters do.
    rest, counts, last = text.encode(), {}, -1
    while waiting:
        place = heappop(waiting)
        keyword = finder.encoded[place]
        if place == last or keyword not in rest:
            continue
        last = place
        counts[place], rest, cuts = _consume(rest, keyword)
        for cut in cuts:
            joined = rest[max(0, cut - finder.width + 1) : cut + finder.width - 1].decode(errors="ignore")
            for other in finder.present(joined):
                if other > place:
                    heappush(waiting, other)
    return counts


def count(text: str, finder: KeywordFinder) -> dict[int, int]:
    """Hits of each keyword on its own, found from left to right without overlap."""
    return {place: len(starts) for place, starts in finder.hits(text).items()}


def keyword_hits(text: Column, keyword_groups: Sequence[Sequence[str]], consuming: bool = True) -> Column:
    """array<struct<group, keyword, n>>: the keywords found in a token or a whole line, with their hits.

    Each group is a keyword list that consumes on its own: later keywords see
    what earlier ones of their group left. Keywords hold no delimiters, so no
    deletion joins two tokens, and a line has the hits of its tokens. Null has
    none.
    """
    groups, hits = [tuple(g) for g in keyword_groups], consume if consuming else count

    @pandas_udf("array<struct<group:int,keyword:string,n:bigint>>")
    def find(texts: pd.Series) -> pd.Series:
        finders = [keyword_finder(g) for g in groups]
        return texts.map(
            lambda t: [
                {"group": i, "keyword": f.keywords[place], "n": n} for i, f in enumerate(finders) for place, n in hits(t or "", f).items()
            ]
        )

    return find(text)


def consuming_counts(text: Column, keyword_groups: Sequence[Sequence[str]]) -> Column:
    """array<bigint>: consuming hits for all keywords of all groups in turn, for tables with a column for each keyword."""
    groups = [tuple(g) for g in keyword_groups]

    @pandas_udf("array<bigint>")
    def find(texts: pd.Series) -> pd.Series:
        finders = [keyword_finder(g) for g in groups]

        def counts(t: str | None) -> list[int]:
            found = [consume(t or "", f) for f in finders]
            return [c.get(place, 0) for c, g in zip(found, groups) for place in range(len(g))]

        return texts.map(counts)

    return find(text)
