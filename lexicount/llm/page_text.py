"""The main text of web pages.

A page's text is compared with the host's other pages in a sorted table of
suffixes: every place in a page from which the words go on as in another page.
Neighbours in the table that begin with the same words show the repeated runs.
What the page's markup says decides about them. On pages without an article
mark, runs that another page has outside its article are boilerplate; those
are removed and the unique runs between them stay. Pages that mark their
article say what belongs to it. Its text is taken whole, as copied articles
and quotations are repeated too, and its repeated words are counted.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import saved
from lexicount.llm.text_arrays import mixed, owner, slices, span_hashes, text_bytes, words
from lexicount.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
LOOSE = set("p li dt dd tr td th thead tbody option".split())  # often left open
ASIDE_NAMES = re.compile(
    r"""(?:(?:bottom|cookie|floating|footer|global|left|main|page|post|primary|reader|right|secondary|side|site|sticky|top|user)[-_])?
    (?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|cookies?|footer|masthead|menu|nav|navbar|navigation|newsletter|
    notice|popup|promo|related|share|sidebar|sponsored|sponsor)
    (?:[-_](?:area|banner|bar|block|box|buttons?|container|inner|items?|links?|list|menu|panel|section|slot|thread|unit|widget|wrapper))?""",
    re.I | re.X,
)
"""Whole class names, ids and roles of parts that don't belong to an article."""

COMMENT_NAMES = re.compile(r"(?:reader[-_]|user[-_])?comments?", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
REPEAT_WORDS = 8
BUCKET_BITS = 10
FILTER_HASHES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], dtype=np.uint32)
MAX_FILTER_BITS = 19
"""A bucket's filter has at most so many binary digits in its size: all buckets together take 64 MB at most."""


def page_blocks(page: str | None) -> tuple[list[str] | None, list[str]]:
    """The blocks of the page's article, or None if it marks none, and the other blocks outside boilerplate.

    Character references are decoded, white space in a block becomes one
    space, and blocks without text are left out. Pages may be cut off anywhere.
    """
    page = page or ""
    found: tuple[list[str], list[str]] = ([], [])
    open_tags: list[tuple[str, bool, bool]] = []  # name, in an article, in boilerplate
    inside = aside = has_article = False
    held: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            found[not inside].append(text)
        held.clear()

    def close(k: int) -> None:
        nonlocal inside, aside
        _, inside, aside = open_tags[k]
        del open_tags[k:]

    while at < len(page):
        tag = TAG.search(page, at)
        if not aside:
            held.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            held.append(" ")
            continue
        if name not in INLINE:
            flush()
        if name in RAW and not tag[1]:
            end = re.compile(f"</{re.escape(name)}\\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in VOID:
            continue
        elif tag[1]:
            k = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if k is not None:
                close(k)
        else:
            if open_tags and name not in INLINE and (open_tags[-1][0] == "p" or (name in LOOSE and open_tags[-1][0] == name)):
                close(len(open_tags) - 1)  # left open
            outside = _is_aside(name, tag[3] or "")
            if name in INLINE or name in LOOSE:
                # Only those that matter are followed, and others of their name inside them.
                if not outside and all(name != other for other, _, _ in open_tags):
                    continue
            open_tags.append((name, inside, aside))
            has_article = has_article or name in ARTICLE
            inside = inside or name in ARTICLE
            aside = aside or outside or name in ASIDE or (name == "header" and not inside)
    flush()
    return (found[0] if has_article else None), found[1]


def _is_aside(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it is no part of an article."""
    if not attributes or name in ("html", "body"):
        return False
    known = COMMENT_NAMES if name in ARTICLE else ASIDE_NAMES
    return any(known.fullmatch(n) for value in NAMES.findall(attributes) for n in value.strip("\"'").split())


def extract_text(pages: DataFrame, repeat_words: int = REPEAT_WORDS) -> DataFrame:
    """``(page_id, url, text, n_chars, n_repeated)`` for every row of ``page_id, url, html``.

    ``n_repeated`` counts the text's words in runs of ``repeat_words`` or more
    that another page of the host has too. Null pages and pages without text
    have an empty text. Rows that repeat page_id, url and html are treated
    alike; they don't count as distinct pages when repeated words are looked for.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit("")))
    keyed = pages.select(
        F.xxhash64("page_id", "url", "html").alias("page_key"), F.xxhash64(host).alias("host_key"), "page_id", "url", "html"
    )
    repeats = saved(repeated_runs(keyed, repeat_words), "page_text")

    def parse(batches):
        for batch in batches:
            found = [page_blocks(page) for page in batch.column(4).to_pylist()]
            texts = [" ".join(others if article is None else article) for article, others in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:4], pa.array(texts, pa.string())], names=["page_key", "page_id", "url", "text"]
            )

    def covered(starts: list[int] | None) -> set[int]:
        return {k for s in starts or () for k in range(s, s + repeat_words)}

    def finish(batches):
        for batch in batches:
            texts, counts = [], []
            for text, repeated, boilerplate in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                gone = covered(boilerplate)
                if gone:
                    text = " ".join(w for k, w in enumerate(text.split(" ")) if k not in gone)
                texts.append(text)
                counts.append(len(covered(repeated) - gone))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                names=["page_id", "url", "text", "n_repeated"],
            )

    parsed = keyed.mapInArrow(parse, "page_key bigint, page_id bigint, url string, text string")
    joined = parsed.join(repeats, "page_key", "left").select("page_id", "url", "text", "repeated", "boilerplate")
    texts = joined.mapInArrow(finish, "page_id bigint, url string, text string, n_repeated bigint")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def repeated_runs(pages: DataFrame, repeat_words: int) -> DataFrame:
    """``(page_key, repeated, boilerplate)``: where runs of ``repeat_words`` begin that another page of the host has.

    Places are word numbers in the page's text. Suffixes are sorted by their
    first ``repeat_words`` words: later words can't change which words are
    covered. Those that no other page can share are left out beforehand, and
    equal ones travel together, so that much-copied text makes few rows. The
    table is dealt by anchors, which tell hosts apart: suffixes that overlap
    mostly stay side by side and compress well.
    """
    may_repeat = pages.sparkSession.sparkContext.broadcast(anchor_filter(pages, repeat_words))

    def suffixes(batches):
        for part, texts, rows, outside, own in _texts(batches):
            data, text, word, start, end, anchor = word_runs(texts, part.column(1).to_numpy().view(np.uint64)[rows], repeat_words)
            found = np.flatnonzero(is_listed(anchor, *may_repeat.value))
            text, raw = text[found], data.tobytes()
            places = pa.table({
                "anchor": pa.array(anchor[found].view(np.int64)),
                "suffix": pa.array([raw[a:b] for a, b in zip(start[found].tolist(), end[found].tolist())], pa.binary()),
                "outside": pa.array(outside[text]),
                "page_key": part.column(0).take(pa.array(rows[text])),
                "at": pa.array(word[found].astype(np.int32), mask=~own[text]),
            })
            alike = places.group_by(["anchor", "suffix", "outside"], use_threads=False)
            alike = alike.aggregate([("page_key", "list"), ("at", "list")])
            yield from alike.select(["anchor", "suffix", "outside", "page_key_list", "at_list"]).to_batches()

    table = pages.mapInArrow(
        suffixes, "anchor bigint, suffix binary, outside boolean, page_key_list array<bigint>, at_list array<int>"
    ).repartition("anchor")
    alike = Window.partitionBy("anchor", "suffix")
    first, last = F.array_min("page_key_list"), F.array_max("page_key_list")
    compared = table.select(
        "page_key_list",
        "at_list",
        (F.min(first).over(alike) != F.max(last).over(alike)).alias("shared"),
        (F.min(F.when(F.col("outside"), first)).over(alike) != F.max(F.when(F.col("outside"), last)).over(alike)).alias("template"),
        "outside",
    )
    places = compared.where("shared").select(
        (F.col("outside") & F.col("template")).alias("template"), F.inline(F.arrays_zip("page_key_list", "at_list")).alias("page_key", "at")
    )
    return places.where("at is not null").groupBy("page_key").agg(
        F.collect_set("at").alias("repeated"), F.collect_set(F.when(F.col("template"), F.col("at"))).alias("boilerplate")
    )


def _texts(batches):
    """Parts of the batches with their pages' texts, each text's row, whether it is outside an article, and whether it is the page's own text."""
    for batch in batches:
        for part in slices(batch, "html"):
            found = []
            for row, page in enumerate(part.column(4).to_pylist()):
                article, others = page_blocks(page)
                if article:
                    found.append((" ".join(article), row, False, True))
                if others:
                    found.append((" ".join(others), row, True, article is None))
            if found:
                texts, rows, outside, own = zip(*found)
                yield part, list(texts), np.array(rows), np.array(outside), np.array(own)


def word_runs(texts: list[str], hosts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The texts' bytes, and for each run of ``length`` words its text, first word's number, start, end and anchor.

    The anchor is the smallest hash of the host and half as many words in the
    run. Equal runs of a host have equal anchors, and neighbouring runs often
    share theirs.
    """
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends = words(data, offsets)
    text = owner(offsets, starts)
    runs = np.flatnonzero(text[: max(len(text) - length + 1, 0)] == text[length - 1 :])
    half = max(length // 2, 1)
    grams = mixed(span_hashes(data, starts[: max(len(starts) - half + 1, 0)], ends[half - 1 :]) ^ hosts[text[: max(len(text) - half + 1, 0)]])
    anchor = grams[runs]
    for k in range(1, length - half + 1):
        np.minimum(anchor, grams[runs + k], out=anchor)
    word = runs - np.searchsorted(text, text[runs])
    return data, text[runs], word, starts[runs], ends[runs + length - 1], mixed(anchor)


def anchor_filter(pages: DataFrame, repeat_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Bloom filter of the anchors that stand in two texts or more, in buckets: its bytes, their starts and sizes.

    Its size is bounded. If it is too small for a corpus, more suffixes than
    needed are sorted, but none is lost.
    """

    def anchors(batches):
        for part, texts, rows, _, _ in _texts(batches):
            _, text, _, _, _, anchor = word_runs(texts, part.column(1).to_numpy().view(np.uint64)[rows], repeat_words)
            order = np.lexsort((text, anchor))
            text, anchor = text[order], anchor[order]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchor = anchor[new]
            anchor = anchor[np.concatenate([np.ones(min(len(anchor), 2), dtype=bool), anchor[2:] != anchor[:-2]])]  # two are enough
            buckets, starts = np.unique(anchor >> np.uint64(64 - BUCKET_BITS), return_index=True)
            low = anchor.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.astype(np.int32)), pa.array([x.tobytes() for x in np.split(low, starts[1:])][: len(buckets)], pa.binary())],
                names=["bucket", "anchors"],
            )

    def repeated(table: pa.Table) -> pa.Table:
        found, n = np.unique(np.frombuffer(b"".join(table["anchors"].to_pylist()), dtype=np.uint32), return_counts=True)
        found = found[n > 1]
        size = min(max(int(16 * len(found)).bit_length(), 3), MAX_FILTER_BITS)
        bits = np.zeros(1 << size, dtype=bool)
        for factor in FILTER_HASHES:
            bits[(found * factor) >> np.uint32(32 - size)] = True
        return pa.table({"bucket": table["bucket"][:1], "size": pa.array([size], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    packed = pages.mapInArrow(anchors, "bucket int, anchors binary")
    filters = packed.groupBy("bucket").applyInArrow(repeated, "bucket int, size int, bits binary").collect()
    starts, sizes = np.zeros(1 << BUCKET_BITS, dtype=np.int64), np.full(1 << BUCKET_BITS, 3, dtype=np.uint32)
    pieces, at = [b"\0"], 1  # buckets without repeated anchors share an empty filter
    for row in filters:
        starts[row["bucket"]], sizes[row["bucket"]] = at, row["size"]
        pieces.append(bytes(row["bits"]))
        at += len(pieces[-1])
    return np.frombuffer(b"".join(pieces), dtype=np.uint8), starts, sizes


def is_listed(anchor: np.ndarray, bits: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each anchor; it may also say so of a few others."""
    bucket, low = (anchor >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), anchor.astype(np.uint32)
    found = np.ones(len(anchor), dtype=bool)
    for factor in FILTER_HASHES:
        at = (low * factor) >> (np.uint32(32) - sizes[bucket])
        found &= (bits[starts[bucket] + (at >> np.uint32(3))] >> (np.uint32(7) - (at & np.uint32(7)))) & 1 == 1
    return found


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
