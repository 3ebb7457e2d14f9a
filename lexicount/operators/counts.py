"""Keyword counts per document.

Plan shape, chosen for a corpus far larger than memory:

1. Lines are lower-cased and tested for any keyword with plain substring
   tests (code-generated, no shuffle).  Only lines with a hit go further.
2. Each remaining line gets an array of counts, one per keyword.
3. Retried loads repeat lines; the small per-line count rows, not the
   text, are de-duplicated by ``(doc_id, byte_offset)``.  That shuffle
   spreads a huge file over all tasks.
4. Counts are summed per document with map-side partial aggregation, so a
   document holding a third of the corpus still leaves each map task as one
   row.  The result is hash-partitioned by ``doc_id``, which later
   per-document steps reuse without another shuffle.

Lists of more than ``TESTED_KEYWORDS`` keywords, and many lists at once, take
up a row only for each keyword found (``document_hits``). Both ways find hits
with the same automaton and give the same counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.consuming import consuming_counts, keyword_hits
from lexicount.functions.text import (
    TESTED_KEYWORDS,
    contains_any,
    line_plain_counts,
    lower_text,
    may_hold_any,
)
from lexicount.sources.corpus import read_text_folder, visible_lines

COUNT_SCHEMA = "doc_id string, keyword string, n bigint"


def _check_keywords(keywords: Sequence[str]) -> None:
    if not keywords:
        raise ValueError("no usable keyword")
    for kw in keywords:
        if not kw or any(c in kw for c in " \t\n\r\f"):
            raise ValueError(f"keyword {kw!r} must be non-empty and free of token delimiters")
    if len(set(keywords)) != len(keywords):
        raise ValueError("keywords repeat")


def line_counts(
    lines: DataFrame,
    keyword_groups: Sequence[Sequence[str]],
    consuming: bool | str = True,
    doc_keys: Sequence[str] = ("doc_id",),
    line_keys: Sequence[str] = ("byte_offset",),
) -> DataFrame:
    """``(*doc_keys, *line_keys, n0, n1, ...)`` for each distinct line with at least one hit.

    ``lines`` has the key columns and ``line``; copies of a line may appear
    and are identical, so taking the greatest of their counts keeps one.
    The columns follow the keywords of all groups one after another;
    ``consuming="both"`` appends the independent counts after them.
    """
    for g in keyword_groups:
        _check_keywords(g)
    every = [k for g in keyword_groups for k in g]
    keys = [*doc_keys, *line_keys]
    low = lower_text(F.col("line"))
    scan = contains_any(F.col("low"), every)
    if consuming == "both":
        counts = F.concat(consuming_counts(F.col("low"), keyword_groups), line_plain_counts(F.col("low"), every))
        every = every + every
    elif consuming:
        counts = consuming_counts(F.col("low"), keyword_groups)
    else:
        counts = line_plain_counts(F.col("low"), every)
    hit_lines = lines.select(*keys, low.alias("low")).where(scan)
    per_line = hit_lines.select(*keys, counts.alias("counts"))
    cols = [F.col("counts")[i].alias(f"n{i}") for i in range(len(every))]
    if not line_keys:
        return per_line.select(*keys, *cols)
    return per_line.groupBy(*keys).agg(*[F.max(F.col("counts")[i]).alias(f"n{i}") for i in range(len(every))])


def document_counts_wide(
    lines: DataFrame,
    keyword_groups: Sequence[Sequence[str]],
    consuming: bool | str = True,
    doc_keys: Sequence[str] = ("doc_id",),
    line_keys: Sequence[str] = ("byte_offset",),
) -> DataFrame:
    """``(*doc_keys, n0, n1, ...)``: one summed column per keyword, documents with a hit only."""
    k = sum(len(g) for g in keyword_groups) * (2 if consuming == "both" else 1)
    per_line = line_counts(lines, keyword_groups, consuming, doc_keys, line_keys)
    return per_line.groupBy(*doc_keys).agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(k)])


def _unpivot(wide: DataFrame, labels: Sequence[tuple[object, str]], with_list: bool,
             doc_keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    items = []
    for i, (list_id, kw) in enumerate(labels):
        fields: list[Column] = []
        if with_list:
            fields.append(F.lit(list_id).cast("long").alias("list_id"))
        fields += [F.lit(kw).alias("keyword"), F.col(f"n{i}").cast("long").alias("n")]
        items.append(F.struct(*fields))
    hits = F.filter(F.array(*items), lambda x: x["n"] > 0)
    return wide.select(*doc_keys, F.inline(hits))


def document_hits(
    lines: DataFrame,
    keyword_groups: Sequence[Sequence[str]],
    consuming: bool = True,
    doc_keys: Sequence[str] = ("doc_id",),
    line_keys: Sequence[str] = ("byte_offset",),
) -> DataFrame:
    """``(*doc_keys, group, keyword, n)`` with ``n > 0``, for keyword lists of any number and length.

    ``lines`` has the key columns and ``line``; copies of a line may appear
    and count once. Only keywords that were found take up a row.
    """
    for g in keyword_groups:
        _check_keywords(g)
    keys, low = [*doc_keys, *line_keys], lower_text(F.col("line"))
    every = sorted({k for g in keyword_groups for k in g})
    per_line = lines.select(*keys, low.alias("low")).where(may_hold_any(F.col("low"), every)).select(
        *keys, keyword_hits(F.col("low"), keyword_groups, consuming).alias("hits")
    )
    if line_keys:
        per_line = per_line.dropDuplicates(keys)
    return per_line.select(*doc_keys, F.inline("hits")).groupBy(*doc_keys, "group", "keyword").agg(F.sum("n").alias("n"))


def keyword_counts(lines: DataFrame, keywords: Sequence[str], consuming: bool = True) -> DataFrame:
    """``(doc_id, keyword, n)`` with ``n > 0``: keyword hits per document.

    ``lines`` has ``doc_id, byte_offset, line``.  With ``consuming`` each
    hit is deleted from its token before the search goes on, in keyword
    order; otherwise every keyword is counted on its own.
    """
    return _list_counts(lines, keywords, consuming, ("doc_id",), ("byte_offset",))


def _list_counts(
    lines: DataFrame, keywords: Sequence[str], consuming: bool, doc_keys: Sequence[str], line_keys: Sequence[str]
) -> DataFrame:
    if len(keywords) > TESTED_KEYWORDS:
        found = document_hits(lines, [keywords], consuming, doc_keys, line_keys)
    else:
        # One row for each document, so that ranking its keywords needs no further shuffle.
        wide = document_counts_wide(lines, [list(keywords)], consuming, doc_keys, line_keys)
        found = _unpivot(wide, [(None, k) for k in keywords], False, doc_keys)
    return found.select(*doc_keys, "keyword", "n")


def keyword_counts_all_lists(lines: DataFrame, lists: Mapping[int, Sequence[str]]) -> DataFrame:
    """``(list_id, doc_id, keyword, n)`` for several keyword lists, in one pass over the lines.

    Every list consumes on its own, so one list's keywords never hide
    another's hits.
    """
    ids = F.array(*[F.lit(i).cast("long") for i in lists])
    found = document_hits(lines, list(lists.values()))
    return found.select(ids[F.col("group")].alias("list_id"), "doc_id", "keyword", "n")


def text_keyword_counts(texts: DataFrame, keywords: Sequence[str], doc_keys: Sequence[str]) -> DataFrame:
    """``(*doc_keys, keyword, n)``: consuming hits in whole texts ``(*doc_keys, line)``, one text per key."""
    return _list_counts(texts, keywords, True, doc_keys, ())


def folder_keyword_counts(spark: SparkSession, folder: str, keywords: Sequence[str]) -> DataFrame:
    """``(doc_id, keyword, n)``: consuming hits in every non-hidden file of a folder of text files, by file URI."""
    lines = read_text_folder(spark, folder).withColumnRenamed("text", "line")
    return text_keyword_counts(lines, keywords, ("doc_id",))


def corpus_keyword_counts(page_lines: DataFrame, keywords: Sequence[str], consuming: bool = True) -> DataFrame:
    """Counts over the non-hidden files of a line table."""
    return keyword_counts(visible_lines(page_lines), keywords, consuming)


def consuming_and_plain_wide(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(doc_id, c0.., p0..)``: consuming and independent counts per document in one pass."""
    k = len(keywords)
    wide = document_counts_wide(lines, [list(keywords)], consuming="both")
    return wide.select(
        "doc_id",
        *[F.col(f"n{i}").alias(f"c{i}") for i in range(k)],
        *[F.col(f"n{k + i}").alias(f"p{i}") for i in range(k)],
    )
