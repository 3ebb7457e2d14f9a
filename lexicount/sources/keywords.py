"""Keyword lists: validation of every entry and resolution of the usable ones.

A keyword list is configuration, not data: it is small and the same at every
corpus size.  The usable keywords of a list are brought to the driver and sent
to every task, so a list of any length that fits one task's memory will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.text import WHITESPACE_PATTERN, lower_text

def validate_keyword_lists(keyword_lists: DataFrame) -> DataFrame:
    """Status of every entry of ``keyword_lists(list_id, list_name, position, keyword)``.

    ``status`` is the first rule that applies: 'null', 'empty', 'whitespace'
    (any Unicode white space, nothing trimmed), 'duplicate' (an earlier
    position of the same list already uses the lower-cased keyword), else
    'ok'.  Entries that share a lower-cased form share the first three
    outcomes, so the first remaining entry of each form is the 'ok' one.
    """
    norm = lower_text(F.col("keyword"))
    base = keyword_lists.select(
        F.col("list_id").cast("long").alias("list_id"),
        F.col("position").cast("int").alias("position"),
        F.col("keyword"),
        norm.alias("keyword_norm"),
    )
    first_use = Window.partitionBy("list_id", "keyword_norm").orderBy("position")
    status = (
        F.when(F.col("keyword").isNull(), "null")
        .when(F.col("keyword") == "", "empty")
        .when(F.col("keyword").rlike(WHITESPACE_PATTERN), "whitespace")
        .when(F.row_number().over(first_use) > 1, "duplicate")
        .otherwise("ok")
    )
    return base.withColumn("status", status)


def usable_keywords(keyword_lists: DataFrame) -> DataFrame:
    """(list_id, position, keyword): the 'ok' entries, lower-cased."""
    return (
        validate_keyword_lists(keyword_lists)
        .where(F.col("status") == "ok")
        .select("list_id", "position", F.col("keyword_norm").alias("keyword"))
    )


def resolve_keywords(keyword_lists: DataFrame, list_id: int) -> list[str]:
    """The keywords the count jobs use for one list, in position order."""
    rows = usable_keywords(keyword_lists).where(F.col("list_id") == list_id).select("position", "keyword").collect()
    return [r.keyword for r in sorted(rows, key=lambda r: r.position)]


def resolve_all_keyword_lists(keyword_lists: DataFrame) -> dict[int, list[str]]:
    """Every list's usable keywords in position order; lists without one are left out."""
    out: dict[int, list[tuple[int, str]]] = {}
    for r in usable_keywords(keyword_lists).collect():
        out.setdefault(r.list_id, []).append((r.position, r.keyword))
    return {lid: [k for _, k in sorted(v)] for lid, v in sorted(out.items())}


def clean_keywords(keywords: list[str]) -> list[str]:
    """Applies the list rules to a plain Python list: lower-case, drop bad entries and repeats."""
    seen: list[str] = []
    for kw in keywords:
        if kw is None or kw == "" or any(c.isspace() for c in kw):
            continue
        norm = kw.lower()
        if norm not in seen:
            seen.append(norm)
    return seen
