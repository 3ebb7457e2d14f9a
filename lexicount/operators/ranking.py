"""Per-document ranking of keyword counts, and histograms over documents.

All functions take a count table ``(doc_id, keyword, n)`` with ``n > 0``.
A document has at most one row per keyword, so every per-document array
built here is bounded by the length of the keyword list, never by the size
of the document.  When the counts come straight from
``keyword_counts`` they are already hash-partitioned by ``doc_id`` and the
per-document grouping adds no shuffle.

Ties are always broken explicitly: by keyword in code-point order, which is
the byte order Spark uses to compare strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import format_count_label
from lexicount.operators.sequence import number_in_order


def ranked_keywords(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, doc_id, ranked)``: the document's keywords by n descending, ties by keyword.

    ``ranked`` is ``array<struct<neg_n, keyword, n>>``.
    """
    keys = [*group_cols, "doc_id"]
    item = F.struct((-F.col("n")).alias("neg_n"), F.col("keyword"), F.col("n"))
    return counts.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("ranked"))


def dominant_keyword(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, doc_id, keyword, n)``: greatest n, ties to the keyword first in code-point order."""
    keys = [*group_cols, "doc_id"]
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("keyword")))
    return (
        counts.groupBy(*keys)
        .agg(best.alias("b"))
        .select(*keys, F.col("b.keyword").alias("keyword"), (-F.col("b.neg_n")).alias("n"))
    )


def dominant_histogram(winners: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, keyword, n_docs)``: documents won by each keyword, every document once."""
    return winners.groupBy(*group_cols, "keyword").agg(F.count(F.lit(1)).alias("n_docs"))


def keyword_profile(counts: DataFrame) -> DataFrame:
    """``(doc_id, profile, profile_text)``: the document's counts in keyword order.

    ``profile_text`` is the 'keyword-n' labels joined by commas, no trailing comma.
    """
    item = F.struct(F.col("keyword"), F.col("n"))
    prof = counts.groupBy("doc_id").agg(F.array_sort(F.collect_list(item)).alias("profile"))
    text = F.array_join(F.transform("profile", lambda x: format_count_label(x["keyword"], x["n"])), ",")
    return prof.select("doc_id", "profile", text.alias("profile_text"))


def collapse_tied_counts(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, doc_id, n, keyword)``: one keyword per distinct count, the last in code-point order."""
    keys = [*group_cols, "doc_id"]
    return counts.groupBy(*keys, "n").agg(F.max("keyword").alias("keyword")).select(*keys, "n", "keyword")


def signature_of(ranked: str = "ranked") -> F.Column:
    """The ranked keywords joined by commas."""
    return F.array_join(F.transform(ranked, lambda x: x["keyword"]), ",")


def rank_signature(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, doc_id, signature, n_keywords)``: keywords by n descending, ties by keyword."""
    keys = [*group_cols, "doc_id"]
    return ranked_keywords(counts, group_cols).select(
        *keys, signature_of().alias("signature"), F.size("ranked").cast("int").alias("n_keywords")
    )


def rank_signature_legacy(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, doc_id, signature)``: the legacy layout.

    Ascending by count, one keyword per count (the last in code-point
    order), each keyword followed by a comma.
    """
    keys = [*group_cols, "doc_id"]
    kept = collapse_tied_counts(counts, group_cols)
    item = F.struct(F.col("n"), F.col("keyword"))
    return (
        kept.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(item)).alias("asc"))
        .select(*keys, F.concat(F.array_join(F.transform("asc", lambda x: x["keyword"]), ","), F.lit(",")).alias("signature"))
    )


def signature_histogram(signatures: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, signature, n_docs)``."""
    return signatures.groupBy(*group_cols, "signature").agg(F.count(F.lit(1)).alias("n_docs"))


def with_report_position(report: DataFrame) -> DataFrame:
    """Adds ``position``: 1.. by n_docs descending, then signature.

    A histogram can have as many rows as documents when the keyword list is
    long, so the numbering is a distributed sort, not a global window; pass
    a saved table, as the report jobs do.
    """
    return number_in_order(report, [F.col("n_docs").desc(), F.col("signature")])


def winner_margin(counts: DataFrame) -> DataFrame:
    """``(doc_id, winner, n_first, runner_up, n_second, margin)``."""
    r = ranked_keywords(counts)
    first = F.col("ranked")[0]
    second = F.get(F.col("ranked"), 1)
    return r.select(
        "doc_id",
        first["keyword"].alias("winner"),
        first["n"].alias("n_first"),
        second["keyword"].alias("runner_up"),
        F.coalesce(second["n"], F.lit(0).cast("long")).alias("n_second"),
        (first["n"] - F.coalesce(second["n"], F.lit(0).cast("long"))).alias("margin"),
    )


def tied_winner_documents(counts: DataFrame) -> DataFrame:
    """``(doc_id, n, keywords)``: documents whose greatest count is shared by two or more keywords."""
    r = ranked_keywords(counts)
    top = F.col("ranked")[0]["n"]
    tied = F.filter("ranked", lambda x: x["n"] == top)
    return (
        r.select("doc_id", top.alias("n"), F.transform(tied, lambda x: x["keyword"]).alias("keywords"))
        .where(F.size("keywords") >= 2)
    )
