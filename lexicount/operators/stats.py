"""Corpus-level statistics over a count table ``(doc_id, keyword, n)``, ``n > 0``.

Keyword lists are configuration, far smaller than the corpus, so per-keyword
results are small; per-document results keep the partitioning by
``doc_id`` that the counts already have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.text import folder_of


def keyword_totals(counts: DataFrame, documents: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(keyword, hits, n_docs, share_docs)`` for every keyword of the list, zeros included.

    ``documents`` has one row per corpus document (``doc_id``).
    """
    per_kw = counts.groupBy("keyword").agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("n_docs"))
    n_corpus = documents.agg(F.count_distinct("doc_id").alias("n_corpus"))
    items = F.array(*[F.lit(k) for k in keywords])
    all_kw = n_corpus.select("n_corpus", F.explode(items).alias("keyword"))
    # Both sides hold one row per keyword of the list, a bounded size.
    out = all_kw.join(F.broadcast(per_kw), "keyword", "left")
    return out.select(
        "keyword",
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        F.when(F.col("n_corpus") > 0, F.coalesce("n_docs", F.lit(0)) / F.col("n_corpus")).otherwise(F.lit(0.0)).cast("double").alias("share_docs"),
    )


def top_documents_per_keyword(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(keyword, rank, doc_id, n)``: each keyword's k documents with the most hits.

    Ties go to the doc_id first in code-point order.  Filtering on
    ``row_number() <= k`` lets Spark keep only k rows per keyword in every
    map task before the shuffle, so a keyword present in every document
    still moves only k rows per task.
    """
    w = Window.partitionBy("keyword").orderBy(F.col("n").desc(), F.col("doc_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("keyword", "rank", "doc_id", "n")
    )


def keyword_cooccurrence(counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(keyword_a, keyword_b, n_docs)``: documents where both keywords have a hit.

    Each document's hit keywords form a set bounded by the list length. Each
    (document, hit keyword) row carries one 0/1 indicator per keyword, and the
    indicators are summed per keyword. No pair rows are made for a document,
    and the sums are taken map-side before the shuffle.
    """
    kws = sorted(keywords)
    sets = counts.groupBy("doc_id").agg(F.collect_set("keyword").alias("kws"))
    rows = sets.select(
        F.explode("kws").alias("keyword_a"),
        *[F.array_contains("kws", b).cast("long").alias(f"c{j}") for j, b in enumerate(kws)],
    )
    per_a = rows.groupBy("keyword_a").agg(*[F.sum(f"c{j}").alias(f"c{j}") for j in range(len(kws))])
    items = F.array(*[F.struct(F.lit(b).alias("keyword_b"), F.col(f"c{j}").alias("n_docs")) for j, b in enumerate(kws)])
    return per_a.select("keyword_a", F.inline(items)).where("keyword_a < keyword_b and n_docs > 0")


def keyword_share_per_document(counts: DataFrame) -> DataFrame:
    """``(doc_id, keyword, n, share)``: n over the document's total hits."""
    w = Window.partitionBy("doc_id")
    return counts.select("doc_id", "keyword", "n", (F.col("n") / F.sum("n").over(w)).cast("double").alias("share"))


def counts_by_folder(counts: DataFrame) -> DataFrame:
    """``(folder, keyword, n_docs, hits)`` per crawl folder (doc_id up to its last '/')."""
    return (
        counts.withColumn("folder", folder_of(F.col("doc_id")))
        .groupBy("folder", "keyword")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("long").alias("hits"))
    )


def with_folder(df: DataFrame) -> DataFrame:
    return df.withColumn("folder", folder_of(F.col("doc_id")))


def documents_without_hits(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``(doc_id, n_lines)`` of corpus documents that have no count row."""
    hit_docs = counts.select("doc_id").distinct()
    return documents.join(hit_docs, "doc_id", "left_anti").select("doc_id", "n_lines")


def consuming_plain_differences(both_wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(doc_id, keyword, n_consuming, n_plain)`` where the two counts disagree.

    ``both_wide`` holds ``c<i>`` (consuming) and ``p<i>`` (plain) per
    document, computed in one pass, so no join of two count tables is needed.
    """
    items = F.array(
        *[
            F.struct(
                F.lit(k).alias("keyword"),
                F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("n_consuming"),
                F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("long").alias("n_plain"),
            )
            for i, k in enumerate(keywords)
        ]
    )
    diff = F.filter(items, lambda x: x["n_consuming"] != x["n_plain"])
    return both_wide.select("doc_id", F.inline(diff))
