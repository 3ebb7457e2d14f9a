"""Estimates that avoid the exact per-document plan on a very large corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.consuming import consuming_counts
from lexicount.functions.text import lower_text
from lexicount.operators.counts import line_counts
from lexicount.operators.ranking import rank_signature, signature_histogram


def approx_document_frequency(lines: DataFrame, keywords: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``(keyword, n_docs_est)``: documents containing each keyword, from HyperLogLog sketches.

    Lines are counted where they lie: copies and a document's many lines
    need no de-duplication or per-document shuffle, because a sketch of
    document ids ignores repeats.  Each task sends one small sketch per
    keyword; ``lg_k = 14`` gives a relative standard error near 0.8%, and
    small counts are exact.
    """
    per_line = line_counts(lines, [list(keywords)], True, ("doc_id",), ())
    hits = _unpivot_hits(per_line, keywords)
    return hits.groupBy("keyword").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", lg_k)).cast("double").alias("n_docs_est")
    )


def _unpivot_hits(per_line: DataFrame, keywords: Sequence[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"n{i}").alias("n")) for i, k in enumerate(keywords)])
    return per_line.select("doc_id", F.inline(F.filter(items, lambda x: x["n"] > 0)))


def approx_count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(keyword, n_docs, p50, p90, p99)`` of per-document counts, from bounded sketches."""
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        "keyword",
        "n_docs",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_signatures(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(signature, n_docs_est)``: the k most common rankings.

    The histogram has one row per distinct ranking, bounded by the
    orderings of the keyword list, so it is built exactly and cut to k.
    """
    hist = signature_histogram(rank_signature(counts))
    return (
        hist.orderBy(F.col("n_docs").desc(), F.col("signature"))
        .limit(k)
        .select("signature", F.col("n_docs").cast("double").alias("n_docs_est"))
    )


def line_sample(lines: DataFrame, rate: float, seed: int) -> Column:
    """Keeps a line with probability ``rate``, decided by a seeded hash of its identity.

    All copies of a line share the decision, so sampling before
    de-duplication samples distinct lines.
    """
    h = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("byte_offset")).bitwiseAND(F.lit((1 << 52) - 1))
    return (h.cast("double") / F.lit(float(1 << 52))) < F.lit(rate)


def sampled_keyword_totals(lines: DataFrame, keywords: Sequence[str], rate: float = 0.01, seed: int = 42) -> DataFrame:
    """``(keyword, hits_est, n_lines_sampled)``: total hits scaled up from a line sample.

    The sample is drawn before anything is shuffled; sampled lines are
    de-duplicated, counted, and summed in one global aggregate.
    """
    k = len(keywords)
    sample = lines.where(line_sample(lines, rate, seed))
    counts = consuming_counts(lower_text(F.col("line")), [list(keywords)])
    per_line = (
        sample.select("doc_id", "byte_offset", counts.alias("c"))
        .groupBy("doc_id", "byte_offset")
        .agg(*[F.max(F.col("c")[i]).alias(f"n{i}") for i in range(k)])
    )
    sums = per_line.agg(
        F.count(F.lit(1)).alias("n_lines_sampled"),
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"h{i}") for i in range(k)],
    )
    items = F.array(
        *[F.struct(F.lit(kw).alias("keyword"), (F.col(f"h{i}") / F.lit(rate)).cast("double").alias("hits_est")) for i, kw in enumerate(keywords)]
    )
    return sums.select("n_lines_sampled", F.inline(items)).select("keyword", "hits_est", "n_lines_sampled")
