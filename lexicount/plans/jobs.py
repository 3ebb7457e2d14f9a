"""End-to-end jobs: count, rank and report, saving every stage as a deliverable.

Each job takes DataFrames and an output folder, writes its stages with
``mode("overwrite")`` so that a rerun replaces the earlier output whole, and
returns a DataFrame read back from what it wrote.  Stages are handed on as
Parquet (typed columns, so delimiters in ids or keywords cannot break
them); the final reports are also written in the ``key TAB value`` text
layout.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import format_count_key, split_last
from lexicount.operators import ranking
from lexicount.operators.sequence import number_in_order
from lexicount.operators.counts import keyword_counts
from lexicount.sources.kvtext import read_kv_text, write_kv_text


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def keyword_counts_job(lines: DataFrame, keywords: Sequence[str], out_dir: str) -> DataFrame:
    """Q1: counts of consuming hits per document, written as ``doc_id/keyword TAB n`` text.

    ``lines`` is ``(doc_id, byte_offset, line)`` of the corpus.  Returns the
    count table parsed back from the written files.
    """
    counts = keyword_counts(lines, keywords)
    write_kv_text(counts, format_count_key(F.col("doc_id"), F.col("keyword")), F.col("n"), out_dir)
    return parse_count_table(lines.sparkSession, out_dir)


def parse_count_table(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, keyword, n)`` from ``doc_id/keyword TAB n`` text, splitting the key at its last '/'."""
    kv = read_kv_text(spark, path)
    doc_id, keyword = split_last(F.col("key"), "/")
    return kv.select(doc_id.alias("doc_id"), keyword.alias("keyword"), F.col("value").try_cast("long").alias("n"))


def _stage_counts(counts: DataFrame, out_dir: str, save_counts: bool) -> DataFrame:
    return _save(counts, os.path.join(out_dir, "counts")) if save_counts else counts


def dominant_keyword_report(counts: DataFrame, out_dir: str, save_counts: bool = True) -> DataFrame:
    """Q2: documents per winning keyword.

    Stages: ``counts`` and ``winners`` as Parquet, ``histogram`` as
    ``keyword TAB n_docs`` text ordered by keyword.  Every document counts
    once, also when its winner and count equal another document's.
    """
    saved = _stage_counts(counts, out_dir, save_counts)
    winners = _save(ranking.dominant_keyword(saved), os.path.join(out_dir, "winners"))
    hist = _save(ranking.dominant_histogram(winners), os.path.join(out_dir, "histogram_table"))
    write_kv_text(hist, F.col("keyword"), F.col("n_docs"), os.path.join(out_dir, "histogram"),
                  single_file=True, order_by=[F.col("keyword")])
    return hist


def rank_signature_report(counts: DataFrame, out_dir: str, save_counts: bool = True) -> DataFrame:
    """Q3 as intended: documents per ranking by descending count, with a report position.

    Stages: ``counts`` and ``profiles`` as Parquet, ``histogram`` as
    ``signature TAB n_docs`` text in position order.
    """
    saved = _stage_counts(counts, out_dir, save_counts)
    _save(ranking.keyword_profile(saved), os.path.join(out_dir, "profiles"))
    sigs = ranking.rank_signature(saved)
    counted = _save(ranking.signature_histogram(sigs), os.path.join(out_dir, "histogram_counts"))
    hist = _save(ranking.with_report_position(counted), os.path.join(out_dir, "histogram_table"))
    write_kv_text(hist, F.col("signature"), F.col("n_docs"), os.path.join(out_dir, "histogram"),
                  order_by=[F.col("position")])
    return hist.select("signature", "n_docs", "position")


def rank_signature_report_legacy(counts: DataFrame, out_dir: str, save_counts: bool = True) -> DataFrame:
    """Q3 in the legacy layout: ascending, tied keywords collapsed, trailing comma; text ordered by key bytes."""
    saved = _stage_counts(counts, out_dir, save_counts)
    hist = ranking.signature_histogram(ranking.rank_signature_legacy(saved))
    hist = _save(hist, os.path.join(out_dir, "histogram_table"))
    write_kv_text(hist, F.col("signature"), F.col("n_docs"), os.path.join(out_dir, "histogram"),
                  order_by=[F.col("signature")])
    return hist


def sorted_report(report: DataFrame, key: str, out_dir: str | None = None) -> DataFrame:
    """Numbers report rows by the bytes of ``key`` (Spark compares strings as unsigned UTF-8).

    Numbering is a distributed sort (:func:`number_in_order`), so ``report``
    should be a saved table.  The optional text output is one ordered file,
    as the report is read by people.
    """
    out = number_in_order(report, [F.col(key)])
    if out_dir is not None:
        write_kv_text(out, F.col(key), F.col("n_docs"), out_dir, single_file=True, order_by=[F.col("position")])
    return out


def staged_reports(lines: DataFrame, keywords: Sequence[str], out_dir: str) -> DataFrame:
    """Counts once, saves them, and derives all three reports from the saved table.

    Returns ``(report, label, n_docs)``: 'dominant' rows labelled by keyword,
    'signature' and 'signature_legacy' rows labelled by signature.
    """
    counts = _save(keyword_counts(lines, keywords), os.path.join(out_dir, "counts"))
    dom = dominant_keyword_report(counts, os.path.join(out_dir, "dominant"), save_counts=False)
    sig = rank_signature_report(counts, os.path.join(out_dir, "signature"), save_counts=False)
    leg = rank_signature_report_legacy(counts, os.path.join(out_dir, "signature_legacy"), save_counts=False)
    return (
        dom.select(F.lit("dominant").alias("report"), F.col("keyword").alias("label"), "n_docs")
        .unionByName(sig.select(F.lit("signature").alias("report"), F.col("signature").alias("label"), "n_docs"))
        .unionByName(leg.select(F.lit("signature_legacy").alias("report"), F.col("signature").alias("label"), "n_docs"))
    )


def reconcile_totals(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``(report, n_docs, n_matched, n_reported, ok)`` for the three reports.

    ``documents`` lists the corpus documents (``doc_id``).  Each report must
    account for every document with a hit.  All figures come from one
    aggregate over tagged rows, so no join is needed.
    """
    names = ["dominant", "signature", "signature_legacy"]
    reports = [
        ranking.dominant_histogram(ranking.dominant_keyword(counts)),
        ranking.signature_histogram(ranking.rank_signature(counts)),
        ranking.signature_histogram(ranking.rank_signature_legacy(counts)),
    ]
    tagged = documents.select(F.lit("corpus").alias("tag"), "doc_id", F.lit(None).cast("long").alias("v"))
    tagged = tagged.unionByName(counts.select(F.lit("matched").alias("tag"), "doc_id", F.lit(None).cast("long").alias("v")))
    for name, rep in zip(names, reports):
        tagged = tagged.unionByName(rep.select(F.lit(name).alias("tag"), F.lit(None).cast("string").alias("doc_id"), F.col("n_docs").alias("v")))
    t = F.col("tag")
    totals = tagged.agg(
        F.count_distinct(F.when(t == "corpus", F.col("doc_id"))).alias("n_docs"),
        F.count_distinct(F.when(t == "matched", F.col("doc_id"))).alias("n_matched"),
        *[F.coalesce(F.sum(F.when(t == n, F.col("v"))), F.lit(0)).cast("long").alias(n) for n in names],
    )
    rows = F.array(*[F.struct(F.lit(n).alias("report"), F.col(n).alias("n_reported")) for n in names])
    return totals.select("n_docs", "n_matched", F.inline(rows)).select(
        "report", "n_docs", "n_matched", "n_reported", (F.col("n_reported") == F.col("n_matched")).alias("ok")
    )
