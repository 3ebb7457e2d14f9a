"""Queries over a folder of tables: the corpus lines and the keyword lists.

Every function takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame.  ``tables_dir`` holds ``page_lines`` (the corpus folder
as a line table) and ``keyword_lists``.  Jobs that write deliverables put
them under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import format_count_key, format_count_label, tokens, lower_text
from lexicount.operators import ranking, stats, tokens as token_ops
from lexicount.operators.counts import consuming_and_plain_wide, keyword_counts, keyword_counts_all_lists as _all_lists
from lexicount.plans import jobs
from lexicount.sources.corpus import corpus_documents, ingest_corpus as _ingest, line_audit, scan_text_corpus as _scan, visible_lines
from lexicount.sources.keywords import resolve_all_keyword_lists, resolve_keywords, validate_keyword_lists
from lexicount.sources.kvtext import read_kv_lines, write_kv_text
from lexicount.sources.tables import CORPUS_TABLE, KEYWORD_TABLE, output_dir, read_table

DEFAULT_LIST = 1001


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visible_lines(read_table(spark, tables_dir, CORPUS_TABLE))


def _keywords(spark: SparkSession, tables_dir: str, list_id: int) -> list[str]:
    return resolve_keywords(read_table(spark, tables_dir, KEYWORD_TABLE), list_id)


def _counts(spark: SparkSession, tables_dir: str, list_id: int, consuming: bool = True) -> DataFrame:
    return keyword_counts(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id), consuming)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_documents(read_table(spark, tables_dir, CORPUS_TABLE))


# --- sources and layouts -------------------------------------------------


def scan_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of non-hidden files, tagged with their file URI."""
    return _scan(read_table(spark, tables_dir, CORPUS_TABLE))


def ingest_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the corpus into a numbered line table, replacing an earlier load."""
    out = output_dir(spark, "ingest_corpus", tables_dir)
    _ingest(read_table(spark, tables_dir, CORPUS_TABLE)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks a load file by file: rows, repeats, unreadable lines and line ends; saved next to the loaded corpus."""
    out = output_dir(spark, "ingest_line_audit", tables_dir)
    line_audit(read_table(spark, tables_dir, CORPUS_TABLE)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def keyword_list_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every keyword list entry; rejected entries are also written to a quarantine table."""
    checked = validate_keyword_lists(read_table(spark, tables_dir, KEYWORD_TABLE))
    out = output_dir(spark, "keyword_quarantine", tables_dir)
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(out)
    return checked


def keyword_counts_job(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Q1: consuming counts per document, written as ``doc_id/keyword TAB n`` text."""
    out = output_dir(spark, "keyword_counts_job", tables_dir, list_id)
    return jobs.keyword_counts_job(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id), out)


def write_kv_text_query(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Writes the count table as text and returns the written lines."""
    out = output_dir(spark, "write_kv_text", tables_dir, list_id)
    counts = _counts(spark, tables_dir, list_id)
    write_kv_text(counts, format_count_key(F.col("doc_id"), F.col("keyword")), F.col("n"), out)
    return read_kv_lines(spark, out)


def format_count_key_query(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    c = _counts(spark, tables_dir, list_id)
    return c.select("doc_id", "keyword", format_count_key(F.col("doc_id"), F.col("keyword")).alias("count_key"))


def format_count_label_query(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    c = _counts(spark, tables_dir, list_id)
    return c.select("doc_id", "keyword", format_count_label(F.col("keyword"), F.col("n")).alias("label"))


# --- counts ----------------------------------------------------------------


def keyword_counts_plain(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return _counts(spark, tables_dir, list_id, consuming=False)


def keyword_counts_all_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists = resolve_all_keyword_lists(read_table(spark, tables_dir, KEYWORD_TABLE))
    return _all_lists(_lines(spark, tables_dir), lists)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_ops.tokenize(_scan(read_table(spark, tables_dir, CORPUS_TABLE)))


def lowercase_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_ops.lowercase_tokens(_scan(read_table(spark, tables_dir, CORPUS_TABLE)))


def filter_keyword_tokens(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return token_ops.filter_keyword_tokens(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id))


def match_keywords(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return token_ops.match_keywords(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id))


def join_keyword_table(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    from lexicount.sources.keywords import usable_keywords

    kw = usable_keywords(read_table(spark, tables_dir, KEYWORD_TABLE)).where(F.col("list_id") == list_id)
    return token_ops.join_keyword_table(_lines(spark, tables_dir), kw.select("keyword"))


# --- ranking ---------------------------------------------------------------


def dominant_keyword(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.dominant_keyword(_counts(spark, tables_dir, list_id))


def keyword_profile(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.keyword_profile(_counts(spark, tables_dir, list_id))


def collapse_tied_counts(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.collapse_tied_counts(_counts(spark, tables_dir, list_id))


def rank_signature(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.rank_signature(_counts(spark, tables_dir, list_id))


def rank_signature_legacy(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.rank_signature_legacy(_counts(spark, tables_dir, list_id))


def winner_margin(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.winner_margin(_counts(spark, tables_dir, list_id))


def tied_winner_documents(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return ranking.tied_winner_documents(_counts(spark, tables_dir, list_id))


# --- reports ---------------------------------------------------------------


def dominant_keyword_report(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Q2 end to end, with its stages saved."""
    out = output_dir(spark, "dominant_keyword_report", tables_dir, list_id)
    return jobs.dominant_keyword_report(_counts(spark, tables_dir, list_id), out)


def rank_signature_report(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Q3 as intended, with its stages saved."""
    out = output_dir(spark, "rank_signature_report", tables_dir, list_id)
    return jobs.rank_signature_report(_counts(spark, tables_dir, list_id), out)


def rank_signature_report_legacy(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Q3 in the legacy layout, with its stages saved."""
    out = output_dir(spark, "rank_signature_report_legacy", tables_dir, list_id)
    return jobs.rank_signature_report_legacy(_counts(spark, tables_dir, list_id), out)


def sorted_report(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """The legacy signature report numbered by key bytes, written as one ordered file."""
    out = output_dir(spark, "sorted_report", tables_dir, list_id)
    report = ranking.signature_histogram(ranking.rank_signature_legacy(_counts(spark, tables_dir, list_id)))
    report.write.mode("overwrite").parquet(out + "_counts")
    numbered = jobs.sorted_report(spark.read.parquet(out + "_counts"), "signature", out)
    numbered.write.mode("overwrite").parquet(out + "_table")
    return spark.read.parquet(out + "_table").select("position", "signature", "n_docs")


def staged_reports(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    out = output_dir(spark, "staged_reports", tables_dir, list_id)
    return jobs.staged_reports(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id), out)


def reconcile_totals(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return jobs.reconcile_totals(_documents(spark, tables_dir), _counts(spark, tables_dir, list_id))


# --- statistics ------------------------------------------------------------


def keyword_totals(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    kws = _keywords(spark, tables_dir, list_id)
    return stats.keyword_totals(_counts(spark, tables_dir, list_id), _documents(spark, tables_dir), kws)


def top_documents_per_keyword(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST, k: int = 10) -> DataFrame:
    return stats.top_documents_per_keyword(_counts(spark, tables_dir, list_id), k)


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    kws = _keywords(spark, tables_dir, list_id)
    return stats.keyword_cooccurrence(_counts(spark, tables_dir, list_id), kws)


def keyword_share_per_document(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return stats.keyword_share_per_document(_counts(spark, tables_dir, list_id))


def documents_without_hits(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return stats.documents_without_hits(_documents(spark, tables_dir), _counts(spark, tables_dir, list_id))


def consuming_plain_differences(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    kws = _keywords(spark, tables_dir, list_id)
    return stats.consuming_plain_differences(consuming_and_plain_wide(_lines(spark, tables_dir), kws), kws)


def counts_by_folder(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return stats.counts_by_folder(_counts(spark, tables_dir, list_id))


def dominant_report_by_folder(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    winners = stats.with_folder(ranking.dominant_keyword(_counts(spark, tables_dir, list_id)))
    return ranking.dominant_histogram(winners, ("folder",))


def signature_report_by_folder(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    sigs = stats.with_folder(ranking.rank_signature(_counts(spark, tables_dir, list_id)))
    return ranking.signature_histogram(sigs, ("folder",))


def dominant_report_all_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = keyword_counts_all_lists(spark, tables_dir)
    winners = ranking.dominant_keyword(counts, ("list_id",))
    return ranking.dominant_histogram(winners, ("list_id",))
