"""Streaming jobs run over the tables of a data folder until all input is processed.

The update and line tables stand for folders where new files land; each
job watches files matching the table's name and keeps its checkpoint and
tables under the session's shared work folder, so running it again resumes
instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lexicount.plans.corpus_queries import DEFAULT_LIST, _keywords
from lexicount.plans.update_queries import _baseline
from lexicount.sources.tables import CORPUS_TABLE, UPDATES_TABLE, output_dir
from lexicount.streaming import jobs


def landing_pattern(tables_dir: str, table: str) -> str:
    """Files of one table landing in a folder: ``<table>*.parquet``."""
    return os.path.join(tables_dir, f"{table}*.parquet")


def streaming_update_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "streaming_update_ingest", tables_dir)
    return jobs.streaming_update_ingest(spark, landing_pattern(tables_dir, UPDATES_TABLE), out)


def streaming_corpus_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "streaming_corpus_merge", tables_dir)
    return jobs.streaming_corpus_merge(spark, _baseline(spark, tables_dir), landing_pattern(tables_dir, UPDATES_TABLE), out)


def streaming_corpus_counts(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    out = output_dir(spark, "streaming_corpus_counts", tables_dir, list_id)
    kws = _keywords(spark, tables_dir, list_id)
    return jobs.streaming_corpus_counts(spark, kws, landing_pattern(tables_dir, CORPUS_TABLE), out)


def streaming_keyword_counts(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    out = output_dir(spark, "streaming_keyword_counts", tables_dir, list_id)
    kws = _keywords(spark, tables_dir, list_id)
    return jobs.streaming_keyword_counts(spark, kws, landing_pattern(tables_dir, UPDATES_TABLE), out)


def streaming_dominant_histogram(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    out = output_dir(spark, "streaming_dominant_histogram", tables_dir, list_id)
    kws = _keywords(spark, tables_dir, list_id)
    return jobs.streaming_dominant_histogram(spark, kws, landing_pattern(tables_dir, UPDATES_TABLE), out)


def windowed_keyword_hits(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Keyword hits per hour of fetch time, for windows that are final and those still open when the updates end."""
    out = output_dir(spark, "windowed_keyword_hits", tables_dir, list_id)
    kws = _keywords(spark, tables_dir, list_id)
    return jobs.windowed_keyword_hits(spark, kws, landing_pattern(tables_dir, UPDATES_TABLE), out).drop("final")
