"""Queries over page updates, saved stage files, curator labels and estimates.

Every function takes ``(spark, tables_dir)`` plus optional parameters.
``tables_dir`` holds ``page_lines``, ``page_updates``, ``stage_lines``,
``keyword_lists`` and ``doc_topics``.  Tables a job maintains live under the
session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators import approx, ranking, saved, topics, updates
from lexicount.operators.counts import document_counts_wide, keyword_counts, text_keyword_counts
from lexicount.plans.corpus_counts import follow_corpus
from lexicount.plans.corpus_queries import DEFAULT_LIST, _counts, _documents, _keywords, _lines
from lexicount.plans.page_store import PageStore, buckets_for
from lexicount.sources.corpus import ingest_corpus
from lexicount.sources.tables import (
    CORPUS_TABLE,
    STAGE_TABLE,
    TOPIC_TABLE,
    UPDATES_TABLE,
    output_dir,
    read_table,
)

LINE_ROW_SCHEMA = "doc_id string, line_no bigint, line string, update_id bigint"
COUNT_ROW_SCHEMA = "doc_id string, keyword string, n bigint"
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, UPDATES_TABLE)


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGE_TABLE)


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_corpus(read_table(spark, tables_dir, CORPUS_TABLE))


def put_counts(keywords: list[str]):
    """Maps page versions to the count rows of their put bodies."""

    def rows_for(versions: DataFrame) -> DataFrame:
        texts = versions.where(F.col("op") == "put").select("doc_id", F.col("body").alias("line"))
        return text_keyword_counts(texts, keywords, ("doc_id",))

    return rows_for


# --- update messages -----------------------------------------------------


def update_message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the merge must not apply, also written to a quarantine table."""
    bad = updates.update_message_validation(_updates(spark, tables_dir))
    out = output_dir(spark, "update_quarantine", tables_dir)
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.late_update_report(_updates(spark, tables_dir))


def approx_update_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.approx_update_delay_quantiles(_updates(spark, tables_dir))


def corpus_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the corpus table and merges every applicable update into it by page."""
    store = PageStore(spark, output_dir(spark, "corpus_upsert", tables_dir), LINE_ROW_SCHEMA)
    n_lines = read_table(spark, tables_dir, CORPUS_TABLE).count()
    store.initialize(_baseline(spark, tables_dir).withColumn("update_id", F.lit(None).cast("long")), buckets_for(n_lines))
    versions = updates.latest_versions(updates.applicable_updates(_updates(spark, tables_dir)))
    store.apply(versions, updates.body_lines)
    return store.rows()


def corpus_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return updates.corpus_snapshot_as_of(_baseline(spark, tables_dir), _updates(spark, tables_dir), as_of)


def update_keyword_counts(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return updates.update_keyword_counts(_updates(spark, tables_dir), _keywords(spark, tables_dir, list_id))


def keyword_count_changes(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    kws = _keywords(spark, tables_dir, list_id)
    base = keyword_counts(_lines(spark, tables_dir), kws)
    return updates.keyword_count_changes(_updates(spark, tables_dir), base, kws)


def incremental_keyword_counts(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Keeps a saved count table current: only pages that changed since the last run are counted.

    Changes come as updates, or as pages of the corpus folder that are new,
    altered or gone. The whole corpus is counted once, when no table is saved
    for these keywords.
    """
    kws = _keywords(spark, tables_dir, list_id)
    store = PageStore(spark, output_dir(spark, "incremental_keyword_counts", tables_dir, *kws), COUNT_ROW_SCHEMA)
    follow_corpus(store, _lines(spark, tables_dir), kws)
    versions = updates.latest_versions(updates.applicable_updates(_updates(spark, tables_dir)))
    store.apply(versions, put_counts(kws))
    return store.rows()


# --- saved stage files ---------------------------------------------------


def read_kv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.read_kv_lines(_stage(spark, tables_dir))


def parse_count_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.parse_count_keys(_stage(spark, tables_dir))


def parse_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.parse_profiles(_stage(spark, tables_dir))


def saved_counts_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = saved.saved_counts_quarantine(_stage(spark, tables_dir))
    out = output_dir(spark, "saved_counts_quarantine", tables_dir)
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def saved_profiles_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = saved.saved_profiles_quarantine(_stage(spark, tables_dir))
    out = output_dir(spark, "saved_profiles_quarantine", tables_dir)
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dominant_report_from_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.dominant_report_from_saved_counts(_stage(spark, tables_dir))


def signature_report_from_saved_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.signature_report_from_saved_profiles(_stage(spark, tables_dir))


def saved_counts_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.saved_counts_conflicts(_stage(spark, tables_dir))


# --- curator labels and models ---------------------------------------------


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.current_topic_labels(read_table(spark, tables_dir, TOPIC_TABLE))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.labeled_pages(_current(spark, tables_dir), _documents(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str, list_id: int, job: str) -> DataFrame:
    """Keyword profiles, saved for ``job`` because fitting a model reads them many times."""
    kws = _keywords(spark, tables_dir, list_id)
    wide = document_counts_wide(_lines(spark, tables_dir), [kws])
    out = output_dir(spark, "keyword_profiles", job, tables_dir, list_id)
    topics.profile_features(_documents(spark, tables_dir), wide, len(kws)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def current_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir)


def keyword_hits_by_topic(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    kws = _keywords(spark, tables_dir, list_id)
    return topics.keyword_hits_by_topic(_pages(spark, tables_dir), _counts(spark, tables_dir, list_id), kws)


def winner_label_agreement(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    winners = ranking.dominant_keyword(_counts(spark, tables_dir, list_id))
    return topics.winner_label_agreement(_pages(spark, tables_dir), winners)


def topic_classifier(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return topics.topic_classifier(_features(spark, tables_dir, list_id, "topic_classifier"), _pages(spark, tables_dir))


def label_noise_review(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return topics.label_noise_review(_features(spark, tables_dir, list_id, "label_noise_review"), _pages(spark, tables_dir))


def profile_clusters(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST, k: int = 4) -> DataFrame:
    return topics.profile_clusters(_features(spark, tables_dir, list_id, "profile_clusters"), k)


# --- estimates -------------------------------------------------------------


def approx_document_frequency(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return approx.approx_document_frequency(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id))


def approx_count_quantiles(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    return approx.approx_count_quantiles(_counts(spark, tables_dir, list_id))


def approx_top_signatures(spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST, k: int = 10) -> DataFrame:
    return approx.approx_top_signatures(_counts(spark, tables_dir, list_id), k)


def sampled_keyword_totals(
    spark: SparkSession, tables_dir: str, list_id: int = DEFAULT_LIST, rate: float = 0.01, seed: int = 42
) -> DataFrame:
    return approx.sampled_keyword_totals(_lines(spark, tables_dir), _keywords(spark, tables_dir, list_id), rate, seed)
