"""Merging page updates: fetch order wins, deletes, redelivery, late arrivals."""

from __future__ import annotations

import datetime as dt

import pytest
from line_tables import lines_df
from pyspark.sql import functions as F

from lexicount.operators import updates
from lexicount.plans.corpus_counts import follow_corpus
from lexicount.plans.page_store import PageStore

SCHEMA = ("update_id bigint, file_path string, op string, fetched_at timestamp, arrived_at timestamp, "
          "content_type string, body string")


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up update messages for three pages.
MESSAGES = [
    (1, "c/A", "put", t(2), t(2, 1), "text/html", "sports one\r\nsports two"),
    (2, "c/A", "put", t(1), t(25), "TEXT/HTML", "late older version"),  # arrives after a newer one
    (3, "c/B", "delete", t(3), t(3, 1), None, None),
    (3, "c/B", "delete", t(3), t(3, 1), None, None),  # redelivered copy
    (4, "c/C", "put", t(4), t(4, 2), None, None),  # failed fetch: no body
    (5, "c/_hidden", "put", t(4), t(4, 2), None, "x"),
    (6, "c/D", "put", t(5), t(5), None, "politics"),
]
BASE = [("c/A", 1, "old a"), ("c/B", 1, "old b"), ("c/C", 1, "old c")]


@pytest.fixture(scope="module")
def msgs(spark):
    return spark.createDataFrame(MESSAGES, SCHEMA)


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame(BASE, "doc_id string, line_no bigint, line string")


def test_validation(msgs):
    got = {r.update_id: r.reason for r in updates.update_message_validation(msgs).collect()}
    assert got == {4: "missing_body", 5: "hidden_path"}


def test_upsert(msgs, base):
    rows = sorted((r.doc_id, r.line_no, r.line, r.update_id) for r in updates.corpus_upsert(base, msgs).collect())
    assert rows == [
        ("c/A", 1, "sports one\r", 1),
        ("c/A", 2, "sports two", 1),
        ("c/C", 1, "old c", None),
        ("c/D", 1, "politics", 6),
    ]


def test_snapshot_sees_only_arrived_updates(msgs, base):
    rows = sorted((r.doc_id, r.line) for r in updates.corpus_snapshot_as_of(base, msgs, t(2, 12)).collect())
    assert rows == [("c/A", "sports one\r"), ("c/A", "sports two"), ("c/B", "old b"), ("c/C", "old c")]


def test_change_feed(spark, msgs):
    base_counts = spark.createDataFrame([("c/A", "politics", 2)], "doc_id string, keyword string, n bigint")
    rows = sorted(
        (r.update_id, r.keyword, r.n_before, r.n_after)
        for r in updates.keyword_count_changes(msgs, base_counts, ["politics", "sports"]).collect()
    )
    # A: baseline -> update 2 (older fetch) -> update 1.
    assert rows == [(1, "sports", 0, 2), (2, "politics", 2, 0), (6, "politics", 0, 1)]


def test_page_store_is_idempotent_and_ignores_older_versions(spark, msgs, base, tmp_path):
    store = PageStore(spark, str(tmp_path), "doc_id string, line_no bigint, line string, update_id bigint", buckets=4)
    store.initialize(base.withColumn("update_id", F.lit(None).cast("long")))
    newest = updates.latest_versions(updates.applicable_updates(msgs.where("update_id != 2")))
    assert store.apply(newest, updates.body_lines) == 3
    assert store.apply(newest, updates.body_lines) == 0
    older = updates.latest_versions(updates.applicable_updates(msgs.where("update_id = 2")))
    assert store.apply(older, updates.body_lines) == 0
    expect = sorted(map(tuple, updates.corpus_upsert(base, msgs).collect()))
    assert sorted(map(tuple, store.rows().collect())) == expect


@pytest.mark.parametrize("stopped", ["rows", "versions"])
def test_a_stop_while_buckets_are_replaced_loses_no_page(spark, msgs, base, tmp_path, monkeypatch, stopped):
    open_store = lambda: PageStore(spark, str(tmp_path), "doc_id string, line_no bigint, line string, update_id bigint", buckets=1)
    store = open_store()
    store.initialize(base.withColumn("update_id", F.lit(None).cast("long")))
    newest = updates.latest_versions(updates.applicable_updates(msgs))
    copy = PageStore._copy_staged

    def stop(self, name):
        """Spark has deleted the old buckets and is stopped before it moves the new ones in."""
        if name != stopped:
            return copy(self, name)
        spark.read.parquet(f"{self.staging}/{name}").limit(0).write.mode("overwrite").parquet(f"{self.root}/{name}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(PageStore, "_copy_staged", stop)
        with pytest.raises(KeyboardInterrupt):
            store.apply(newest, updates.body_lines)
    again = open_store()
    again.apply(newest, updates.body_lines)
    assert sorted(map(tuple, again.rows().collect())) == sorted(map(tuple, updates.corpus_upsert(base, msgs).collect()))
    assert again.apply(newest, updates.body_lines) == 0


def test_counts_follow_the_corpus_folder(spark, tmp_path):
    store = PageStore(spark, str(tmp_path), "doc_id string, keyword string, n bigint")
    pages = {"a": ["sports"], "b": ["sports x", "politics"], "c": ["politics"], "d": ["x"]}

    def follow():
        rows = [(d, 9 * i, line) for d, lines in pages.items() for i, line in enumerate(lines)]
        return follow_corpus(store, lines_df(spark, rows + rows[:2]), ["sports", "politics"])

    counts = lambda: sorted(map(tuple, store.rows().collect()))
    assert (follow(), follow()) == (4, 0)
    deleted = spark.createDataFrame([("c", t(1), 1, "delete", None)], "file_path string, fetched_at timestamp, update_id bigint, op string, body string")
    assert store.apply(deleted, lambda v: store.rows().limit(0)) == 1
    del pages["a"]
    pages |= {"b": ["sports sports"], "c": ["sports"], "e": ["politics"]}
    assert (follow(), follow()) == (3, 0)
    assert counts() == [("b", "sports", 2), ("e", "politics", 1)]


def test_delay_reports(msgs):
    rep = {r.day: r for r in updates.late_update_report(msgs).collect()}
    assert rep[dt.date(2024, 1, 1)].n_late == 1 and rep[dt.date(2024, 1, 3)].n_updates == 1
    q = {r.day: r for r in updates.approx_update_delay_quantiles(msgs).collect()}
    assert q[dt.date(2024, 1, 3)].p50_delay_s == 3600.0
