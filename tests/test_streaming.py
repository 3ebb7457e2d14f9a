"""Streaming jobs over files landing in a folder, batch by batch, with restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from lexicount.operators import ranking, updates
from lexicount.plans.page_store import PageStore
from lexicount.streaming import jobs

SCHEMA = jobs.UPDATE_SCHEMA
KW = ["politics", "sports"]


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up update messages, landing in three files in arrival order.
FILES = [
    [(1, "c/A", "put", t(2), t(2, 1), None, "sports sports"), (2, "c/B", "put", t(2), t(2, 1), None, "politics")],
    [(3, "c/A", "put", t(1), t(9), None, "politics"),  # late and older than update 1
     (1, "c/A", "put", t(2), t(2, 1), None, "sports sports"),  # redelivered
     (4, "c/B", "delete", t(3), t(9), None, None)],
    [(5, "c/C", "put", t(4), t(10), None, "politics sports"), (6, "c/A", "put", t(5), t(10), None, None)],
]
BASE = [("c/A", 1, "politics"), ("c/Z", 1, "sports")]


def _land(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/page_updates-{i:03d}.parquet")


def _all(spark, files):
    return spark.createDataFrame([r for f in files for r in f], SCHEMA)


def test_corpus_merge_across_batches_and_restart(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    base = spark.createDataFrame(BASE, "doc_id string, line_no bigint, line string")
    src = f"{land}/page_updates*.parquet"
    _land(spark, land, FILES[:2])
    jobs.streaming_corpus_merge(spark, base, src, out, max_files_per_trigger=1)
    _land(spark, land, FILES)
    got = jobs.streaming_corpus_merge(spark, base, src, out, max_files_per_trigger=1)
    exp = updates.corpus_upsert(base, _all(spark, FILES))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_update_ingest_exactly_once(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    _land(spark, land, FILES[:1])
    jobs.streaming_update_ingest(spark, f"{land}/page_updates*.parquet", out, max_files_per_trigger=1)
    _land(spark, land, FILES)
    got = jobs.streaming_update_ingest(spark, f"{land}/page_updates*.parquet", out, max_files_per_trigger=1)
    assert sorted(r.update_id for r in got.collect()) == [1, 2, 3, 4, 5, 6]


def test_live_counts_and_histogram(spark, tmp_path):
    land = str(tmp_path / "land")
    _land(spark, land, FILES)
    src = f"{land}/page_updates*.parquet"
    counts = jobs.streaming_keyword_counts(spark, KW, src, str(tmp_path / "c"), max_files_per_trigger=1)
    # A's newest put (5) has no body, so update 1 stays current; B is deleted.
    assert sorted(map(tuple, counts.collect())) == [("c/A", "sports", 2), ("c/C", "politics", 1), ("c/C", "sports", 1)]
    hist = jobs.streaming_dominant_histogram(spark, KW, src, str(tmp_path / "h"), max_files_per_trigger=1)
    assert sorted(map(tuple, hist.collect())) == [("politics", 1), ("sports", 1)]


LINES = [
    [("c/A", 0, "sports"), ("c/A", 7, "politics sports")],
    [("c/A", 7, "politics sports"), ("c/B", 0, "sports"), ("c/_x", 0, "sports")],
]
LINE_COUNTS = [("c/A", "politics", 1), ("c/A", "sports", 2), ("c/B", "sports", 1)]


def _land_lines(spark, folder, files):
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1)
        df.write.mode("ignore").parquet(f"{folder}/page_lines-{i}.parquet")


def _corpus_counts(spark, tmp_path):
    source = f"{tmp_path}/lines/page_lines*.parquet"
    got = jobs.streaming_corpus_counts(spark, KW, source, str(tmp_path / "out"), max_files_per_trigger=1)
    return sorted(map(tuple, got.collect()))


def test_corpus_counts_resume_with_new_lines(spark, tmp_path):
    _land_lines(spark, tmp_path / "lines", LINES)
    assert _corpus_counts(spark, tmp_path) == LINE_COUNTS
    assert _corpus_counts(spark, tmp_path) == LINE_COUNTS
    _land_lines(spark, tmp_path / "lines", [*LINES, [("c/B", 9, "politics"), ("c/B", 0, "sports")]])
    assert _corpus_counts(spark, tmp_path) == sorted([*LINE_COUNTS, ("c/B", "politics", 1)])


def test_corpus_counts_survive_a_stop_between_the_writes(spark, tmp_path, monkeypatch):
    _land_lines(spark, tmp_path / "lines", LINES)
    replace = PageStore.replace_pages

    def stop_at_counts(store, changed, fresh):
        if store.root.endswith("counts"):
            raise RuntimeError("stopped")
        replace(store, changed, fresh)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(PageStore, "replace_pages", stop_at_counts)
        _corpus_counts(spark, tmp_path)
    assert _corpus_counts(spark, tmp_path) == LINE_COUNTS


def test_hourly_windows(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "w")

    def run():
        got = jobs.windowed_keyword_hits(spark, KW, f"{land}/page_updates*.parquet", out, max_files_per_trigger=1)
        return sorted(map(tuple, got.collect()))

    first = [(t(1), "politics", 1, 1), (t(2), "politics", 1, 1), (t(2), "sports", 2, 1)]
    last = [(t(4), "politics", 1, 1), (t(4), "sports", 1, 1)]
    _land(spark, land, FILES[:2])
    assert run() == [(*r, False) for r in first]
    # 30 days after 3 January, the first windows can no longer change.
    much_later = dt.datetime(2024, 2, 2, 5)
    _land(spark, land, [*FILES, [(7, "c/D", "put", much_later, much_later, None, "sports")]])
    expected = [*((*r, True) for r in first), *((*r, False) for r in last), (much_later, "sports", 1, 1, False)]
    assert run() == expected
    assert run() == expected
    assert spark.read.parquet(f"{out}/final").count() == len(first)
