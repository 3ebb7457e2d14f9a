"""The count jobs against a plain-Python model, on the small and the odd tables."""

from __future__ import annotations

import pytest

import model
from lexicount.operators.counts import keyword_counts_all_lists
from lexicount.sources.corpus import visible_lines
from lexicount.sources.keywords import resolve_all_keyword_lists, validate_keyword_lists


def _rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").select("file_path", "byte_offset", "line").collect()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_all_lists_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    lists = resolve_all_keyword_lists(spark.read.parquet(f"{folder}/keyword_lists.parquet"))
    pl = spark.read.parquet(f"{folder}/page_lines.parquet")
    got = {}
    for r in keyword_counts_all_lists(visible_lines(pl), lists).collect():
        got.setdefault(r.list_id, {})[(r.doc_id, r.keyword)] = r.n
    rows = _rows(spark, folder)
    for lid, kws in lists.items():
        assert got.get(lid, {}) == model.document_counts(rows, kws), lid


def test_keyword_list_rules(spark, small_dir):
    checked = {(r.list_id, r.position): r.status for r in validate_keyword_lists(spark.read.parquet(f"{small_dir}/keyword_lists.parquet")).collect()}
    lists = resolve_all_keyword_lists(spark.read.parquet(f"{small_dir}/keyword_lists.parquet"))
    assert lists[1001] == ["education", "politics", "sports", "agriculture"]
    assert lists[1002] == ["tion", "ther", "ing", "ere"]
    assert checked[(1003, 2)] == "whitespace" and checked[(1003, 4)] == "duplicate"
    assert checked[(1005, 1)] == "empty" and checked[(1005, 2)] == "null" and checked[(1005, 5)] == "ok"
