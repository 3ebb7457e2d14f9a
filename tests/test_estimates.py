"""Estimates against the exact values on the small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from lexicount.operators import approx
from lexicount.operators.counts import keyword_counts
from lexicount.plans import corpus_queries as queries
from lexicount.sources.corpus import visible_lines

KW = ["tion", "ther", "ing", "ere"]


def _lines(spark, folder):
    return visible_lines(spark.read.parquet(f"{folder}/page_lines.parquet"))


def test_document_frequency_within_bound(spark, small_dir):
    lines = _lines(spark, small_dir)
    exact = {r.keyword: r["count"] for r in keyword_counts(lines, KW).groupBy("keyword").count().collect()}
    est = {r.keyword: r.n_docs_est for r in approx.approx_document_frequency(lines, KW).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] + 2 for k in exact)


def test_quantiles_are_values_near_their_rank(spark, small_dir):
    counts = keyword_counts(_lines(spark, small_dir), KW)
    values = {}
    for r in counts.collect():
        values.setdefault(r.keyword, []).append(r.n)
    for r in approx.approx_count_quantiles(counts).collect():
        vals = sorted(values[r.keyword])
        assert r.n_docs == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rank - target) <= 0.01 * len(vals) + 1 for rank in ranks)


def test_sampled_totals(spark, small_dir):
    lines = _lines(spark, small_dir)
    exact = {r.keyword: r["sum(n)"] for r in keyword_counts(lines, KW).groupBy("keyword").sum("n").collect()}
    full = {r.keyword: r.hits_est for r in approx.sampled_keyword_totals(lines, KW, rate=1.0, seed=3).collect()}
    assert full == {k: float(exact.get(k, 0)) for k in KW}
    a = sorted(map(tuple, approx.sampled_keyword_totals(lines, KW, rate=0.2, seed=9).collect()))
    b = sorted(map(tuple, approx.sampled_keyword_totals(lines, KW, rate=0.2, seed=9).collect()))
    assert a == b and len(a) == len(KW)


def test_top_signatures_are_the_most_common_rankings(spark, small_dir):
    counts = keyword_counts(_lines(spark, small_dir), KW)
    pages = defaultdict(list)
    for r in counts.collect():
        pages[r.doc_id].append((-r.n, r.keyword))
    signatures = Counter(tuple(k for _, k in sorted(hits)) for hits in pages.values())
    top = approx.approx_top_signatures(counts, 3).collect()
    assert [r.n_docs_est for r in top] == [float(n) for _, n in signatures.most_common(3)]


def test_all_lists_report_holds_each_list_s_own_report(spark, small_dir):
    found = defaultdict(set)
    for r in queries.dominant_report_all_lists(spark, small_dir).collect():
        found[r.list_id].add((r.keyword, r.n_docs))
    for list_id in sorted(found)[:3]:
        assert found[list_id] == {(r.keyword, r.n_docs) for r in queries.dominant_keyword_report(spark, small_dir, list_id).collect()}
