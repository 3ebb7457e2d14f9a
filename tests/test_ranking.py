"""Winners, signatures, profiles and reports on hand-made count tables."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from lexicount.operators import ranking, stats
from lexicount.plans import jobs

# Counts of four sample documents: (agriculture, education, politics, sports).
DOCS = {
    "Alaska": (13, 20, 25, 7),
    "Delaware": (9, 27, 12, 12),
    "Mississippi": (10, 37, 15, 8),
    "Missouri": (6, 37, 11, 28),
    "Rhode_Island": (0, 10, 14, 14),
}
KW = ["agriculture", "education", "politics", "sports"]


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(f"hdfs://h/states/{d}", k, n) for d, ns in DOCS.items() for k, n in zip(KW, ns) if n > 0]
    return spark.createDataFrame(rows, "doc_id string, keyword string, n bigint")


def _by_doc(df, col):
    return {r.doc_id.rsplit("/", 1)[-1]: r[col] for r in df.collect()}


def test_dominant_keyword_breaks_ties_by_code_point(counts):
    got = _by_doc(ranking.dominant_keyword(counts), "keyword")
    assert got == {"Alaska": "politics", "Delaware": "education", "Mississippi": "education",
                   "Missouri": "education", "Rhode_Island": "politics"}


def test_every_document_counts_once_in_the_histogram(counts):
    hist = {r.keyword: r.n_docs for r in ranking.dominant_histogram(ranking.dominant_keyword(counts)).collect()}
    # Mississippi and Missouri share winner and count; both are counted.
    assert hist == {"education": 3, "politics": 2}


def test_signatures(counts):
    got = _by_doc(ranking.rank_signature(counts), "signature")
    assert got["Alaska"] == "politics,education,agriculture,sports"
    assert got["Delaware"] == "education,politics,sports,agriculture"
    assert got["Rhode_Island"] == "politics,sports,education"
    legacy = _by_doc(ranking.rank_signature_legacy(counts), "signature")
    assert legacy["Alaska"] == "sports,agriculture,education,politics,"
    assert legacy["Delaware"] == "agriculture,sports,education,"
    assert legacy["Rhode_Island"] == "education,sports,"


def test_signature_starts_with_the_winner(counts):
    sig = _by_doc(ranking.rank_signature(counts), "signature")
    win = _by_doc(ranking.dominant_keyword(counts), "keyword")
    assert all(sig[d].split(",")[0] == win[d] for d in sig)


def test_profile_text_in_keyword_order(counts):
    got = _by_doc(ranking.keyword_profile(counts), "profile_text")
    assert got["Alaska"] == "agriculture-13,education-20,politics-25,sports-7"


def test_collapse_keeps_last_keyword_per_count(counts):
    rows = {(r.doc_id.rsplit("/", 1)[-1], r.n): r.keyword for r in ranking.collapse_tied_counts(counts).collect()}
    assert rows[("Delaware", 12)] == "sports"
    assert rows[("Rhode_Island", 14)] == "sports"


def test_winner_margin_and_ties(counts):
    m = {r.doc_id.rsplit("/", 1)[-1]: r for r in ranking.winner_margin(counts).collect()}
    assert (m["Alaska"].winner, m["Alaska"].runner_up, m["Alaska"].margin) == ("politics", "education", 5)
    assert m["Rhode_Island"].margin == 0
    ties = {r.doc_id.rsplit("/", 1)[-1]: r.keywords for r in ranking.tied_winner_documents(counts).collect()}
    assert ties == {"Rhode_Island": ["politics", "sports"]}


def test_reports_and_reconciliation(spark, counts, tmp_path):
    dom = {r.keyword: r.n_docs for r in jobs.dominant_keyword_report(counts, str(tmp_path / "q2")).collect()}
    assert sum(dom.values()) == 5
    text = (tmp_path / "q2" / "histogram").glob("part-*")
    lines = [ln for f in text for ln in f.read_text().splitlines()]
    assert lines == ["education\t3", "politics\t2"]
    sig = jobs.rank_signature_report(counts, str(tmp_path / "q3"))
    rows = sorted(sig.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    docs = counts.select("doc_id").distinct().unionByName(spark.createDataFrame([("hdfs://h/states/Empty",)], "doc_id string"))
    rec = {r.report: r for r in jobs.reconcile_totals(docs, counts).collect()}
    assert all(r.ok and r.n_docs == 6 and r.n_matched == 5 for r in rec.values())


def test_staged_reports_rerun_gives_same_rows(spark, tmp_path):
    from line_tables import lines_df

    lines = lines_df(spark, [("a/x", 0, "sports politics sports"), ("a/y", 0, "education"), ("b/z", 0, "none")])
    first = sorted(map(tuple, jobs.staged_reports(lines, KW, str(tmp_path)).collect()))
    second = sorted(map(tuple, jobs.staged_reports(lines, KW, str(tmp_path)).collect()))
    assert first == second
    assert ("dominant", "sports", 1) in first and ("signature_legacy", "politics,sports,", 1) in first


def test_keyword_stats(spark, counts):
    docs = counts.select("doc_id").distinct()
    tot = {r.keyword: r for r in stats.keyword_totals(counts, docs, KW + ["farming"]).collect()}
    assert tot["farming"].hits == 0 and tot["agriculture"].n_docs == 4
    assert tot["education"].share_docs == 1.0
    top = [(r.keyword, r.rank, r.doc_id.rsplit("/", 1)[-1]) for r in stats.top_documents_per_keyword(counts, 2).collect()]
    assert ("education", 1, "Mississippi") in top and ("education", 2, "Missouri") in top
    co = {(r.keyword_a, r.keyword_b): r.n_docs for r in stats.keyword_cooccurrence(counts, KW).collect()}
    assert co[("politics", "sports")] == 5 and co[("agriculture", "education")] == 4
    shares = stats.keyword_share_per_document(counts).groupBy("doc_id").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in shares)


def test_cooccurrence_against_all_pairs(counts):
    found = {}
    for r in counts.collect():
        found.setdefault(r.doc_id, set()).add(r.keyword)
    expected = Counter(pair for kws in found.values() for pair in combinations(sorted(kws), 2))
    got = {(r.keyword_a, r.keyword_b): r.n_docs for r in stats.keyword_cooccurrence(counts, KW).collect()}
    assert got == expected and len(got) == 6
