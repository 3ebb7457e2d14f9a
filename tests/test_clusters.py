"""Clusters follow what pages are about, not how long they are."""

from __future__ import annotations

from lexicount.operators.topics import profile_clusters, profile_features


def test_equal_shares_share_a_cluster_whatever_the_total(spark):
    rows = [(f"{k}-{m}", m * (k == 0), m * (k == 1)) for k in (0, 1) for m in (1, 40, 90_000)]
    wide = spark.createDataFrame(rows, "doc_id string, n0 long, n1 long")
    found = {r["doc_id"]: r["cluster"] for r in profile_clusters(profile_features(wide, wide, 2), k=2).collect()}
    assert len({c for d, c in found.items() if d[0] == "0"}) == 1
    assert len({c for d, c in found.items() if d[0] == "1"}) == 1
    assert len(set(found.values())) == 2
