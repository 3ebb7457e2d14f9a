"""One ranking of the keywords for the whole corpus, from majorities between pairs (Schulze's method)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyword_preferences(counts: DataFrame) -> DataFrame:
    """``(a, b, n_both, n_more)``: documents that hold both keywords, and those of them with more hits of ``a``.

    A keyword is also paired with itself, which counts the documents that hold it.
    """
    held = counts.groupBy("doc_id").agg(F.collect_list(F.struct("keyword", "n")).alias("held"))
    paired = held.select(F.explode("held").alias("a"), "held").select("a", F.explode("held").alias("b"))
    return paired.groupBy(F.col("a.keyword").alias("a"), F.col("b.keyword").alias("b")).agg(
        F.count(F.lit(1)).alias("n_both"), F.count_if(F.col("a.n") > F.col("b.n")).alias("n_more")
    )


def schulze_ranks(preferred: np.ndarray) -> list[int]:
    """Each candidate's rank from ``preferred[a, b]``, the voters that prefer a to b; equals share a rank."""
    path = np.where(preferred > preferred.T, preferred, 0)
    for middle in range(len(path)):
        path = np.maximum(path, np.minimum(path[:, middle, None], path[None, middle, :]))
    return (1 + (path.T > path).sum(axis=1)).tolist()


def consensus_ranking(counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(keyword, rank)`` for every keyword of the list, from the count table ``(doc_id, keyword, n)``.

    Documents vote with their counts, 0 where a keyword has no hit. Only the
    table of majorities, one number for each pair of keywords, reaches the driver.
    """
    place = {k: i for i, k in enumerate(keywords)}
    both, more = np.zeros((2, len(place), len(place)), dtype=np.int64)
    for a, b, n_both, n_more in keyword_preferences(counts).collect():
        both[place[a], place[b]], more[place[a], place[b]] = n_both, n_more
    # Documents that hold a but not b prefer a as well.
    ranks = schulze_ranks(more + both.diagonal()[:, None] - both)
    return counts.sparkSession.createDataFrame(list(zip(keywords, ranks)), "keyword string, rank int")
