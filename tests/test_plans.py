"""Plan shape: counting stays in the JVM and shuffles only small rows."""

from __future__ import annotations

from line_tables import lines_df

from lexicount.operators import ranking
from lexicount.operators.counts import keyword_counts

KW = ["education", "politics", "sports", "agriculture"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_plan_has_no_row_at_a_time_python(spark):
    df = keyword_counts(lines_df(spark, [("d", 0, "sports")]), KW)
    plan = _plan(df)
    # Only the Arrow-batched consuming counts run in Python.
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") <= 1


def test_plain_count_plan_is_all_jvm(spark):
    plan = _plan(keyword_counts(lines_df(spark, [("d", 0, "sports")]), KW, consuming=False))
    assert "EvalPython" not in plan


def test_q2_exchanges(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = lines_df(spark, [("d", 0, "sports"), ("e", 0, "politics")])
        winners = ranking.dominant_keyword(keyword_counts(lines, KW))
        plan = _plan(ranking.dominant_histogram(winners))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # De-duplicate lines, sum per document, count per winner: the arg-max
    # reuses the partitioning by document.
    assert plan.count("Exchange hashpartitioning") == 3


def test_top_k_is_limited_before_the_shuffle(spark):
    from lexicount.operators.stats import top_documents_per_keyword

    counts = spark.createDataFrame([("d", "sports", 1)], "doc_id string, keyword string, n bigint")
    assert "WindowGroupLimit" in _plan(top_documents_per_keyword(counts, 3))
