"""The previous row within a group, across partition boundaries."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicount.operators.sequence import previous_in_order


def test_matches_a_window_with_a_dominant_group(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        rows = [("big", i, 1000 + i) for i in range(400)] + [(f"k{i % 7}", i, i) for i in range(60)]
        df = spark.createDataFrame(rows, "k string, t long, v long")
        got = {r.v: r.prev for r in previous_in_order(df, "k", ["t"], "v").collect()}
        exp_df = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
        exp = {r.v: r.prev for r in exp_df.collect()}
        assert got == exp
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_numbering_matches_row_number(spark):
    from lexicount.operators.sequence import number_in_order

    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        df = spark.createDataFrame([(f"s{i:04d}", (i * 37) % 11) for i in range(300)], "signature string, n_docs long")
        got = {r.signature: r.position for r in number_in_order(df, [F.col("n_docs").desc(), F.col("signature")]).collect()}
        w = Window.orderBy(F.col("n_docs").desc(), F.col("signature"))
        exp = {r.signature: r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
        assert got == exp
        empty = spark.createDataFrame([], "signature string, n_docs long")
        assert number_in_order(empty, ["signature"]).collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_numbering_a_million_rows_has_no_repeats(spark):
    from lexicount.operators.sequence import number_in_order

    df = spark.range(0, 1_000_000, 1, 6).select(F.xxhash64("id").alias("x"))
    found = number_in_order(df, ["x"]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(found) == (1, 1_000_000, 1_000_000)
