"""Connected groups of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each linked node reaches.

    ``links`` holds ``a`` and ``b``, in any order and repeated at will. Links to
    null or to the node itself say nothing. Each round hangs every node's
    neighbours on the smallest of them, first the larger neighbours and then
    the smaller ones, until only stars around the smallest nodes are left. No
    round makes more links than there were, and each is saved, so that a lost
    executor costs one round at most.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = saved(links.where("a != b").select(high, low).distinct(), "components")
    least = Window.partitionBy("node")
    mark = None
    while True:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        up = both.withColumn("root", F.least("node", F.min("other").over(least))).where("other > node")
        up = up.select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        down = up.withColumn("root", F.min("other").over(least))
        hung = down.select("node", "root").union(down.where("other != root").select("other", "root")).distinct()
        stars = saved(hung.toDF("high", "low"), "components")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == mark:
            return stars.toDF("node", "component")
        mark = now
