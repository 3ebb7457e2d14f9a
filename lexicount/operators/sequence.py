"""Ordering rows inside very large groups without putting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, out: str = "prev") -> DataFrame:
    """Adds ``out``: the ``value`` of the row before each row among rows with the same ``key``.

    A window partitioned by ``key`` would hold a whole group in one task.
    Instead the rows are range-partitioned by ``(key, *order)``, so a large
    group spans many partitions; ``lag`` runs inside each partition, and the
    first row of a group in a partition takes the last value of that group
    in the nearest earlier partition, from a boundary table with one row per
    partition and group.  The partitioned rows are saved once, since a second
    range partitioning may draw other limits.  Ties in ``order`` must not occur.
    """
    cols = [key, *order]
    ranged = df.repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        out, F.lag(value).over(Window.partitionBy("_pid", key).orderBy(*order))
    )
    last = ranged.groupBy("_pid", key).agg(F.max(F.struct(*order, F.col(value).alias("_v"))).alias("_last"))
    carry = last.select(
        "_pid", key, F.lag(F.col("_last")["_v"]).over(Window.partitionBy(key).orderBy("_pid")).alias("_carry")
    )
    filled = local.join(carry, ["_pid", key], "left").withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
    return filled.drop("_pid", "_carry")


def number_in_order(df: DataFrame, order: Sequence, out: str = "position") -> DataFrame:
    """Adds ``out``: 1, 2, ... in the global order ``order`` (which must have no ties).

    A window without partitions would move every row into one task.  Here
    the rows are sorted with a range-partitioned sort; each row's id from
    ``monotonically_increasing_id`` holds its partition and its place in the
    partition, and the per-partition row counts (one row per partition, so
    bounded and safe to collect) give each partition's offset.  The sorted rows
    are saved once and both come from that copy, since a second sort may draw
    other partition limits.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    sizes = sorted((r["p"], r["n"]) for r in ordered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p, n in sizes:
        offsets += [F.lit(p), F.lit(total)]
        total += n
    offset = F.create_map(*offsets)[part] if offsets else F.lit(0).cast("long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn(out, (offset + local + 1).cast("int")).drop("_mid")
