"""Helpers that several corpus operators share: saved tables, global row numbers, documents."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.tables import read_table, work_dir

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of anything but the six ASCII white-space characters."""

POSITION_BITS = 33
"""monotonically_increasing_id() holds the row's place in its partition in so many low bits."""


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, in the shared work folder."""
    return os.path.join(work_dir(spark), "lexicount", job, uuid.uuid4().hex)


def store_uri(path: str) -> str:
    """A path as pyarrow's file systems name it; Spark's names for S3 are s3a and s3n."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme.lower() in ("s3a", "s3n") else path


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as Parquet to the shared work folder and reads it again.

    This cuts the lineage: later steps see the same rows however often an
    executor is lost, and nothing above is computed twice.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Adds each row's place from 0 in the order of the whole table.

    The rows are sorted once over range partitions and saved with their place
    in the partition; the partitions' starts come from that saved copy. Only
    one row for each partition meets in a single task. Rows that are equal in
    ``order`` are numbered in any order.
    """
    place = F.monotonically_increasing_id()
    rows = saved(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", place), "numbered"
    )
    part = F.shiftright("__at", POSITION_BITS)
    counts = rows.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(_before("__part"))
    starts = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__start"))
    return (
        rows.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .withColumn(name, F.col("__start") + F.col("__at").bitwiseAND((1 << POSITION_BITS) - 1))
        .drop("__part", "__start", "__at")
    )


def _before(column: str):
    from pyspark.sql import Window

    return Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
