"""Reading the input tables of a data folder and the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLE = "page_lines"
UPDATES_TABLE = "page_updates"
STAGE_TABLE = "stage_lines"
KEYWORD_TABLE = "keyword_lists"
TOPIC_TABLE = "doc_topics"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stage outputs: the session's checkpoint folder.

    On a cluster it must be storage that every executor reaches; it is read
    from the session and never invented here.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def output_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable output folder for one job and input, so that a rerun replaces it."""
    tag = hashlib.sha1("|".join(str(p) for p in key_parts).encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "lexicount", job, tag)
