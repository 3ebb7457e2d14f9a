"""A page-keyed Parquet table that is kept current by replacing whole pages.

Rows of a page (its lines, or its keyword counts) live in one of ``buckets``
partitions chosen by a hash of the page id.  Applying a set of new page
versions rewrites only the buckets that hold a changed page, with dynamic
partition overwrite; every other file is left untouched.  A second table
records the version now applied to each page, so that

* a version older than the applied one (a late arrival) is ignored,
* applying the same versions again changes nothing, and
* a job that stops half-way can simply be run again: rows are written
  before versions, and both writes are idempotent.

Spark deletes a bucket's old files before it moves new ones in. Buckets are
therefore written to a staging folder first, and a note tells that they wait
there. A stop between the two steps loses nothing: whoever opens the store next
copies the staged buckets again.

A bucket whose pages were all deleted is kept as one marker row with a null
page id, because dynamic overwrite only replaces partitions it writes.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException

from lexicount.operators.updates import version_order

VERSION_COLUMNS = ("doc_id", "fetched_at", "update_id", "op")
VERSION_SCHEMA = "doc_id string, fetched_at timestamp, update_id bigint, op string"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


ROWS_PER_BUCKET = 4_000_000


def buckets_for(n_rows: int) -> int:
    """Buckets of bounded size for a table of about so many rows."""
    return max(8, ceil(n_rows / ROWS_PER_BUCKET))


class PageStore:
    """Rows keyed by ``doc_id`` under ``root``, replaced page by page.

    ``buckets`` holds for a new store; an existing one keeps the number it was
    initialized with.
    """

    def __init__(self, spark: SparkSession, root: str, row_schema: str, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.row_schema = row_schema
        self.rows_path = os.path.join(root, "rows")
        self.versions_path = os.path.join(root, "versions")
        self.ready_path = os.path.join(root, "ready")
        self.staging = os.path.join(root, "_staging")
        ready = read_if_present(spark, self.ready_path, "buckets int")
        self.buckets = (ready.first() or [buckets])[0] if ready is not None else buckets
        for name in ("rows", "versions"):
            waiting = read_if_present(spark, self._note_path(name), "waiting boolean")
            if waiting is not None and waiting.where("waiting").count():
                self._copy_staged(name)

    def bucket_of(self, doc_id) -> F.Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(self.buckets)).cast("int")

    # -- reading --------------------------------------------------------

    @property
    def columns(self) -> list[str]:
        return [f.split()[0] for f in self.row_schema.split(",")]

    def is_initialized(self) -> bool:
        """True once ``initialize`` has finished, also if the store holds no row yet."""
        return read_if_present(self.spark, self.ready_path, "buckets int") is not None

    def rows(self) -> DataFrame:
        df = read_if_present(self.spark, self.rows_path, f"{self.row_schema}, bucket int")
        if df is None:
            return self.spark.createDataFrame([], self.row_schema)
        return df.where(F.col("doc_id").isNotNull()).select(*self.columns)

    def rows_of(self, docs: DataFrame) -> DataFrame:
        """Rows of the pages in ``docs`` (``doc_id``), reading only the buckets that hold them."""
        touched = self._touched_buckets(docs)
        df = self._bucket_rows(self.rows_path, touched, self.row_schema) if touched else None
        if df is None:
            return self.spark.createDataFrame([], self.row_schema)
        return df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").select(*self.columns)

    def versions(self) -> DataFrame:
        df = read_if_present(self.spark, self.versions_path, f"{VERSION_SCHEMA}, bucket int")
        if df is None:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return df.where(F.col("doc_id").isNotNull()).select(*VERSION_COLUMNS)

    # -- writing --------------------------------------------------------

    def _note_path(self, name: str) -> str:
        return os.path.join(self.root, "waiting", name)

    def _note(self, name: str, waiting: bool) -> None:
        # A stop while this is replaced leaves no note, which is right both before and after the copy.
        self.spark.range(1).select(F.lit(waiting).alias("waiting")).write.mode("overwrite").parquet(self._note_path(name))

    def _write_buckets(self, df: DataFrame, name: str) -> None:
        """Replaces the buckets in ``df``; its rows are gathered by bucket, large ones in several files."""
        staged = os.path.join(self.staging, name)
        df.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(staged)
        self._note(name, True)
        self._copy_staged(name)

    def _copy_staged(self, name: str) -> None:
        (
            self.spark.read.parquet(os.path.join(self.staging, name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(os.path.join(self.root, name))
        )
        self._note(name, False)

    def initialize(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Replaces the whole store with ``rows`` and no applied versions."""
        self.buckets = buckets or self.buckets
        rows.withColumn("bucket", self.bucket_of(F.col("doc_id"))).write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(self.rows_path)
        empty = self.spark.createDataFrame([], VERSION_SCHEMA)
        empty.withColumn("bucket", F.lit(0)).write.mode("overwrite").partitionBy("bucket").parquet(self.versions_path)
        # Written last: an empty partitioned table leaves no file that could tell a finished start from none.
        self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.mode("overwrite").parquet(self.ready_path)

    def _touched_buckets(self, changed: DataFrame) -> list[int]:
        """Bucket ids of the changed pages; at most ``buckets`` values, so safe to collect."""
        rows = changed.select(self.bucket_of(F.col("doc_id")).alias("b")).distinct().collect()
        return sorted(r.b for r in rows)

    def _bucket_rows(self, path: str, buckets: list[int], schema: str) -> DataFrame | None:
        """Rows of the given buckets only: the filter on the partition column prunes the rest."""
        df = read_if_present(self.spark, path, f"{schema}, bucket int")
        if df is None:
            return None
        return df.where(F.col("bucket").isin(buckets) & F.col("doc_id").isNotNull())

    def _markers(self, buckets: list[int], schema: str) -> DataFrame:
        fields = [f.split() for f in schema.split(",")]
        rows = [tuple([None] * len(fields) + [b]) for b in buckets]
        return self.spark.createDataFrame(rows, f"{schema}, bucket int")

    def replace_pages(self, changed: DataFrame, fresh: DataFrame) -> None:
        """Replaces every row of the ``changed`` pages (``doc_id``) with ``fresh`` rows.

        Only the buckets that hold a changed page are read and rewritten.
        """
        cols = self.columns
        touched = self._touched_buckets(changed)
        if not touched:
            return
        new = fresh.select(*cols).withColumn("bucket", self.bucket_of(F.col("doc_id")))
        parts = [new, self._markers(touched, self.row_schema)]
        old = self._bucket_rows(self.rows_path, touched, self.row_schema)
        if old is not None:
            parts.append(old.join(changed.select("doc_id"), "doc_id", "left_anti"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        self._write_buckets(out, "rows")

    def apply(self, candidates: DataFrame, rows_for: Callable[[DataFrame], DataFrame]) -> int:
        """Applies page versions that are newer than the ones already applied.

        ``candidates`` holds at most one version per page:
        ``(file_path, fetched_at, update_id, op, body)``.  ``rows_for`` maps
        the accepted versions to the pages' new rows (none for a delete).
        Returns the number of pages replaced.
        """
        stored = self.versions().select("doc_id", F.struct("fetched_at", "update_id").alias("applied"))
        cand = candidates.withColumn("doc_id", F.col("file_path"))
        newer = (
            cand.join(stored, "doc_id", "left")
            .where(F.col("applied").isNull() | (version_order() > F.col("applied")))
            .drop("applied")
        )
        newer_path = os.path.join(self.staging, "newer")
        newer.write.mode("overwrite").parquet(newer_path)
        newer = self.spark.read.parquet(newer_path)
        n_changed = newer.count()
        if n_changed == 0:
            return 0
        self.replace_pages(newer.select("doc_id"), rows_for(newer))

        touched = self._touched_buckets(newer)
        parts = [
            newer.select(*VERSION_COLUMNS).withColumn("bucket", self.bucket_of(F.col("doc_id"))),
            self._markers(touched, VERSION_SCHEMA),
        ]
        old = self._bucket_rows(self.versions_path, touched, VERSION_SCHEMA)
        if old is not None:
            parts.append(old.join(newer.select("doc_id"), "doc_id", "left_anti"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        self._write_buckets(out, "versions")
        return n_changed
