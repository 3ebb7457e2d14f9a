"""Structured Streaming jobs over page updates and newly landed corpus lines.

Sources are Parquet files landing in a folder (or matching a glob), read as
a file stream.  Every job keeps its progress in a checkpoint folder, so a
stopped job started again resumes where it left off:

* stateless sinks rely on the file sink's own commit log (exactly once);
* merges run in ``foreachBatch`` against a :class:`PageStore`, whose
  version table makes replaying a batch a no-op.

``trigger_once=True`` (the default) processes everything available and
stops, which is how a scheduled job runs; pass ``False`` to keep the query
running and get the ``StreamingQuery`` back.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexicount.functions.text import is_hidden_path
from lexicount.operators import ranking, updates
from lexicount.operators.counts import _unpivot, line_counts, text_keyword_counts
from lexicount.plans.page_store import PageStore, read_if_present

UPDATE_SCHEMA = (
    "update_id bigint, file_path string, op string, fetched_at timestamp, "
    "arrived_at timestamp, content_type string, body string"
)
LINE_SCHEMA = "file_path string, byte_offset bigint, line string"
LINE_ROW_SCHEMA = "doc_id string, line_no bigint, line string, update_id bigint"
COUNT_ROW_SCHEMA = "doc_id string, keyword string, n bigint"
LINE_HIT_SCHEMA = "doc_id string, byte_offset bigint, counts array<bigint>"

# Updates arrive at most this long after their fetch; state older than this is dropped.
LATENESS = "30 days"


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def streaming_update_ingest(
    spark: SparkSession, source: str, out_dir: str, trigger_once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends each update message once to a raw Parquet table under ``out_dir/raw``.

    Redelivered copies are identical, including ``arrived_at``, so
    de-duplicating by ``update_id`` within the lateness bound on
    ``arrived_at`` removes them while keeping the state bounded.
    """
    raw = os.path.join(out_dir, "raw")
    stream = (
        read_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger)
        .withWatermark("arrived_at", LATENESS)
        .dropDuplicatesWithinWatermark(["update_id"])
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("path", raw)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("append")
    )
    _run(writer, trigger_once)
    return spark.read.parquet(raw)


def _page_store(spark: SparkSession, root: str, schema: str, baseline: DataFrame | None) -> PageStore:
    store = PageStore(spark, root, schema)
    if not store.is_initialized():
        store.initialize(baseline if baseline is not None else spark.createDataFrame([], schema))
    return store


def streaming_corpus_merge(
    spark: SparkSession,
    baseline: DataFrame,
    source: str,
    out_dir: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps a corpus table ``(doc_id, line_no, line, update_id)`` current as updates stream in.

    ``baseline`` loads the table the first time only.  Each batch applies
    the newest applicable version per page; versions older than the one
    already applied (late arrivals) and replays are ignored.
    """
    store = _page_store(spark, os.path.join(out_dir, "store"), LINE_ROW_SCHEMA,
                        baseline.withColumn("update_id", F.lit(None).cast("long")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(updates.latest_versions(updates.applicable_updates(batch)), updates.body_lines)

    _foreach_batch(read_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger), merge,
                   os.path.join(out_dir, "checkpoint"), trigger_once)
    return store.rows()


def current_version_candidates(batch: DataFrame) -> DataFrame:
    """Newest version per page in a batch; puts without a body are ignored, hidden paths kept."""
    usable = updates.distinct_updates(batch).where(
        F.col("op").isin("put", "delete") & ~((F.col("op") == "put") & F.col("body").isNull())
    )
    return updates.latest_versions(usable)


def _put_counts(keywords: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def rows_for(versions: DataFrame) -> DataFrame:
        texts = versions.where(F.col("op") == "put").select("doc_id", F.col("body").alias("line"))
        return text_keyword_counts(texts, keywords, ("doc_id",))

    return rows_for


def streaming_keyword_counts(
    spark: SparkSession,
    keywords: Sequence[str],
    source: str,
    out_dir: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[PageStore], None] | None = None,
) -> DataFrame:
    """Keeps ``(doc_id, keyword, n)`` of the current version of every updated page.

    A page whose newest version is a delete has no rows; a page whose new
    version has no hit loses its rows.
    """
    store = _page_store(spark, os.path.join(out_dir, "store"), COUNT_ROW_SCHEMA, None)
    rows_for = _put_counts(keywords)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(current_version_candidates(batch), rows_for)
        if on_batch is not None:
            on_batch(store)

    _foreach_batch(read_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger), merge,
                   os.path.join(out_dir, "checkpoint"), trigger_once)
    return store.rows()


def streaming_dominant_histogram(
    spark: SparkSession,
    keywords: Sequence[str],
    source: str,
    out_dir: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A live Q2 over updated pages: after each batch the histogram is rewritten whole.

    The histogram has one row per keyword, so rewriting it is cheap; the
    per-page counts behind it are updated incrementally.
    """
    hist_path = os.path.join(out_dir, "histogram")

    def publish(store: PageStore) -> None:
        hist = ranking.dominant_histogram(ranking.dominant_keyword(store.rows()))
        hist.write.mode("overwrite").parquet(hist_path)

    streaming_keyword_counts(spark, keywords, source, os.path.join(out_dir, "counts"), trigger_once,
                             max_files_per_trigger, on_batch=publish)
    schema = "keyword string, n_docs bigint"
    found = read_if_present(spark, hist_path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def streaming_corpus_counts(
    spark: SparkSession,
    keywords: Sequence[str],
    source: str,
    out_dir: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the count table current as corpus lines land, each line counted once.

    Only lines with a hit are remembered, keyed by ``(doc_id, byte_offset)``,
    so a line arriving again in a later batch adds nothing.  After each
    batch the count rows of its documents are computed anew from the
    remembered lines, also when no line is new: a run that stopped between
    the two writes has saved the lines but not their counts.
    """
    kws = list(keywords)
    line_store = _page_store(spark, os.path.join(out_dir, "lines"), LINE_HIT_SCHEMA, None)
    count_store = _page_store(spark, os.path.join(out_dir, "counts"), COUNT_ROW_SCHEMA, None)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(~is_hidden_path(F.col("file_path"))).select(
            F.col("file_path").alias("doc_id"), "byte_offset", "line"
        )
        hits = line_counts(lines, [kws]).select(
            "doc_id", "byte_offset", F.array(*[F.col(f"n{i}") for i in range(len(kws))]).alias("counts")
        )
        staged_hits = os.path.join(out_dir, "_batch_hits")
        hits.write.mode("overwrite").parquet(staged_hits)
        hits = spark.read.parquet(staged_hits)
        changed = hits.select("doc_id").distinct()
        # Only the buckets of the batch's documents are read back.
        known = line_store.rows_of(changed)
        new = hits.join(known, ["doc_id", "byte_offset"], "left_anti")
        if not new.isEmpty():
            line_store.replace_pages(changed, known.unionByName(new))
        doc_lines = line_store.rows_of(changed)
        wide = doc_lines.groupBy("doc_id").agg(*[F.sum(F.col("counts")[i]).alias(f"n{i}") for i in range(len(kws))])
        fresh = _unpivot(wide, [(None, k) for k in kws], False).select("doc_id", "keyword", "n")
        count_store.replace_pages(changed, fresh)

    _foreach_batch(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger), merge,
                   os.path.join(out_dir, "checkpoint"), trigger_once)
    return count_store.rows()


def windowed_keyword_hits(
    spark: SparkSession,
    keywords: Sequence[str],
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(window_start, keyword, hits, n_updates, final)`` per hour of fetch time.

    Event time is ``fetched_at`` with a watermark of ``LATENESS``: updates
    arriving up to that late still land in their window. Once the watermark
    passes a window's end, its rows are written to ``out_dir/final``, each once,
    and leave the stream's state. The windows still open when the input ends
    are read from that state and come with ``final`` false. The job stops there;
    the next run resumes from it.
    """
    kws = list(keywords)
    stream = (
        read_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger)
        .withWatermark("fetched_at", LATENESS)
        .dropDuplicatesWithinWatermark(["update_id"])
        .where((F.col("op") == "put") & F.col("body").isNotNull())
        .select("update_id", "fetched_at", F.col("body").alias("line"))
    )
    per_update = line_counts(stream, [kws], True, ("update_id", "fetched_at"), ())
    rows = _unpivot(per_update, [(None, k) for k in kws], False, ("update_id", "fetched_at"))
    agg = (
        rows.groupBy(F.window("fetched_at", "1 hour"), "keyword")
        .agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("n_updates"))
        .select(F.col("window.start").alias("window_start"), "keyword", "hits", "n_updates")
    )
    final, checkpoint = os.path.join(out_dir, "final"), os.path.join(out_dir, "windows")

    def emit(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop replaces its own rows.
        batch.write.mode("overwrite").parquet(os.path.join(final, f"batch_id={batch_id}"))

    _run(agg.writeStream.outputMode("append").foreachBatch(emit).option("checkpointLocation", checkpoint), trigger_once=True)
    schema = "window_start timestamp, keyword string, hits bigint, n_updates bigint"
    closed = read_if_present(spark, final, f"{schema}, batch_id bigint")
    if closed is None:
        return spark.createDataFrame([], f"{schema}, final boolean")
    still_open = os.path.join(out_dir, "open")
    # The stream drops old state as it goes on, so the rows are saved.
    _open_windows(spark, checkpoint).write.mode("overwrite").parquet(still_open)
    rows = closed.drop("batch_id").withColumn("final", F.lit(True))
    return rows.union(spark.read.schema(schema).parquet(still_open).withColumn("final", F.lit(False)))


def _open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows of windows that can still change, as the stream's last batch left them."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint)
    return state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.keyword").alias("keyword"),
        F.col("value.sum").alias("hits"), F.col("value.count").alias("n_updates"),
    )
