"""Page updates: later fetched versions of corpus pages, delivered at least once.

A message ``(update_id, file_path, op, fetched_at, arrived_at, content_type,
body)`` either puts a whole new page text or deletes the page.  Copies of a
message are identical, so ``update_id`` identifies it.  Versions are ordered
by fetch time, ties by ``update_id``, never by arrival, so a late message
never overwrites a newer version.

Choosing the newest version of each page is a ``max`` over a struct with
map-side partial aggregation; a page updated very often (the large shared
page) therefore never lands in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import is_hidden_path
from lexicount.operators.counts import text_keyword_counts
from lexicount.operators.sequence import previous_in_order

UPDATE_COLUMNS = ("update_id", "file_path", "op", "fetched_at", "arrived_at", "content_type", "body")


def distinct_updates(page_updates: DataFrame) -> DataFrame:
    """Each ``update_id`` once; redelivered copies are identical."""
    return page_updates.dropDuplicates(["update_id"])


def rejection_reason() -> Column:
    """'hidden_path', 'bad_op' or 'missing_body', by the first failing test; null if applicable."""
    return (
        F.when(is_hidden_path(F.col("file_path")), "hidden_path")
        .when(~F.col("op").isin("put", "delete") | F.col("op").isNull(), "bad_op")
        .when((F.col("op") == "put") & F.col("body").isNull(), "missing_body")
    )


def update_message_validation(page_updates: DataFrame) -> DataFrame:
    """``(update_id, file_path, reason)`` for messages the corpus merge must not apply."""
    return (
        distinct_updates(page_updates)
        .select("update_id", "file_path", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def applicable_updates(page_updates: DataFrame) -> DataFrame:
    """Distinct messages that pass the validation."""
    return distinct_updates(page_updates).where(rejection_reason().isNull())


def version_order() -> Column:
    """Orders versions of one page: fetch time, then update id."""
    return F.struct(F.col("fetched_at"), F.col("update_id"))


def latest_versions(updates: DataFrame) -> DataFrame:
    """The newest version of every updated page: ``(file_path, fetched_at, update_id, op, body)``.

    The winner is found on the small ``(file_path, fetched_at, update_id)``
    columns first; bodies join back by ``update_id``.
    """
    keys = updates.groupBy("file_path").agg(F.max(version_order()).alias("w")).select(
        "file_path", F.col("w.fetched_at").alias("fetched_at"), F.col("w.update_id").alias("update_id")
    )
    return keys.join(updates.select("update_id", "op", "body"), "update_id").select(
        "file_path", "fetched_at", "update_id", "op", "body"
    )


def body_lines(versions: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, update_id)``: a put body split at every LF, a CR before it kept."""
    puts = versions.where(F.col("op") == "put")
    return puts.select(
        F.col("file_path").alias("doc_id"),
        "update_id",
        F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "line"),
    ).select("doc_id", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "update_id")


def merge_corpus(baseline: DataFrame, versions: DataFrame) -> DataFrame:
    """Corpus lines after applying the newest version of each updated page.

    ``baseline`` is ``(doc_id, line_no, line)``.  Pages with a version lose
    their baseline lines; a put brings its body's lines, a delete nothing.
    """
    changed = versions.select(F.col("file_path").alias("doc_id")).distinct()
    kept = baseline.join(changed, "doc_id", "left_anti").withColumn("update_id", F.lit(None).cast("long"))
    return kept.select("doc_id", "line_no", "line", "update_id").unionByName(body_lines(versions))


def corpus_upsert(baseline: DataFrame, page_updates: DataFrame) -> DataFrame:
    """The corpus with every applicable update merged: newest fetch wins, deletes remove pages."""
    return merge_corpus(baseline, latest_versions(applicable_updates(page_updates)))


def corpus_snapshot_as_of(baseline: DataFrame, page_updates: DataFrame, as_of) -> DataFrame:
    """The corpus as known at ``as_of``: only updates that had arrived by then take part."""
    arrived = page_updates.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp"))
    return corpus_upsert(baseline, arrived)


def update_keyword_counts(page_updates: DataFrame, keywords: Sequence[str], hidden_too: bool = True) -> DataFrame:
    """``(update_id, doc_id, keyword, n)``: consuming hits in every put body, ``n > 0``."""
    puts = distinct_updates(page_updates).where((F.col("op") == "put") & F.col("body").isNotNull())
    if not hidden_too:
        puts = puts.where(~is_hidden_path(F.col("file_path")))
    texts = puts.select("update_id", F.col("file_path").alias("doc_id"), F.col("body").alias("line"))
    return text_keyword_counts(texts, keywords, ("update_id", "doc_id"))


def keyword_count_changes(
    page_updates: DataFrame, baseline_counts: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """``(update_id, doc_id, keyword, n_before, n_after)`` where an update changed a count.

    ``baseline_counts`` is the count table of the loaded corpus.  Versions
    of a page are chained by fetch order; the version before the first
    update is the baseline page.  The chain is built with
    :func:`previous_in_order`, so a page updated very often is spread over
    many tasks.
    """
    ups = distinct_updates(page_updates).where(
        ~((F.col("op") == "put") & F.col("body").isNull()) & ~is_hidden_path(F.col("file_path"))
    )
    chain = previous_in_order(
        ups.select(F.col("file_path").alias("doc_id"), "fetched_at", "update_id"),
        "doc_id", ["fetched_at", "update_id"], "update_id", "prev_id",
    ).select("update_id", "doc_id", "prev_id")
    version_counts = update_keyword_counts(ups.where(F.col("op") == "put"), keywords).select(
        F.col("update_id").alias("vid"), "keyword", "n"
    )
    after = chain.join(version_counts, chain.update_id == version_counts.vid).select(
        "update_id", "doc_id", "keyword", F.col("n").alias("n_after")
    )
    before_prev = chain.where(F.col("prev_id").isNotNull()).join(
        version_counts, F.col("prev_id") == F.col("vid")
    ).select("update_id", "doc_id", "keyword", F.col("n").alias("n_before"))
    before_base = chain.where(F.col("prev_id").isNull()).join(
        baseline_counts.select("doc_id", "keyword", F.col("n").alias("n_before")), "doc_id"
    ).select("update_id", "doc_id", "keyword", "n_before")
    before = before_prev.unionByName(before_base)
    both = before.join(after, ["update_id", "doc_id", "keyword"], "full_outer")
    return both.select(
        "update_id",
        "doc_id",
        "keyword",
        F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
        F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"),
    ).where(F.col("n_before") != F.col("n_after"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def update_delays(page_updates: DataFrame) -> DataFrame:
    """``(update_id, day, delay_us)``: UTC fetch date and arrival delay of each distinct message."""
    return distinct_updates(page_updates).select(
        "update_id",
        utc_date(F.col("fetched_at")).alias("day"),
        (F.unix_micros("arrived_at") - F.unix_micros("fetched_at")).alias("delay_us"),
    )


def late_update_report(page_updates: DataFrame, late_after_us: int = 3_600_000_000) -> DataFrame:
    """``(day, n_updates, n_late, max_delay_us)`` per UTC fetch day."""
    d = update_delays(page_updates)
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.sum((F.col("delay_us") > late_after_us).cast("long")).alias("n_late"),
        F.max("delay_us").alias("max_delay_us"),
    )


def approx_update_delay_quantiles(page_updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(day, n_updates, p50_delay_s, p95_delay_s)``: estimated delay quantiles per day.

    ``percentile_approx`` keeps a bounded sketch per day and returns values
    that occur in the data, with rank error at most ``n / accuracy``.
    """
    d = update_delays(page_updates).withColumn("delay_s", F.col("delay_us") / F.lit(1_000_000.0))
    q = F.percentile_approx("delay_s", [0.5, 0.95], accuracy)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("n_updates"), q.alias("q")).select(
        "day", "n_updates", F.col("q")[0].cast("double").alias("p50_delay_s"), F.col("q")[1].cast("double").alias("p95_delay_s")
    )
