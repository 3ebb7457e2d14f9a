"""The dominant-keyword report day by day, while page updates arrive.

Each page version that is ever in force gets an interval of days. Its winner is
counted once, as one page more on the first day and one less after the last, so
a day costs nothing but its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.operators.counts import keyword_counts
from lexicount.operators.ranking import dominant_keyword
from lexicount.operators.updates import applicable_updates, rejection_reason, update_keyword_counts, utc_date


def versions_in_force(page_updates: DataFrame) -> DataFrame:
    """``(doc_id, update_id, day, until)``: the days on whose end each page version is the newest known.

    ``until`` is the first day of the next version, null for the last one. A
    late version changes only the days from its arrival on, and one that is
    older than what is known never comes into force. A page has at most one
    candidate for each day, so its history stays small however often it is
    updated.
    """
    known = page_updates.where(rejection_reason().isNull()).select(
        F.col("file_path").alias("doc_id"), utc_date(F.col("arrived_at")).alias("day"), F.struct("fetched_at", "update_id").alias("version")
    )
    daily = known.groupBy("doc_id", "day").agg(F.max("version").alias("version"))
    history = Window.partitionBy("doc_id").orderBy("day")
    newest = daily.withColumn("version", F.max("version").over(history))
    new = newest.withColumn("before", F.lag("version").over(history)).where(~F.col("version").eqNullSafe(F.col("before")))
    return new.select("doc_id", F.col("version.update_id").alias("update_id"), "day", F.lead("day").over(history).alias("until"))


def dominant_keyword_trend(lines: DataFrame, page_updates: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(day, keyword, n_docs)``: pages that each keyword dominates at the end of each day, where there is one.

    ``lines`` is the baseline corpus ``(doc_id, byte_offset, line)``. Days run
    from the first to the last arrival of any message, by UTC date; without
    messages there is none.
    """
    first, last = page_updates.agg(F.min(utc_date(F.col("arrived_at"))), F.max(utc_date(F.col("arrived_at")))).first()
    if first is None:
        return lines.sparkSession.createDataFrame([], "day date, keyword string, n_docs bigint")
    force = versions_in_force(page_updates)
    bodies = applicable_updates(page_updates).join(force.select("update_id"), "update_id", "left_semi")
    winners = dominant_keyword(update_keyword_counts(bodies, keywords), ("update_id",)).select("update_id", "keyword")
    changed = force.groupBy("doc_id").agg(F.min("day").alias("until"))
    baseline = dominant_keyword(keyword_counts(lines, keywords)).join(changed, "doc_id", "left")
    spans = force.join(winners, "update_id").select("keyword", "day", "until").union(baseline.select("keyword", F.lit(first), "until"))
    steps = spans.select("keyword", F.inline(F.array(
        F.struct(F.col("day").alias("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")),
    ))).where("day is not null")
    steps = steps.groupBy("keyword", "day").agg(F.sum("change").alias("change"))
    days = lines.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, keywords))).alias("keyword"), F.sequence(F.lit(first), F.lit(last)).alias("days")
    ).select("keyword", F.explode("days").alias("day"), F.lit(0).cast("bigint").alias("change"))
    change = steps.union(days).groupBy("keyword", "day").agg(F.sum("change").alias("change"))
    total = F.sum("change").over(Window.partitionBy("keyword").orderBy("day"))
    return change.select("day", "keyword", total.alias("n_docs")).where("n_docs > 0")
