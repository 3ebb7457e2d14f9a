"""Keeping a saved count table in step with the corpus folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.operators.counts import keyword_counts
from lexicount.plans.page_store import PageStore, read_if_present


def page_fingerprints(lines: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, mark)``: a checksum of each page's distinct lines, whatever their order or copies.

    Only checksums are shuffled, first by line, so that a very large page is
    spread over all tasks.
    """
    mark = F.xxhash64("byte_offset", "line")
    per_line = lines.groupBy("doc_id", "byte_offset").agg(F.max(mark).alias("mark"))
    return per_line.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"), F.bit_xor("mark").alias("mark"))


def follow_corpus(store: PageStore, lines: DataFrame, keywords: Sequence[str]) -> int:
    """Counts the pages of the corpus folder that are new, altered or gone since the last run; returns their number.

    Pages that an update has replaced or deleted are left to the updates. The
    fingerprints are saved last, so a stopped run is simply repeated.
    """
    spark, schema = lines.sparkSession, "doc_id string, n_lines bigint, mark bigint"
    saved, fresh = (os.path.join(store.root, name) for name in ("fingerprints", "_new_fingerprints"))
    page_fingerprints(lines).write.mode("overwrite").parquet(fresh)
    now = spark.read.schema(schema).parquet(fresh)
    if not store.is_initialized():
        store.initialize(keyword_counts(lines, keywords))
        n_changed = now.count()
    else:
        known = read_if_present(spark, saved, schema)
        changed = now if known is None else now.exceptAll(known).union(known.exceptAll(now))
        path = os.path.join(store.staging, "changed")
        changed.select("doc_id").distinct().join(store.versions(), "doc_id", "left_anti").write.mode("overwrite").parquet(path)
        changed = spark.read.schema("doc_id string").parquet(path)
        n_changed = changed.count()
        if n_changed:
            store.replace_pages(changed, keyword_counts(lines.join(changed, "doc_id", "left_semi"), keywords))
    now.write.mode("overwrite").parquet(saved)
    return n_changed
