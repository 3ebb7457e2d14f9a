"""Mixing sources to target weights by systematic sampling.

Each source gets a share of a total by its weight. A document's expected
number of copies is its source's target divided by the source's size. Running
sums of the expected copies, shifted by one offset for each source, cross
integers; a document is emitted once for each integer that its step crosses.
Documents go in order of size, so that any stretch of similar sizes is taken
at the same rate and the words taken differ from the target by about the
largest document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import documents, numbered, saved, word_count

TURN_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
OFFSET_STEPS = 1024


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = TURN_WEIGHTS) -> DataFrame:
    """``(source, weight)``: sources by code point, null last, weigh ``weights`` in turn."""
    sources = numbered(docs.select("source").distinct(), F.col("source").asc_nulls_last(), name="turn")
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", values[(F.col("turn") % len(weights)).cast("int")].alias("weight"))


def source_targets(
    docs: DataFrame, weights: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, target)``: the total's shares, none above its limit.

    The total is ``share`` times all sizes. A source's target stops at
    ``max_repeats`` times its size; what is left over is shared again by weight
    among the others until none is above its limit. A source without a weight
    gets nothing. Targets are the lesser of the limit and ``level * weight``,
    and the level is found by raising it until no further source is full.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = saved(
        sizes.alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        "mixing",
    )
    limit = F.col("source_size") * float(max_repeats)
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = (limit <= F.col("weight") * level) | (F.col("weight") <= 0)
        taken = F.when(F.col("weight") > 0, F.least(limit, F.col("weight") * level)).otherwise(0.0)
        row = table.agg(
            F.sum(F.when(is_full, taken).otherwise(0.0)), F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))),
            F.count(F.when(is_full, 1)),
        ).first()
        if not row[1] or row[2] == full:
            return table.select("source", "source_size", taken.alias("target"))
        level, full = (total - row[0]) / row[1], row[2]


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS, seed: int = 17
) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes it.

    ``docs`` holds ``doc_id``, ``source`` and ``size`` and may hold more, such
    as the text; columns named like the three results are replaced. Null is a
    source of its own. Rows of size 0 or null count as size 0; a source that is
    all of size 0 is not taken. Repeated rows are separate documents. Reruns
    give the same copies.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", F.coalesce("size", F.lit(0)))
    rows = numbered(docs, F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id"), name="__rank")
    firsts = rows.groupBy("source").agg(F.min("__rank").alias("__first")).alias("f")
    targets = source_targets(rows, weights, share, max_repeats).alias("t")
    plan = targets.join(firsts, F.col("t.source").eqNullSafe(F.col("f.source"))).select(
        F.col("t.source").alias("__source"), "source_size", "target", "__first",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("__rate"),
        # A multiple of a power of two, so that adding it to a whole number is exact.
        (F.pmod(F.xxhash64("t.source", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS).alias("__offset"),
    )
    rank = F.col("__rank") - F.col("__first")
    crossed = F.floor(F.col("__rate") * (rank + 1) + F.col("__offset")) - F.floor(
        F.col("__rate") * rank + F.col("__offset")
    )
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("copies", crossed.cast("int"))
        .drop("__source", "__first", "__rate", "__offset", "__rank")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The rows of the mix themselves, each as often as it is taken."""
    return mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("__copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, by source weights 5, 2, 1 in turn."""
    docs = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, weights_in_turn(docs.select("source")))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
