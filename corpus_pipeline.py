"""From raw documents to packed training sequences.

``STAGES`` lists the steps as ``(name, function)``. A function takes the
session, the documents left so far and the folder of tables, and returns the
documents it keeps; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import documents, saved, word_count
from lexicount.llm.line_chunks import remove_repeated_chunks
from lexicount.llm.mixing import emit_copies, mix_sources, weights_in_turn
from lexicount.llm.ngram_join import similar_sets
from lexicount.llm.packing import pack_documents
from lexicount.llm.quality import keep_good
from lexicount.llm.tokens import tokenizer_path


def drop_bad(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules; repeated rows are judged alike."""
    return keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere; those with nothing left go.

    All columns but ``text`` and ``n_chars`` stay as they are, whatever their names.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    left = remove_repeated_chunks(docs.select("doc_id", "text", others))
    left = left.where((F.col("removed_chunks") == 0) | (word_count(F.col("text")) > 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows count as one document only if both doc_id and text are equal; a doc_id
    that stands for several texts, or is null, loses none of them.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = similar_sets(keyed.select(F.col("__row").alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__row")).distinct()
    return keyed.join(others, "__row", "left_anti").dropDuplicates(["__row"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; all columns stay as they are."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("document"))
    return emit_copies(mix_sources(sized, weights_in_turn(docs.select("source")))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", drop_bad),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table of documents; each stage's result is saved before the next one starts."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
