"""The corpus: a folder of text files, one document per file, read by line.

Two forms are supported.  ``read_text_folder`` reads a real folder with
Spark's text source, tagging each line with its file URI.  A line table
``(file_path, byte_offset, line)`` stands for such a folder once it has been
loaded; loads can be retried, so a line may appear more than once and is
identified by ``(file_path, byte_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import is_hidden_path

# Lines of one file are numbered within blocks of this many bytes of file
# offset, so that no task ever holds more than one block of a file, however
# large the file is.
LINE_BLOCK_BYTES = 1 << 26


def visible_lines(page_lines: DataFrame) -> DataFrame:
    """Lines of non-hidden files as ``(doc_id, byte_offset, line)``, copies not yet removed."""
    return page_lines.where(~is_hidden_path(F.col("file_path"))).select(
        F.col("file_path").alias("doc_id"), "byte_offset", "line"
    )


def scan_text_corpus(page_lines: DataFrame) -> DataFrame:
    """One row per distinct line of a non-hidden file: ``(doc_id, byte_offset, text)``.

    Copies from retried loads are identical, so one of each is kept.  The
    de-duplication shuffles by ``(doc_id, byte_offset)``, which spreads even
    a very large file over all tasks.
    """
    return visible_lines(page_lines).dropDuplicates(["doc_id", "byte_offset"]).select(
        "doc_id", "byte_offset", F.col("line").alias("text")
    )


def read_text_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Lines of every file of a folder as ``(doc_id, text)``.

    Spark's file index already skips names starting with '_' or '.', as
    Hadoop does.  ``doc_id`` is the file's URI with the name exactly as the
    file has it, not percent-encoded.  A missing folder raises, so a job never
    runs on an empty corpus by mistake.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = reader.text(folder)
    # Decoding would turn a plus sign, which stands for itself in a path, into a space.
    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select(uri.alias("doc_id"), F.col("value").alias("text")).where(
        ~is_hidden_path(F.col("doc_id"))
    )


def ingest_corpus(page_lines: DataFrame, block_bytes: int = LINE_BLOCK_BYTES) -> DataFrame:
    """Numbered lines of every non-hidden document: ``(doc_id, line_no, line)``.

    ``line_no`` numbers a file's distinct byte offsets from 1.  A single file
    can hold a large share of the corpus, so the numbering never puts a
    whole file into one task: lines are grouped into fixed blocks of byte
    offsets, numbered inside each block, and shifted by the number of lines
    in the file's earlier blocks.  That per-block count table has one row
    per block, far smaller than the lines, and is joined back on the block
    key the lines are already partitioned by.
    """
    block = F.floor(F.col("byte_offset") / F.lit(block_bytes)).cast("long")
    lines = (
        visible_lines(page_lines)
        .withColumn("block", block)
        .repartition("doc_id", "block")
        .dropDuplicates(["doc_id", "block", "byte_offset"])
    )
    in_block = Window.partitionBy("doc_id", "block").orderBy("byte_offset")
    numbered = lines.withColumn("no_in_block", F.row_number().over(in_block))
    earlier = Window.partitionBy("doc_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        lines.groupBy("doc_id", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("long"))
        .drop("n")
    )
    return numbered.join(shifts, ["doc_id", "block"]).select(
        "doc_id", (F.col("shift") + F.col("no_in_block")).cast("long").alias("line_no"), "line"
    )


def line_audit(page_lines: DataFrame) -> DataFrame:
    """One row per file, hidden ones included, to check a load: rows, distinct lines, repeats and odd lines.

    Lines are first reduced to a few numbers each, so their text is never
    shuffled and a very large file is spread over all tasks.
    """
    line = F.col("line")
    per_line = page_lines.groupBy("file_path", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(line.isNull()).alias("unreadable"),
        F.max(line.endswith("\r")).alias("cr"),
        F.max(F.length(line)).alias("chars"),
    )
    return per_line.groupBy(F.col("file_path").alias("doc_id")).agg(
        F.first(is_hidden_path(F.col("file_path"))).alias("hidden"),
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_if("unreadable").alias("n_null_lines"),
        F.count_if("cr").alias("n_cr_lines"),
        F.coalesce(F.max("chars"), F.lit(0)).cast("long").alias("max_line_chars"),
    )


def corpus_documents(page_lines: DataFrame) -> DataFrame:
    """``(doc_id, n_lines)``: every non-hidden document and its distinct line count."""
    return (
        visible_lines(page_lines)
        .select("doc_id", "byte_offset")
        .dropDuplicates(["doc_id", "byte_offset"])
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
