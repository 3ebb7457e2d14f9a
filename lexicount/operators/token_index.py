"""An inverted index of the corpus: how often each token occurs in each document.

Keyword hits lie inside tokens, so any keyword list can be counted from the
index alone. It is much smaller than the corpus and is read once for a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.consuming import keyword_hits
from lexicount.functions.text import may_hold_any
from lexicount.operators.tokens import lowercase_tokens


def token_index(scanned: DataFrame) -> DataFrame:
    """``(token, doc_id, n)`` of lower-cased whole tokens, from distinct lines ``(doc_id, byte_offset, text)``."""
    found = lowercase_tokens(scanned).withColumnRenamed("token_lower", "token")
    return found.groupBy("token", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def save_token_index(index: DataFrame, path: str) -> DataFrame:
    """Writes the index in token order and reads it back.

    In that order a token is stored once for a run of documents, and a search
    for whole tokens skips the files and row groups that cannot hold them.
    """
    order = ("token", "doc_id")
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return read_token_index(index.sparkSession, path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("token string, doc_id string, n bigint").parquet(path)


def documents_with_tokens(index: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """``(token, doc_id, n)`` of the given whole tokens, which must be lower-cased."""
    return index.where(F.col("token").isin(list(tokens)))


def indexed_keyword_counts(index: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(doc_id, keyword, n)``: consuming hits of a keyword list, from the index alone."""
    hits = index.where(may_hold_any(F.col("token"), keywords)).select("doc_id", "n", keyword_hits(F.col("token"), [keywords]).alias("hits"))
    found = hits.select("doc_id", F.col("n").alias("times"), F.inline("hits"))
    return found.groupBy("doc_id", "keyword").agg(F.sum(F.col("times") * F.col("n")).alias("n"))
