"""Where different keywords occur close together in a document.

Tokens are numbered through the whole document without ever holding it in one
task: lines are counted in blocks of byte offsets and shifted by the tokens of
earlier blocks. Hits then meet in buckets of token numbers. A bucket also gets
the hits just before it, so pairs across its border are seen, once.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lexicount.functions.finder import keyword_finder
from lexicount.functions.text import TOKEN_PATTERN, lower_text, may_hold_any
from lexicount.sources.corpus import LINE_BLOCK_BYTES

TOKENS = re.compile(TOKEN_PATTERN)
BUCKET_TOKENS = 1 << 16
PAIRS = "doc_id string, keyword_a string, keyword_b string, n_pairs bigint, min_distance bigint"


def keyword_positions(lines: DataFrame, keywords: Sequence[str], block_bytes: int = LINE_BLOCK_BYTES) -> DataFrame:
    """``(doc_id, at, keyword)``: the keywords that each token holds, tokens numbered from 1 through the document.

    ``lines`` is ``(doc_id, byte_offset, line)``, copies allowed. Only token
    counts and hits are shuffled, not the lines.
    """
    keywords = tuple(keywords)

    @pandas_udf("array<struct<place:bigint,keyword:string>>")
    def find(texts: pd.Series) -> pd.Series:
        finder = keyword_finder(keywords)
        return texts.map(lambda t: t and [
            {"place": i, "keyword": keywords[k]} for i, m in enumerate(TOKENS.finditer(t), 1) for k in finder.present(m.group())
        ])

    low, block = F.col("low"), F.floor(F.col("byte_offset") / block_bytes).alias("block")
    counted = lines.select("doc_id", block, "byte_offset", lower_text(F.col("line")).alias("low")).select(
        "doc_id", "block", "byte_offset", F.regexp_count("low", F.lit(TOKEN_PATTERN)).cast("bigint").alias("n"),
        find(F.when(may_hold_any(low, keywords), low)).alias("hits"),
    ).where("n > 0").repartition("doc_id", "block").dropDuplicates(["doc_id", "block", "byte_offset"])
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("doc_id", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("doc_id", "block", F.coalesce(F.sum("n").over(earlier("doc_id").orderBy("block")), F.lit(0)).alias("shift"))
    before = F.coalesce(F.sum("n").over(earlier("doc_id", "block").orderBy("byte_offset")), F.lit(0))
    found = counted.withColumn("before", before).where(F.size("hits") > 0).join(blocks, ["doc_id", "block"])
    return found.select("doc_id", (F.col("shift") + F.col("before")).alias("start"), F.inline("hits")).select(
        "doc_id", (F.col("start") + F.col("place")).alias("at"), "keyword"
    )


def keyword_proximity(hits: DataFrame, distance: int = 10, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """``(doc_id, keyword_a, keyword_b, n_pairs, min_distance)`` from ``keyword_positions``.

    A pair is a token with ``keyword_a`` and one with ``keyword_b``, at most
    ``distance`` tokens apart; one token that holds both is a pair at distance
    0. Pairs are counted, never listed: each hit adds the number of earlier
    hits that are still near.
    """
    width = max(bucket_tokens, distance + 1)
    home = F.floor(F.col("at") / width)
    buckets = F.array(home, F.floor((F.col("at") + distance) / width))
    dealt = hits.select("doc_id", F.explode(F.array_distinct(buckets)).alias("bucket"), "at", "keyword")
    order = ("doc_id", "bucket", "at", "keyword")

    def run(batches):
        key, near, counts, last = None, deque(), Counter(), {}
        n_pairs, least = Counter(), {}

        def result():
            rows = [{"doc_id": key[0], "keyword_a": a, "keyword_b": b, "n_pairs": n, "min_distance": least[a, b]} for (a, b), n in n_pairs.items()]
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            for doc_id, bucket, at, keyword in zip(*(c.to_pylist() for c in batch.columns)):
                if (doc_id, bucket) != key:
                    if n_pairs:
                        yield result()
                    key, near, counts, last, n_pairs, least = (doc_id, bucket), deque(), Counter(), {}, Counter(), {}
                while near and near[0][0] < at - distance:
                    counts[near.popleft()[1]] -= 1
                if at // width == bucket:  # hits of the bucket before only wait for later ones
                    for other, n in counts.items():
                        if n and other != keyword:
                            pair = (min(keyword, other), max(keyword, other))
                            n_pairs[pair] += n
                            least[pair] = min(least.get(pair, distance), at - last[other])
                near.append((at, keyword))
                counts[keyword] += 1
                last[keyword] = at
        if n_pairs:
            yield result()

    schema = pa.schema([(c, pa.string()) for c in ("doc_id", "keyword_a", "keyword_b")] + [(c, pa.int64()) for c in ("n_pairs", "min_distance")])
    pairs = dealt.repartition("doc_id", "bucket").sortWithinPartitions(*order).mapInArrow(run, PAIRS)
    return pairs.groupBy("doc_id", "keyword_a", "keyword_b").agg(F.sum("n_pairs").alias("n_pairs"), F.min("min_distance").alias("min_distance"))
