"""Token-level operators: splitting, case folding, keyword filtering and matching.

Tokens are maximal runs of characters other than space, tab, LF, CR and FF,
numbered within their line from 1.  The keyword operators drop lines without
any keyword before de-duplicating and exploding, so only the few lines that
matter are shuffled or turned into token rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lexicount.functions.consuming import keyword_hits
from lexicount.functions.finder import keyword_finder
from lexicount.functions.text import TESTED_KEYWORDS, contains_any, lower_text, may_hold_any, tokens

TOKEN_COLUMNS = ("doc_id", "byte_offset", "token_no")


def _explode_tokens(lines: DataFrame, text: str, out: str) -> DataFrame:
    return lines.select(
        "doc_id",
        "byte_offset",
        F.posexplode(tokens(F.col(text))).alias("pos", out),
    ).select("doc_id", "byte_offset", (F.col("pos") + 1).cast("int").alias("token_no"), out)


def tokenize(scanned: DataFrame) -> DataFrame:
    """``(doc_id, byte_offset, token_no, token)`` from distinct lines ``(doc_id, byte_offset, text)``."""
    return _explode_tokens(scanned, "text", "token")


def lowercase_tokens(scanned: DataFrame) -> DataFrame:
    """``(doc_id, byte_offset, token_no, token_lower)``: Unicode full lower-case mapping.

    Lower-casing never creates or removes a delimiter, so the tokens of the
    lower-cased line are the lower-cased tokens.
    """
    low = scanned.select("doc_id", "byte_offset", lower_text(F.col("text")).alias("low"))
    return _explode_tokens(low, "low", "token_lower")


def _hit_lines(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Distinct lower-cased lines that contain a keyword: ``(doc_id, byte_offset, low)``."""
    low = lower_text(F.col("line"))
    return (
        lines.select("doc_id", "byte_offset", low.alias("low"))
        .where(may_hold_any(F.col("low"), keywords))
        .dropDuplicates(["doc_id", "byte_offset"])
    )


def filter_keyword_tokens(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(doc_id, byte_offset, token_no, token)``: lower-cased tokens holding a keyword.

    ``lines`` is ``(doc_id, byte_offset, line)``, copies allowed.
    """
    toks = _explode_tokens(_hit_lines(lines, keywords), "low", "token")
    if len(keywords) <= TESTED_KEYWORDS:
        return toks.where(contains_any(F.col("token"), keywords))
    return toks.where(F.size(held_keywords(F.col("token"), keywords)) > 0)


def match_keywords(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``(doc_id, byte_offset, token_no, keyword, n)``: consuming hits per token and keyword."""
    toks = _explode_tokens(_hit_lines(lines, keywords), "low", "token").where(may_hold_any(F.col("token"), keywords))
    counted = toks.select(*TOKEN_COLUMNS, keyword_hits(F.col("token"), [keywords]).alias("hits"))
    return counted.select(*TOKEN_COLUMNS, F.inline("hits")).drop("group")


def held_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """array<string>: the keywords that a text contains, each once; null has none."""
    keywords = tuple(keywords)

    @pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        finder = keyword_finder(keywords)
        return texts.map(lambda t: [keywords[i] for i in finder.present(t or "")])

    return find(text)


def join_keyword_table(lines: DataFrame, keyword_table: DataFrame) -> DataFrame:
    """``(doc_id, byte_offset, token_no, keyword)``: every keyword of a table contained in a token.

    The table is configuration and is sent to every task as one automaton,
    about 100 bytes for each of its characters; each token is read once,
    however many keywords there are.
    """
    keywords = [r.keyword for r in keyword_table.select(F.col("keyword").cast("string")).where("keyword != ''").distinct().collect()]
    toks = _explode_tokens(_hit_lines(lines, keywords), "low", "token").where(may_hold_any(F.col("token"), keywords))
    return toks.select(*TOKEN_COLUMNS, F.explode(held_keywords(F.col("token"), keywords)).alias("keyword"))
