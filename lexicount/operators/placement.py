"""Where keyword hits stand: in template lines that several pages share, and in which section of their page."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.consuming import keyword_hits
from lexicount.functions.text import lower_text, may_hold_any, strip_one_cr
from lexicount.sources.corpus import LINE_BLOCK_BYTES


def shared_line_hits(lines: DataFrame, lists: Mapping[int, Sequence[str]]) -> DataFrame:
    """``(list_id, doc_id, keyword, n, n_shared)``: consuming hits, and those in lines that another document also has.

    ``lines`` is ``(doc_id, byte_offset, line)``, copies allowed. A trailing CR
    makes no difference. Only lines with a hit matter, and they travel as a
    digest of their text.
    """
    low = lower_text(F.col("line"))
    hits = lines.where(may_hold_any(low, sorted({k for g in lists.values() for k in g}))).select(
        "doc_id", "byte_offset", F.md5(strip_one_cr(F.col("line"))).alias("text"), keyword_hits(low, list(lists.values())).alias("hits")
    ).dropDuplicates(["doc_id", "byte_offset"])
    # A text has the same hits wherever it stands, so a document needs it once.
    texts = hits.groupBy("text", "doc_id").agg(F.count(F.lit(1)).alias("times"), F.first("hits").alias("hits"))
    owners = texts.groupBy("text").agg((F.min("doc_id") != F.max("doc_id")).alias("shared"))
    found = texts.join(owners, "text").select("doc_id", "times", "shared", F.inline("hits"))
    n = F.col("times") * F.col("n")
    counted = found.groupBy("group", "doc_id", "keyword").agg(
        F.sum(n).alias("n"), F.sum(F.when(F.col("shared"), n).otherwise(0)).alias("n_shared")
    )
    ids = F.array(*[F.lit(i).cast("long") for i in lists])
    return counted.select(ids[F.col("group")].alias("list_id"), "doc_id", "keyword", "n", "n_shared")


def _heading(line):
    """The text of a line's first second-level heading, without tags and outer blanks; null if it holds none."""
    opened = F.regexp_extract(line, r"(?is)(<h2.*?)(?:</h2|\z)", 1)
    text = F.regexp_replace(F.regexp_replace(opened, r"(?s)<[^>]*(?:>|\z)", ""), r"^[ \t\r]+|[ \t\r]+\z", "")
    return F.when(line.rlike("(?i)<h2"), text)


def keyword_hits_by_section(lines: DataFrame, keywords: Sequence[str], block_bytes: int = LINE_BLOCK_BYTES) -> DataFrame:
    """``(doc_id, section_no, heading, keyword, n)``: consuming hits by section of the document.

    A line with a second-level heading starts a section; lines before the first
    are section 0, whose heading is null. ``lines`` is ``(doc_id, byte_offset,
    line)``, copies allowed. Only headings and hits are shuffled. Sections are
    numbered in blocks of byte offsets, shifted by the headings of earlier blocks.
    """
    low, heading = lower_text(F.col("line")), _heading(F.col("line"))
    found = keyword_hits(F.when(may_hold_any(low, keywords), low), [keywords])
    block = F.floor(F.col("byte_offset") / block_bytes).alias("block")
    rows = lines.where(may_hold_any(low, keywords) | F.col("line").rlike("(?i)<h2")).select(
        "doc_id", block, "byte_offset", heading.alias("heading"), found.alias("hits")
    ).repartition("doc_id", "block").dropDuplicates(["doc_id", "block", "byte_offset"])
    earlier = Window.partitionBy("doc_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("doc_id", "block").agg(F.count("heading").alias("n"))
    shifts = shifts.select("doc_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    inside = F.count("heading").over(Window.partitionBy("doc_id", "block").orderBy("byte_offset"))
    numbered = rows.withColumn("inside", inside).join(shifts, ["doc_id", "block"]).withColumn("section_no", F.col("shift") + F.col("inside"))
    headings = numbered.where("heading is not null").select("doc_id", "section_no", "heading")
    counts = numbered.select("doc_id", "section_no", F.inline("hits")).groupBy("doc_id", "section_no", "keyword").agg(F.sum("n").alias("n"))
    return counts.join(headings, ["doc_id", "section_no"], "left").select("doc_id", "section_no", "heading", "keyword", "n")
