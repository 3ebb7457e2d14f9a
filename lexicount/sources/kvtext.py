"""Headerless ``key TAB value`` text files, the layout the count jobs hand on.

Spark's CSV writer quotes some values, so lines are built as strings and
written with the text writer: no header, no quoting, no escaping.  A key or
value holding a tab or a line break could not be read back, so such a row
fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import split_first_tab, strip_one_cr

_BREAKS = r"[\t\n\r]"


def kv_line(key: Column, value: Column) -> Column:
    """``key TAB value``; raises at run time when either part holds a tab, LF or CR."""
    k = key.cast("string")
    v = value.cast("string")
    bad = k.rlike(_BREAKS) | v.rlike(_BREAKS) | k.isNull() | v.isNull()
    return F.when(bad, F.raise_error(F.lit("key or value holds a tab or line break, or is null"))).otherwise(
        F.concat(k, F.lit("\t"), v)
    )


def write_kv_text(df: DataFrame, key: Column, value: Column, out_dir: str, single_file: bool = False,
                  order_by: list[Column] | None = None) -> None:
    """Writes ``key TAB value`` lines as UTF-8 text, replacing ``out_dir`` whole.

    With ``order_by`` the lines are in that order, first within a file and then
    from file to file by name. ``single_file`` gives one file, written by one
    task; use it only for reports that are bounded by the keyword list or must
    be one file, never for per-document tables.
    """
    lines = df.select(kv_line(key, value).alias("value"), *(order_by or []))
    if single_file:
        lines = lines.repartition(1)
    elif order_by:
        lines = lines.repartitionByRange(*order_by)
    if order_by:
        lines = lines.sortWithinPartitions(*order_by)
    lines.select("value").write.mode("overwrite").text(out_dir)


def read_kv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line)``, unchanged."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def split_kv(line: Column) -> tuple[Column, Column]:
    """(key, value) of one stored line: one trailing CR dropped, split at the first tab.

    Without a tab the key is the whole line and the value null.
    """
    return split_first_tab(strip_one_cr(line))


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` of every line of the text files under ``path``."""
    key, value = split_kv(F.col("value"))
    return spark.read.text(path).select(key.alias("key"), value.alias("value"))
