"""Text layouts, folder scans and the numbered corpus load."""

from __future__ import annotations

import pytest
from line_tables import lines_df
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicount.operators.counts import folder_keyword_counts
from lexicount.plans.jobs import keyword_counts_job
from lexicount.sources.corpus import ingest_corpus, line_audit, read_text_folder
from lexicount.sources.kvtext import read_kv_text, write_kv_text


def test_kv_text_round_trip_and_failure(spark, tmp_path):
    df = spark.createDataFrame([("a/b", 1), ("c d+e", 20)], "k string, v bigint")
    out = str(tmp_path / "kv")
    write_kv_text(df, F.col("k"), F.col("v"), out)
    back = sorted((r.key, r.value) for r in read_kv_text(spark, out).collect())
    assert back == [("a/b", "1"), ("c d+e", "20")]
    bad = spark.createDataFrame([("a\tb", 1)], "k string, v bigint")
    with pytest.raises(Exception):
        write_kv_text(bad, F.col("k"), F.col("v"), str(tmp_path / "bad"))


def test_counts_job_writes_and_replaces(spark, tmp_path):
    out = str(tmp_path / "q1")
    lines = lines_df(spark, [("h://x/A", 0, "sports"), ("h://x/B", 0, "politics")])
    keyword_counts_job(lines, ["politics", "sports"], out)
    again = keyword_counts_job(lines.where("doc_id = 'h://x/A'"), ["politics", "sports"], out)
    assert [(r.doc_id, r.keyword, r.n) for r in again.collect()] == [("h://x/A", "sports", 1)]


def test_folder_scan_skips_hidden_files(spark, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    (folder / "Alaska").write_text("sports\npolitics\n")
    (folder / "New York+City").write_text("education\n")
    (folder / "Orléans 50%25").write_text("sports sports\n")
    (folder / "_SUCCESS").write_text("sports\n")
    (folder / ".hidden").write_text("sports\n")
    rows = read_text_folder(spark, str(folder)).collect()
    names = sorted({r.doc_id.rsplit("/", 1)[-1] for r in rows})
    assert names == ["Alaska", "New York+City", "Orléans 50%25"]
    assert len(rows) == 4
    counts = folder_keyword_counts(spark, str(folder), ["politics", "sports"]).collect()
    assert sorted((r.doc_id.rsplit("/", 1)[-1], r.keyword, r.n) for r in counts) == [
        ("Alaska", "politics", 1), ("Alaska", "sports", 1), ("Orléans 50%25", "sports", 2),
    ]
    with pytest.raises(Exception):
        read_text_folder(spark, str(tmp_path / "missing")).collect()


def test_line_audit(spark):
    rows = [("f/A", 0, "é\r"), ("f/A", 0, "é\r"), ("f/A", 3, None), ("f/A", 4, "abc"), ("f/_h", 0, None)]
    df = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    assert sorted(map(tuple, line_audit(df).collect())) == [
        ("f/A", False, 4, 3, 1, 1, 1, 3), ("f/_h", True, 1, 1, 0, 1, 0, 0),
    ]


def test_line_numbers_cross_blocks(spark):
    rows = [("f/A", off, f"l{off}") for off in [0, 5, 9, 17, 30, 31, 64, 65]] + [("f/A", 9, "l9"), ("f/_h", 0, "x")]
    df = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    got = sorted((r.line_no, r.line) for r in ingest_corpus(df, block_bytes=8).collect())
    assert got == [(i + 1, f"l{off}") for i, off in enumerate([0, 5, 9, 17, 30, 31, 64, 65])]


def test_line_numbers_match_a_window_on_real_lines(spark, small_dir):
    pl = spark.read.parquet(f"{small_dir}/page_lines.parquet")
    got = ingest_corpus(pl, block_bytes=4096)
    w = Window.partitionBy("doc_id").orderBy("byte_offset")
    exp = (
        pl.where(~F.regexp_extract("file_path", r"([^/]*)\z", 1).rlike("^[_.]"))
        .dropDuplicates(["file_path", "byte_offset"])
        .select(F.col("file_path").alias("doc_id"), "byte_offset", "line")
        .select("doc_id", F.row_number().over(w).cast("long").alias("line_no"), "line")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_ordered_text_is_written_by_many_tasks(spark, tmp_path):
    out, rows = str(tmp_path / "ordered"), [(f"{i * 7919 % 5000:05d}", i) for i in range(5000)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "k string, v long")
        write_kv_text(df, F.col("k"), F.col("v"), out, order_by=[F.col("k")])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = sorted((tmp_path / "ordered").glob("part-*"))
    assert len(files) > 1
    assert [line for f in files for line in f.read_text().splitlines()] == [f"{k}\t{v}" for k, v in sorted(rows)]
