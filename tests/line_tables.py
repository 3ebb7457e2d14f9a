"""Small corpus tables for the tests."""

def lines_df(spark, rows):
    """A corpus line table ``(doc_id, byte_offset, line)`` from Python rows."""
    return spark.createDataFrame(rows, "doc_id string, byte_offset bigint, line string")
