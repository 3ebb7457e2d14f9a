"""Removing passages of several lines that stand in more than one place of a corpus.

A passage is a run of whole lines: two lines or more with words in them and
``MIN_WORDS`` in all, or one line of ``LONG_LINE_WORDS`` words. The shortest
passages from each line on and up to each line cover every longer one, so a
repeated passage of any length is found by them, line for line. Of the short
passages with equal bytes, the first in the order of the documents stays and
the lines of the others are removed. Every removed line thus still stands in an
earlier place.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import documents, saved
from lexicount.llm.text_arrays import mixed, owner, slices, span_hashes, text_bytes, words

LONG_LINE_WORDS = 50
MIN_WORDS = 10
LINE_FEEDS = re.compile(rb"\n(?:[ \t\v\f\r]*\n)*")


def shortest_passages(texts: pa.Array) -> dict[str, np.ndarray]:
    """The shortest passages from each line on and up to each line: ``doc``, ``start``, ``end``, ``hash``.

    ``start`` and ``end`` are places in ``data``, the bytes of all texts; each
    text begins at its place in ``offsets``. A passage ends before its last
    line feed.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    # A line ends at a line feed or at its text's end; where both are at one place, the line feed comes first.
    ends = np.concatenate([breaks, offsets[1:]])
    doc = np.concatenate([owner(offsets, breaks), np.arange(len(texts))])
    order = np.lexsort((ends, doc))
    line_ends, doc = ends[order], doc[order]
    first = np.ones(len(doc), dtype=bool)
    first[1:] = doc[1:] != doc[:-1]
    line_starts = np.where(first, offsets[doc], np.concatenate([[0], line_ends[:-1] + 1]))
    word_starts, _ = words(data, offsets)
    n_words = np.searchsorted(word_starts, line_ends) - np.searchsorted(word_starts, line_starts)
    full = n_words > 0
    line_starts, line_ends, doc, n_words = line_starts[full], line_ends[full], doc[full], n_words[full]
    line, total = np.arange(len(doc)), np.concatenate([[0], np.cumsum(n_words)])
    last = np.maximum(line + 1, np.searchsorted(total, total[:-1] + MIN_WORDS) - 1)
    from_here = last < len(doc)
    opening = np.minimum(line - 1, np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1)
    up_to_here = opening >= 0
    long_line = line[n_words >= LONG_LINE_WORDS]
    a = np.concatenate([line[from_here], opening[up_to_here], long_line])
    b = np.concatenate([last[from_here], line[up_to_here], long_line])
    whole = doc[a] == doc[b]
    a, b = np.divmod(np.unique(a[whole] * len(doc) + b[whole]), max(1, len(doc)))
    starts, ends = line_starts[a], line_ends[b]
    return {
        "doc": doc[a], "start": starts, "end": ends, "hash": span_hashes(data, starts, ends).astype(np.int64),
        "offsets": offsets, "data": data,
    }


def _repeated_hashes(docs: DataFrame) -> DataFrame:
    """``hash`` of the shortest passages that stand in several places."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = shortest_passages(part.column(1))
                rows = part.column(0).to_numpy()[found["doc"]].astype(np.uint64)
                place = mixed(rows + (found["start"] - found["offsets"][found["doc"]]).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(found["hash"]), pa.array(place.astype(np.int64))], names=["hash", "place"])

    found = docs.select("row_key", "text").mapInArrow(run, "hash bigint, place bigint")
    places = found.groupBy("hash").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    return places.where("a != b").select("hash")


def _passages(docs: DataFrame) -> DataFrame:
    """``(hash, doc_id, row_key, start, end, digest)`` of the shortest passages; places count bytes in the text."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = shortest_passages(part.column(2))
                doc, data = pa.array(found["doc"]), found["data"].tobytes()
                before = found["offsets"][found["doc"]]
                digests = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(found["start"].tolist(), found["end"].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found["hash"]), part.column(0).take(doc), part.column(1).take(doc),
                        pa.array(found["start"] - before), pa.array(found["end"] - before), pa.array(digests, pa.binary()),
                    ],
                    names=["hash", "doc_id", "row_key", "start", "end", "digest"],
                )

    kinds = "hash bigint, doc_id bigint, row_key bigint, start bigint, end bigint, digest binary"
    return docs.select("doc_id", "row_key", "text").mapInArrow(run, kinds)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_chunks``, the number of cuts in each row.

    The first copy by doc_id and place in the text stays; null ids come first.
    Blank lines after a removed passage go with it. A row may be left with an
    empty text. Null texts stay null. Rows that repeat both doc_id and text
    count as one document and are treated alike. Texts without a repeated
    passage are not touched.
    """
    columns = [c for c in docs.columns if c.lower() not in ("row_key", "removed_chunks")]
    keyed = docs.select(*columns, F.xxhash64("doc_id", "text").alias("row_key"))
    repeated = saved(_repeated_hashes(keyed), "line_chunks")
    # The same kind of join at every size: the repeated hashes grow with the corpus.
    copies = saved(_passages(keyed).join(repeated.hint("merge"), "hash").drop("hash"), "line_chunks")
    # The digests stand for the bytes themselves; equal 64-bit hashes alone remove nothing.
    place = ["row_key", "start", "end"]
    kept = copies.groupBy("digest").agg(F.min(F.struct("doc_id", *place)).alias("p")).select("p.row_key", "p.start", "p.end")
    gone = copies.select(*place).distinct().join(kept, place, "left_anti")
    lists = gone.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("__gone"))
    text_at = columns.index("text")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                texts, counts = part.column(text_at), np.zeros(part.num_rows, dtype=np.int64)
                gone_here = part.column(len(columns))
                touched = np.flatnonzero(gone_here.is_valid().to_numpy(zero_copy_only=False))
                if len(touched):
                    values = texts.to_pylist()
                    for k in touched.tolist():
                        spans = sorted((g["start"], g["end"]) for g in gone_here[k].as_py())
                        values[k], counts[k] = _without(values[k], spans)
                    texts = pa.array(values, pa.string())
                arrays = [texts if k == text_at else part.column(k) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts)], names=[*columns, "removed_chunks"])

    schema = docs.select(*columns).withColumn("removed_chunks", F.lit(0).cast("long")).schema
    marked = keyed.join(lists, "row_key", "left").select(*columns, "__gone")
    return marked.mapInArrow(cut, schema)


def _without(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without these spans of its bytes and the line feeds after each, and the number of cuts; spans may overlap."""
    data, at, left, cuts = text.encode(), 0, [], 0
    for start, end in spans:
        if start > at or not cuts:
            left.append(data[at:start])
            cuts += 1
        feeds = LINE_FEEDS.match(data, end)
        at = max(at, feeds.end() if feeds else len(data) + 1)
    return b"".join([*left, data[at:]]).decode().removesuffix("\n" if at > len(data) else ""), cuts


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    return remove_repeated_chunks(documents(spark, tables_dir).select("doc_id", "text"))
