"""Web archives (WARC files): writing captures in segments, reading them back and putting them together.

A capture is an HTTP response as it came over the wire. Equal payloads are
stored once: the others become ``revisit`` records that refer to it. Responses
longer than a segment are split; the later parts are ``continuation`` records
that name the first record, their number and, on the last, the whole length.
Every record is a gzip member of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.common import new_folder, saved, store_uri

SEGMENT_BYTES = 32_768
VERSION = b"WARC/1.1\r\n"
DATE = "1970-01-01T00:00:00Z"


def http_payload(message: bytes) -> bytes | None:
    """The payload of an HTTP response, without chunked transfer framing; None if the framing is broken."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member; fields that are None are left out."""
    lines = {"WARC-Type": kind, "WARC-Date": DATE, **fields, "Content-Length": len(block)}
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in lines.items() if v is not None)
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(VERSION + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(captures: DataFrame, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Writes ``page_id, url, message`` to archives in the shared work folder; returns the saved list of ``path``.

    Of captures with equal payloads of ``min_revisit_bytes`` or more, the one
    with the largest page_id is the response; rows that repeat that page_id
    are responses too. A null message counts as empty, a null url is left out,
    and a capture without page_id refers to others but is not referred to.
    """
    folder = new_folder(captures.sparkSession, "archives")

    def digest(batches):
        for batch in batches:
            payloads = [http_payload(m or b"") or b"" for m in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(map(payload_digest, payloads), pa.string()), pa.array(map(len, payloads), pa.int64())],
                names=["page_id", "url", "message", "digest", "n_bytes"],
            )

    def write(batches):
        part, sink, n = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/pages-{part:06d}-{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for page, url, message, digest, first in zip(*[c.to_pylist() for c in batch.columns]):
                if sink is None:
                    store, at = fs.FileSystem.from_uri(store_uri(path))
                    store.create_dir(at.rpartition("/")[0], recursive=True)
                    # The records are compressed already.
                    sink = store.open_output_stream(at, compression=None)
                n += 1
                message = message or b""
                own = f"<urn:page:{page}:{part}-{n}>"
                fields = {"WARC-Record-ID": own, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
                if first is not None and first != page:
                    head = message.partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
                    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    sink.write(_record("revisit", fields | {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": profile}, head))
                    continue
                split = len(message) > segment_bytes
                sink.write(_record("response", fields | {"WARC-Segment-Number": 1 if split else None}, message[:segment_bytes]))
                for k, start in enumerate(range(segment_bytes, len(message), segment_bytes), 2):
                    more = {"WARC-Record-ID": f"<urn:page:{page}:{part}-{n}-{k}>", "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": k}
                    last = start + segment_bytes >= len(message)
                    more["WARC-Segment-Total-Length"] = len(message) if last else None
                    sink.write(_record("continuation", more, message[start : start + segment_bytes]))
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    rows = captures.select("page_id", "url", "message").mapInArrow(
        digest, "page_id bigint, url string, message binary, digest string, n_bytes bigint"
    )
    repeated = rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")
    )
    rows = rows.join(repeated.where("n > 1").select("digest", "first"), "digest", "left")
    rows = rows.select("page_id", "url", "message", "digest", F.when(F.col("n_bytes") >= min_revisit_bytes, F.col("first")))
    return saved(rows.mapInArrow(write, "path string"), "archives")


def _records(stream):
    """``(fields, block)`` of each record, one at a time."""
    while line := stream.readline():
        if line != VERSION:
            raise ValueError("not at the start of a record")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def _page(record_id: str | None) -> int | None:
    page = record_id.strip("<>").split(":")[2] if record_id else "None"
    return None if page == "None" else int(page)


RECORD = "page_id bigint, record_type string, refers_to bigint, digest string, payload binary"


def read_archives(files: DataFrame) -> DataFrame:
    """``(page_id, record_type, refers_to, digest, payload)`` of every capture in the archives ``path``.

    Segments meet by the record they continue, wherever they are stored, and
    are joined in the order of their numbers. The payload is null for revisits
    and where segments are missing, the length is not the stated one or the
    transfer framing is broken.
    """
    dealt = files.select("path").repartition(max(1, files.count()), "path")

    def fields_of(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = fs.FileSystem.from_uri(store_uri(path))
                with store.open_input_stream(at, compression=None) as raw, gzip.open(raw) as stream:
                    yield from _records(stream)

    def whole(batches):
        rows = []
        for f, block in fields_of(batches):
            if "WARC-Segment-Number" not in f:
                payload = None if f["WARC-Type"] == "revisit" else http_payload(block)
                refers = _page(f.get("WARC-Refers-To"))
                rows.append((_page(f["WARC-Record-ID"]), f["WARC-Type"], refers, f["WARC-Payload-Digest"][5:], payload))
            if len(rows) >= 500:
                yield _rows(rows, RECORD)
                rows = []
        yield _rows(rows, RECORD)

    segment = "origin string, number bigint, total bigint, digest string, block binary"

    def segments(batches):
        for f, block in fields_of(batches):
            if "WARC-Segment-Number" in f:
                total = f.get("WARC-Segment-Total-Length")
                origin = f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"])
                digest = f.get("WARC-Payload-Digest", "")[5:] or None
                yield _rows([(origin, int(f["WARC-Segment-Number"]), total and int(total), digest, block)], segment)

    def joined(batches):
        parts: list[tuple] = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if parts and parts[0][0] != row[0]:
                    yield _rows([_assembled(parts)], RECORD)
                    parts = []
                parts.append(row)
        if parts:
            yield _rows([_assembled(parts)], RECORD)

    long = dealt.mapInArrow(segments, segment).repartition("origin").sortWithinPartitions("origin", "number")
    return dealt.mapInArrow(whole, RECORD).union(long.mapInArrow(joined, RECORD))


def _assembled(parts: list[tuple]) -> tuple:
    """A response from its segments, which come in order."""
    message = b"".join(p[4] for p in parts)
    complete = [p[1] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1][2] == len(message)
    return _page(parts[0][0]), "response", None, parts[0][3], http_payload(message) if complete else None


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*[c.split() for c in schema.split(", ")])
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def archive_round_trip(captures: DataFrame) -> DataFrame:
    """Writes captures to archives, reads them back, and tells each page's record and full payload.

    ``payload_digest`` is worked out anew from the payload that was read. A
    revisit has the length of the payload that it refers to.
    """
    read = read_archives(write_archives(captures))

    def check(batches):
        for batch in batches:
            payloads = batch.column(4).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array([d if p is None else payload_digest(p) for p, d in zip(payloads, batch.column(3).to_pylist())], pa.string()),
                    pa.array([None if p is None else len(p) for p in payloads], pa.int64()),
                ],
                names=["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes"],
            )

    kinds = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"
    pages = saved(read.mapInArrow(check, kinds), "archives")
    known = pages.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("__n"))
    repeats = pages.where("record_type = 'revisit'").join(known, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pages.where("record_type != 'revisit'").select(columns).union(
        repeats.withColumn("payload_bytes", F.col("__n")).select(columns)
    )
