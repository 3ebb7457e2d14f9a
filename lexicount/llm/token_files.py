"""Binary files of token ids: byte planes, compressed block by block, with an index.

A file holds blocks of up to ``BLOCK_IDS`` ids. A block's ids are transposed
into their four bytes: all lowest bytes, then all second ones, and so on.
Planes of high bytes are nearly constant and each compresses by itself with
zstandard. After the blocks comes the index, also compressed: a row of
``offset, ids, bytes of plane 0..3`` for each block, then the documents' ids
and token counts. The file ends with the sizes of the index's parts and a
marker, so a reader finds any block without reading those before it.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import _before, documents, new_folder, saved, store_uri
from lexicount.llm.tokens import encoded, text_encoder, tokenizer_path

MARK = b"IDPLANE1"
BLOCK_IDS = 1 << 18
PLANES = 4
LEVEL = 3


class PlaneWriter:
    """Writes the ids of documents, in the order given, to one file."""

    def __init__(self, sink):
        self.sink, self.pack = sink, zstandard.ZstdCompressor(level=LEVEL)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.at = self.n_ids = 0
        self.blocks: list[list[int]] = []
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._block(ids[i : i + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
        packed = [self.pack.compress(p.tobytes()) for p in planes]
        self.blocks.append([self.at, len(ids), *map(len, packed)])
        for p in packed:
            self.sink.write(p)
            self.at += len(p)

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        known = np.array([d is not None for d, _ in self.docs], dtype=np.uint8)
        parts = [
            np.array(self.blocks, dtype="<i8"), np.array([d or 0 for d, _ in self.docs], dtype="<i8"), known,
            np.array([n for _, n in self.docs], dtype="<i8"),
        ]
        packed = [self.pack.compress(p.tobytes()) for p in parts]
        for p in packed:
            self.sink.write(p)
        self.sink.write(np.array(list(map(len, packed)), dtype="<i8").tobytes() + MARK)
        self.sink.close()


class PlaneReader:
    """Reads one file's documents in order, a block at a time."""

    def __init__(self, source):
        self.source, self.unpack = source, zstandard.ZstdDecompressor()
        size = source.size()
        source.seek(size - 40)
        tail = source.read(40)
        if tail[32:] != MARK:
            raise ValueError("not a whole file of token ids")
        lengths = np.frombuffer(tail[:32], dtype="<i8")
        source.seek(size - 40 - int(lengths.sum()))
        blocks, ids, known, n = (self.unpack.decompress(source.read(int(x))) for x in lengths)
        self.blocks = np.frombuffer(blocks, dtype="<i8").reshape(-1, 2 + PLANES)
        self.doc_ids = np.frombuffer(ids, dtype="<i8")
        self.known, self.n = np.frombuffer(known, dtype=np.uint8), np.frombuffer(n, dtype="<i8")

    def block(self, k: int) -> np.ndarray:
        at, n, *lengths = map(int, self.blocks[k])
        self.source.seek(at)
        planes = [np.frombuffer(self.unpack.decompress(self.source.read(x)), dtype=np.uint8) for x in lengths]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").reshape(n)

    def pieces(self):
        """``(place of the document in the file, ids)``; a document that spans blocks comes in several pieces."""
        k, ids, at = 0, np.empty(0, dtype="<u4"), 0
        for doc, left in enumerate(self.n.tolist()):
            while left:
                if at == len(ids):
                    k, ids, at = k + 1, self.block(k), 0
                piece = ids[at : at + left]
                at, left = at + len(piece), left - len(piece)
                yield doc, piece


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encodes ``doc_id, text`` and writes the ids in ascending order of doc_id, one file for each partition.

    Returns the saved list of files: ``part``, ``path``, ``n_ids``. Null texts
    count as empty, null ids come first, and repeated ids follow each other in
    the order of their texts. A repeated task writes a new file, and the list
    names the file of the task that succeeded.
    """

    def write(batches):
        part = TaskContext.get().partitionId()
        path = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.bin"
        writer = None
        for keys, ids in encoded(batches, text_encoder(tokenizer, end_id)):
            if writer is None:
                store, at = fs.FileSystem.from_uri(store_uri(path))
                store.create_dir(at.rpartition("/")[0], recursive=True)
                writer = PlaneWriter(store.open_output_stream(at))
            for key, x in zip(keys, ids):
                writer.add(key, x)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.n_ids]})

    order = [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    ordered = docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    return saved(ordered.mapInArrow(write, "part bigint, path string, n_ids bigint"), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, read from the files."""
    listed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(_before("part")), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                store, at = fs.FileSystem.from_uri(store_uri(path))
                with store.open_input_file(at) as source:
                    reader = PlaneReader(source)
                    crc = np.zeros(len(reader.n), dtype=np.int64)
                    for doc, ids in reader.pieces():
                        crc[doc] = zlib.crc32(ids.tobytes(), int(crc[doc]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(reader.doc_ids, mask=reader.known == 0),
                            pa.array(first + np.cumsum(reader.n) - reader.n), pa.array(reader.n), pa.array(crc),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One row for each file; dealt out so that the files are read side by side.
    dealt = listed.select("path", "first").repartition(max(1, files.count()), "path")
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to binary files and returns each document's place and checksum in them."""
    folder = new_folder(spark, "token_ids")
    files = write_token_files(documents(spark, tables_dir), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(files)
