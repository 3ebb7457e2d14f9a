"""Packing documents into fixed-length training sequences, by tiers of context length.

Every document goes to the shortest window that holds it; whole longest
windows are cut off longer ones first. The tiers are packed from the longest
down. A window starts with its tier's longest piece, the gap is filled with the
longest pieces that fit, from its own tier or shorter ones, and what is still
open is filled by cutting a short piece. So windows are full, except for the
last of each packed group.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lexicount.llm.common import documents
from lexicount.llm.tokens import byte_encoder, encoded, tokenizer_path

WINDOWS = (256, 512, 1024, 2048)
GROUP_TOKENS = 1 << 22
STEP_WINDOWS = 16
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window int, step_id bigint"
)


def pack(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as ``(window, [(document, start, length), ...])`` that hold every token of every document once.

    Each sequence but the last is as long as its window. Documents of length 0
    take no place.
    """
    top, pools = windows[-1], {w: [] for w in windows}
    sequences = []

    def route(length: int, doc: int, start: int) -> None:
        insort(pools[next(w for w in windows if length <= w)], (length, doc, start))

    for doc, n in enumerate(lengths):
        sequences += [(top, [(doc, at, top)]) for at in range(0, n - top + 1, top)]
        if n % top:
            route(n % top, doc, n - n % top)

    def fitting(room: int, tiers: list[int]) -> tuple[int, int, int] | None:
        for w in tiers:
            if k := bisect_right(pools[w], (room, len(lengths), 0)):
                return pools[w].pop(k - 1)
        return None

    for w in reversed(windows):
        tiers = [x for x in reversed(windows) if x <= w]
        while pools[w]:
            length, doc, start = pools[w].pop()
            inside, room = [(doc, start, length)], w - length
            while room:
                if piece := fitting(room, tiers):
                    length, doc, start = piece
                else:
                    source = next((pools[x] for x in reversed(tiers) if pools[x]), None)
                    if source is None:
                        break
                    whole, doc, start = source.pop(0)
                    route(whole - room, doc, start + room)
                    length = room
                inside.append((doc, start, length))
                room -= length
            sequences.append((w, inside))
    return sequences


def balanced_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """Deals sequences to steps of about ``step_tokens``, the longest first and each to the emptiest step."""
    steps = [(0, k) for k in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, k = steps[0]
        out[i] = k
        heapq.heapreplace(steps, (load + sizes[i], k))
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, windows: tuple[int, ...] = WINDOWS, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    ``docs`` holds ``doc_id`` and ``text``; other columns are not read.
    ``tokenizer`` is the path of a byte-level BPE file. A null
    text counts as empty and has the end id alone. Repeated rows are packed as
    often as they come. A sequence shorter than the longest window is padded
    to it, unless it fills a shorter one. Each task packs its own documents in
    groups of about ``group_tokens``, so nothing is shuffled and memory stays
    bounded; at most one sequence of a group is not full. ``step_id`` deals a
    group's sequences to training steps with near equal numbers of tokens.
    """

    def groups(batches):
        keys, ids, size = [], [], 0
        for more_keys, more_ids in encoded(batches, byte_encoder(tokenizer, end_id)):
            for key, x in zip(more_keys, more_ids):
                keys.append(key)
                ids.append(x)
                size += len(x)
                if size >= group_tokens:
                    yield keys, ids
                    keys, ids, size = [], [], 0
        if keys:
            yield keys, ids

    def run(batches):
        next_sequence = next_step = TaskContext.get().partitionId() << 33
        for keys, ids in groups(batches):
            sequences = pack([len(x) for x in ids], windows)
            steps = balanced_steps([sum(p[2] for p in s) for _, s in sequences], STEP_WINDOWS * windows[-1])
            rows = []
            for k, (window, pieces) in enumerate(sequences):
                offset = 0
                for doc, start, length in pieces:
                    crc = zlib.crc32(ids[doc][start : start + length].tobytes())
                    rows.append(
                        (keys[doc], start, length, crc, len(ids[doc]), next_sequence + k, offset, window, next_step + steps[k])
                    )
                    offset += length
            next_sequence, next_step = next_sequence + len(sequences), next_step + max(steps) + 1
            columns = list(zip(*rows))
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=[x.split()[0] for x in PIECES.split(", ")]
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' pieces in sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"), end_id=1)
