"""Dealing documents to equal shards so that equal and similar texts share one.

Documents are linked if their texts are equal, or if they share the smallest
hash of their five-word runs, which near copies most likely do. Equal texts move
as a whole. They start where they have room, the largest groups first, and then
balanced label propagation moves each text towards the shard that holds most of
its neighbours, as far as the shards' row counts allow. Documents without links
fill each shard up to its exact row count at the end. Only a group that found no
room in any shard is cut, and its rows lie in neighbouring shards.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import documents, numbered, saved
from lexicount.llm.text_arrays import mixed, slices, span_hashes, text_bytes, words

SHARDS = 24
BUCKETS = 64
"""Buckets of small groups for each shard; a group is small if a shard could hold that many of its size."""
RUN_WORDS = 5
LINKS = ("link_a", "link_b")
"""Columns with the smallest hash of a text's word runs, each under another hash function."""
ROUNDS = 8
STILL = 1000
"""Propagation ends when less than one linked row in so many moves, or after ``ROUNDS`` rounds."""
MOVE_BUCKETS = 16
SALTS = 64


def smallest_hashes(texts: pa.Array) -> list[pa.Array]:
    """For each of ``LINKS``, the smallest hash of each text's runs of five words; null for texts without words.

    A shorter text is one run.
    """
    data, offsets = text_bytes(texts)
    starts, ends = words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    full = bounds[1:] > bounds[:-1]
    word = np.arange(len(starts))
    first, after = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
    whole = (word + RUN_WORDS <= after) | (word == first)
    last = np.minimum(word + RUN_WORDS, after) - 1
    hashes = span_hashes(data, starts[whole], ends[last[whole]])
    heads = np.searchsorted(word[whole], bounds[:-1][full])
    found = []
    for k in range(len(LINKS)):
        least = np.zeros(len(full), dtype=np.int64)
        if len(heads):
            least[full] = np.minimum.reduceat(mixed(hashes + np.uint64(k)), heads).astype(np.int64)
        found.append(pa.array(least, mask=~full))
    return found


def _with_links(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``LINKS`` in place of ``text``, its last column."""
    kept = docs.drop("text")
    names = [*kept.columns, *LINKS]

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *smallest_hashes(part.columns[-1])], names=names)

    return docs.mapInArrow(run, kept.withColumns({c: F.lit(None).cast("long") for c in LINKS}).schema)


def reserved_rows(sizes: dict, capacity: list[int]) -> list[int]:
    """Rows of each shard that groups above the largest shard take, whole shards from the first one on."""
    wide = sum(n for n in sizes.values() if n > max(capacity))
    return [max(0, min(c, wide - before)) for c, before in zip(capacity, accumulate(capacity, initial=0))]


def place_groups(sizes: dict, capacity: list[int]) -> dict:
    """A shard for each group that has room in one; what finds none is left out.

    Groups are named by whether they hold single texts only, which come last as
    nothing can cut them, and by two more parts. Groups above the largest shard take whole shards from the first one on, and
    no other group is placed there.
    """
    largest = max(capacity)
    order = sorted((g for g in sizes if sizes[g] <= largest), key=lambda g: (g[0], -sizes[g], g))
    tries = []
    # The emptiest shard spreads the groups evenly; the fullest with room fits more where room is short.
    for choose in (max, min):
        room = [c - r for c, r in zip(capacity, reserved_rows(sizes, capacity))]
        placed = {}
        for g in order:
            fitting = [(r, -s) for s, r in enumerate(room) if r >= sizes[g]]
            if fitting:
                placed[g] = -choose(fitting)[1]
                room[placed[g]] -= sizes[g]
        tries.append((sum(room), placed))
    return min(tries, key=lambda t: t[0])[1]


def admitted(moves: list[tuple], room: list[int]) -> list[tuple]:
    """The moves ``(gain, size, shard, to, ...)`` that together overfill no shard; ``room`` is brought up to date.

    All moves are made at first, so that shards can exchange rows. Then each
    overfull shard sends back what gains least for each row, and what was sent
    back is tried again in the room that is left.
    """
    into = defaultdict(list)
    for move in sorted(moves, key=lambda m: (-m[0] / m[1], m[1:])):
        _, size, shard, to = move[:4]
        into[to].append(move)
        room[to] -= size
        room[shard] += size
    back = []
    full = [s for s, r in enumerate(room) if r < 0]
    while full:
        to = full.pop()
        while room[to] < 0:
            move = into[to].pop()
            back.append(move)
            room[to] += move[1]
            room[move[2]] -= move[1]
            full.append(move[2])
    for move in reversed(back):
        _, size, shard, to = move[:4]
        if size <= room[to]:
            into[to].append(move)
            room[to] -= size
            room[shard] += size
    return [move for moves in into.values() for move in moves]


def _look_up(texts: DataFrame, table: DataFrame, key: str, common: int) -> DataFrame:
    """``texts`` with what ``table`` says of each key; the texts of keys with ``common`` rows or more are spread by a salt."""
    is_common = F.col("rows") >= common
    # So many rows hold a common key that a few for each bucket are all there can be.
    hot = F.broadcast(table.where(is_common).select(key, F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod("link_key", F.lit(SALTS))).otherwise(0).alias("salt")
    salts = F.when(is_common, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    copies = table.select("*", F.explode(salts.cast("array<bigint>")).alias("salt")).drop("rows")
    return texts.join(hot, key, "left").select(*texts.columns, salt).join(copies, [key, "salt"], "left").drop("salt")


def gather_neighbours(texts: DataFrame, room: list[int], common: int) -> DataFrame:
    """``texts`` after balanced label propagation: ``shard`` of each ``link_key`` with its ``n`` rows and ``LINKS``.

    ``room`` holds the rows that each shard can still take, and is brought up to
    date. In each round half of the texts, chosen anew, may move, so that two
    neighbours don't change places forever. Moves are admitted by the block, so
    the driver sees a number of them that depends on the shards alone. Texts
    with ``common`` rows or more are blocks of their own.
    """
    shards, spark = len(room), texts.sparkSession
    for turn in range(ROUNDS):
        seen = texts
        for link in LINKS:
            by_shard = [F.sum(F.when(F.col("shard") == s, F.col("n")).otherwise(0)) for s in range(shards)]
            near = texts.groupBy(link).agg(F.array(*by_shard).alias(f"near_{link}"), F.sum("n").alias("rows"), F.count("*").alias("texts"))
            seen = _look_up(seen, near.where("texts > 1").drop("texts"), link, common)
        none = F.array_repeat(F.lit(0).cast("long"), shards)
        near = [F.when(F.col(f"near_{link}").isNull(), none).otherwise(
            F.transform(f"near_{link}", lambda rows, s: rows - F.when(s == F.col("shard"), F.col("n")).otherwise(0))
        ) for link in LINKS]
        seen = seen.withColumn("near", F.zip_with(*near, lambda a, b: a + b))
        gain = F.array_max("near") - F.element_at("near", F.col("shard") + 1)
        in_turn = F.pmod(F.xxhash64("link_key", F.lit(turn)), F.lit(2)) == 0
        single = F.col("n") >= common
        seen = saved(
            seen.select(
                *texts.columns, F.when(in_turn & (gain > 0), F.array_position("near", F.array_max("near")).cast("int") - 1).alias("to"),
                (gain * F.col("n")).alias("gain"), single.alias("single"),
                F.when(single, F.col("link_key")).otherwise(F.pmod("link_key", F.lit(MOVE_BUCKETS))).alias("block"),
            ),
            "shards",
        )
        block = ["shard", "to", "single", "block"]
        wanted = seen.where("to is not null").groupBy(*block).agg(F.sum("gain").alias("gain"), F.sum("n").alias("size"))
        moves = admitted([tuple(r) for r in wanted.select("gain", "size", *block).collect()], room)
        made = spark.createDataFrame([m[2:] for m in moves], "shard int, to int, single boolean, block bigint")
        made = F.broadcast(made.withColumn("moves", F.lit(True)))
        texts = seen.join(made, block, "left").withColumn("shard", F.when(F.col("moves"), F.col("to")).otherwise(F.col("shard")))
        texts = texts.select("link_key", "n", *LINKS, "shard")
        if sum(m[1] for m in moves) * STILL <= seen.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]:
            break
    return texts


def deal_by_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: shards whose row counts differ by one at most.

    Documents with equal or similar texts are linked. ``size`` is the text's UTF-8 bytes
    plus 8; null texts have no bytes, the checksum of an empty text, and no
    links. Repeated rows are separate documents. Slots count from 0 in each
    shard without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link_key"), "text",
    )
    rows = saved(_with_links(facts).withColumn("row_key", F.monotonically_increasing_id()), "shards")
    total = rows.count()
    capacity = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    common = total // (shards * BUCKETS) + 1
    links = [F.coalesce(F.min(c), F.col("link_key")).alias(c) for c in LINKS]
    texts = saved(rows.where("link_key is not null").groupBy("link_key").agg(F.count("*").alias("n"), *links), "shards")
    linked = texts
    for link in LINKS:
        shared = texts.groupBy(link).agg(F.sum("n").alias("rows"), F.count("*").alias(f"texts_{link}")).where(f"texts_{link} > 1")
        linked = _look_up(linked, shared, link, common)
    linked = linked.where(" or ".join(["n > 1", *(f"texts_{link} is not null" for link in LINKS)])).select(texts.columns)
    small = F.col("n") < common
    unit = F.when(small, F.pmod("link_key", F.lit(shards * BUCKETS))).otherwise(F.col("link_key"))
    linked = saved(linked.withColumns({"alone": F.col("n") == 1, "small": small, "unit": unit}), "shards")
    # At most three rows for each bucket come to the driver.
    names = ["alone", "small", "unit"]
    sizes = {tuple(r)[:3]: r["n"] for r in linked.groupBy(*names).agg(F.sum("n").alias("n")).collect()}
    placed = place_groups(sizes, capacity)
    capacity_left = [c - r for c, r in zip(capacity, reserved_rows(sizes, capacity))]
    room = list(capacity_left)
    for name, shard in placed.items():
        room[shard] -= sizes[name]
    shard_of = docs.sparkSession.createDataFrame(
        [(*name, s) for name, s in placed.items()], "alone boolean, small boolean, unit bigint, shard int"
    )
    linked = linked.join(F.broadcast(shard_of), names, "left").drop(*names)
    groups = gather_neighbours(linked, room, common).select("link_key", "n", "shard")
    load = [c - r for c, r in zip(capacity_left, room)]
    dealt = saved(rows.join(groups, "link_key", "left"), "shards")

    together = numbered(dealt.where("shard is not null"), *map(F.col, ("shard", "link_key", "doc_id", "row_key")))
    loads_before = F.array(*map(F.lit, accumulate(load[:-1], initial=0)))
    together = together.withColumn("slot", F.col("position") - loads_before[F.col("shard")])

    in_turn = F.desc_nulls_last("n"), F.when(F.col("n").isNotNull(), F.col("link_key")), F.xxhash64("row_key")
    others = numbered(dealt.where("shard is null"), *in_turn)
    free_to = list(accumulate(c - n for c, n in zip(capacity, load)))
    shard = sum(((F.col("position") >= end).cast("int") for end in free_to[:-1]), F.lit(0))
    shifts = F.array(*[F.lit(n - start) for n, start in zip(load, [0, *free_to])])
    others = others.withColumn("shard", shard).withColumn("slot", F.col("position") + shifts[F.col("shard")])
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    return together.select(*columns).union(others.select(*columns))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24 and slot, equal and similar texts together, row counts at most one apart."""
    return deal_by_rows(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
