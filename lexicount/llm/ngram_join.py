"""Documents whose sets of word 5-grams overlap, found with prefix trees.

A document's distinct n-grams are put in one order that holds for the whole
corpus: by how common they are, as counted in a table of fixed size, then by
hash. Two sets with a Jaccard similarity of the threshold share an n-gram near
the start of both, so documents only meet where they share one of their first
n-grams. The sets that meet there form a tree of common beginnings. Each set
walks the tree with the overlap found so far, and leaves a branch when the
lengths that remain cannot reach the threshold. Equal sets are joined once.

The result is exact but for collisions of 59-bit n-gram hashes.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import documents, saved
from lexicount.llm.graph import components
from lexicount.llm.text_arrays import LOWER, mixed, owner, slices, span_hashes, text_bytes, words

GRAM_WORDS = 5
PERCENT = 80
SLOTS = 1 << 20
RANK_SHIFT = np.uint64(59)
BLOCK_SETS = 4096
FIRST_GROUPS = 16


def gram_sets(texts: pa.Array, ranks: np.ndarray | None, n: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in the corpus-wide order, and where each text's begin.

    Letters A to Z are lower-cased. A text with fewer words has one n-gram, all
    its words; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = words(data, offsets)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    hashes = span_hashes(data, starts, ends)
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        whole += hashes[k : k + len(whole)] * factors[k]
    doc = owner(first, np.arange(len(whole)))
    fits = np.arange(len(whole)) + n <= first[doc + 1]
    grams, docs = [mixed(whole[fits])], [doc[fits]]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        value = np.full(len(short), k, dtype=np.uint64)
        for i in range(k):
            value += hashes[first[short] + i] * factors[i]
        grams.append(mixed(value))
        docs.append(short)
    gram, doc = np.concatenate(grams), np.concatenate(docs)
    if ranks is not None:
        gram = (ranks[gram % np.uint64(SLOTS)].astype(np.uint64) << RANK_SHIFT) | (gram >> np.uint64(5))
    order = np.lexsort((gram, doc))
    gram, doc = gram[order], doc[order]
    new = np.ones(len(gram), dtype=bool)
    new[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])
    return gram[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def set_ids(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, equal for equal sets."""
    marks = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mixed(grams + np.uint64(1)), out=marks[1:])
    return mixed(marks[at[1:]] - marks[at[:-1]] + np.diff(at).astype(np.uint64)).astype(np.int64)


def common_slots(docs: DataFrame, n: int) -> np.ndarray:
    """A rank from 0 to 15 for each slot of n-gram hashes: how far its count stands above the mean.

    Tasks report only slots that stand out, and the table has a fixed size. The
    ranks set the order of n-grams and so the work, not the result.
    """

    def count(batches):
        seen = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                grams, _ = gram_sets(part.column(0), None, n)
                seen += np.bincount((grams % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        mean = seen.mean()
        high = np.flatnonzero(seen > mean + 8 * np.sqrt(mean) + 8)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(seen[high])], names=["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # one row for each slot at most
    ranks = np.zeros(SLOTS, dtype=np.uint8)
    if table.num_rows:
        n_found = table["n"].to_numpy().astype(float)
        ranks[table["slot"].to_numpy()] = np.clip(1 + np.log2(n_found / n_found.min()), 1, 15)
    return ranks


def cell_counts(grams: np.ndarray) -> bytes:
    """How many of a set's n-grams fall in each of its cells, of which there is one for two to four n-grams."""
    n_cells = 1 << max(4, (len(grams) // 4).bit_length())
    return np.bincount(grams.astype(np.int64) & (n_cells - 1), minlength=n_cells).clip(max=255).astype(np.uint8).tobytes()


def may_link(sizes: np.ndarray, cells: list[bytes], earlier: list[list[int]], percent: int) -> np.ndarray:
    """Which sets of a group have a partner in it that they don't meet before and whose overlap could suffice.

    ``earlier``: for each set, groups before this one that it is in. Two sets
    share at most the sum over all cells of the smaller count. Sets of sizes
    that can link have as many cells, or twice as many; those are folded.
    """
    out = np.zeros(len(sizes), dtype=bool)
    members: dict[int, int] = {}  # of each earlier group, as bits
    for k, groups in enumerate(earlier):
        for g in groups:
            members[g] = members.get(g, 0) | 1 << k
    counts = [np.frombuffer(c, np.uint8) for c in cells]
    for k in range(len(sizes)):
        if out[k]:
            continue
        left = ((1 << len(sizes)) - 1) ^ (1 << k)
        for g in earlier[k]:
            left &= ~members[g]
        bits = np.frombuffer(left.to_bytes(len(sizes) // 8 + 1, "little"), np.uint8)
        others = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        others = others[np.minimum(sizes[others], sizes[k]) * 100 >= np.maximum(sizes[others], sizes[k]) * percent]
        for o in others.tolist():
            width = min(len(counts[k]), len(counts[o]))
            a, b = (x if len(x) == width else x.reshape(-1, width).sum(0) for x in (counts[k], counts[o]))
            if (100 + percent) * int(np.minimum(a, b).sum()) >= percent * int(sizes[k] + sizes[o]):
                out[k] = out[o] = True
                break
    return out


class Node:
    """A run of n-grams that all sets below share, the sets that end after it, and the ways on.

    ``ends`` holds ``(size, member)``, smallest first: sets that differ before
    the shared n-gram can be equal after it.
    """

    __slots__ = ("run", "next", "ends", "least", "longest", "member", "joined")

    def __init__(self, run, size, rest, member):
        self.run, self.next, self.ends = run, {}, []
        self.least, self.longest, self.member, self.joined = size, rest, member, True


class PrefixTree:
    """Sets that share one n-gram, held from there on; ``add`` links a set to those already there."""

    def __init__(self, percent: int):
        self.percent, self.root = percent, Node(np.empty(0, dtype=np.int64), 1 << 62, 0, 0)
        self.parent: list[int] = []
        self.links: list[tuple[int, int]] = []

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def add(self, grams: np.ndarray, size: int) -> None:
        """``grams``: what follows the shared n-gram in the set's order. ``size``: of the whole set."""
        me = len(self.parent)
        self.parent.append(me)
        if me:
            self._search(self.root, grams, size, 1, 0, me)
        self._insert(grams, size, me)

    def _search(self, node: Node, x: np.ndarray, size: int, overlap: int, at: int, me: int) -> None:
        """Walks every branch that can still reach the threshold and is not all linked to this set yet.

        ``at``: place in ``x`` up to which the path above has gone.
        """
        stack = [(node, overlap, at)]
        while stack:
            node, overlap, at = stack.pop()
            if node.joined and self.find(node.member) == self.find(me):
                continue
            need = self.percent * (size + node.least)
            if (100 + self.percent) * (overlap + min(len(x) - at, node.longest)) < need:
                continue
            if len(node.run):
                found = np.searchsorted(x, node.run)
                overlap += int((x[np.minimum(found, len(x) - 1)] == node.run).sum()) if len(x) else 0
                at = int(np.searchsorted(x, node.run[-1], side="right"))
            near = 0
            for other_size, other in node.ends:
                if (100 + self.percent) * overlap < self.percent * (size + other_size):
                    break
                near += 1
                a, b = self.find(other), self.find(me)
                if a != b:
                    self.parent[b] = a
                    self.links.append((other, me))
            # These are linked now, and what is near one of them is near the smallest too.
            del node.ends[1:near]
            stack.extend((child, overlap, at) for child in node.next.values())

    def _insert(self, x: np.ndarray, size: int, me: int) -> None:
        node, at = self.root, 0
        while True:
            node.least, node.longest = min(node.least, size), max(node.longest, len(x) - at)
            node.joined = node.joined and self.find(node.member) == self.find(me)
            run = node.run
            same = min(len(run), len(x) - at)
            differ = np.flatnonzero(run[:same] != x[at : at + same])
            same = int(differ[0]) if len(differ) else same
            if same < len(run):
                below = Node(run[same:], node.least, node.longest - same, node.member)
                below.next, below.ends, below.joined = node.next, node.ends, node.joined
                node.run, node.next, node.ends = run[:same], {int(run[same]): below}, []
            at += same
            if at == len(x):
                insort(node.ends, (size, me))
                return
            child = node.next.get(int(x[at]))
            if child is None:
                node.next[int(x[at])] = child = Node(x[at:], size, len(x) - at, me)
                child.ends.append((size, me))
                return
            node = child


def _sets(docs: DataFrame, ranks: np.ndarray, percent: int, n: int) -> DataFrame:
    """``(doc_id, set_id, size, first_grams, cells)``; the last two come once for each set and task."""

    def run(batches):
        sent: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                grams, at = gram_sets(part.column(1), ranks, n)
                sizes, ids = np.diff(at), set_ids(grams, at)
                firsts, cells = [], []
                for k, (set_id, size) in enumerate(zip(ids.tolist(), sizes.tolist())):
                    new = size and set_id not in sent
                    firsts.append(grams[at[k] : at[k] + size + size * -percent // 100 + 1].astype(np.int64) if new else None)
                    cells.append(cell_counts(grams[at[k] : at[k + 1]]) if new else None)
                    sent.add(set_id)
                if len(sent) > 1_000_000:
                    sent.clear()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(ids), pa.array(sizes), pa.array(firsts, pa.list_(pa.int64())),
                        pa.array(cells, pa.binary()),
                    ],
                    names=["doc_id", "set_id", "size", "first_grams", "cells"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, set_id bigint, size bigint, first_grams array<bigint>, cells binary"
    )


def _meetings(sets: DataFrame) -> DataFrame:
    """``(gram, block_a, block_b, set_id)``: groups of sets that share one of their first n-grams.

    Where several n-grams bring the same sets together, the first in order
    stands for all. More than ``BLOCK_SETS`` sets are dealt to blocks, and each
    pair of blocks is a group of its own, so a group's memory stays bounded.
    """
    from pyspark.sql import Window

    rows = sets.select(F.explode("first_grams").alias("gram"), "set_id")
    same = Window.partitionBy("gram")
    shared = rows.withColumn("__low", F.min("set_id").over(same)).withColumn("__high", F.max("set_id").over(same))
    shared = saved(shared.where("__low != __high").select("gram", "set_id").distinct(), "ngram_join")
    by_gram = shared.groupBy("gram").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("x"), F.min("set_id").alias("low")
    )
    chosen = by_gram.groupBy("n", "x", "low").agg(F.min("gram").alias("gram"))
    blocks = F.ceil(F.col("n") / BLOCK_SETS)
    own = F.pmod(F.xxhash64("set_id", F.lit(3)), F.col("blocks"))
    return (
        shared.join(chosen.select("gram", blocks.alias("blocks")), "gram")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("gram", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "set_id")
    )


GROUP = ("gram", "block_a", "block_b")


def _promising(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``meetings`` whose set can link with another that it meets in this group first."""
    cells = sets.where("cells is not null").select("set_id", "size", "cells").dropDuplicates(["set_id"])
    firsts = meetings.groupBy("set_id").agg(
        F.slice(F.array_sort(F.collect_set("gram")), 1, FIRST_GROUPS).alias("firsts")
    )

    def keep(batches):
        for rows in _groups(batches, len(GROUP)):
            _, _, _, ids, sizes, held, earlier = zip(*rows)
            good = np.flatnonzero(may_link(np.array(sizes), held, earlier, percent))
            yield _batch([(*rows[k][:3], ids[k]) for k in good], [*GROUP, "set_id"])

    dealt = meetings.join(cells.join(firsts, "set_id"), "set_id")
    dealt = dealt.select(*GROUP, "set_id", "size", "cells", F.filter("firsts", lambda g: g < F.col("gram")).alias("earlier"))
    dealt = dealt.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return saved(dealt.mapInArrow(keep, "gram bigint, block_a bigint, block_b bigint, set_id bigint"), "ngram_join")


def _groups(batches, n_keys: int):
    """Lists of rows with equal first columns; the rows come sorted by them."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if rows and rows[0][:n_keys] != row[:n_keys]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _links(docs: DataFrame, named: DataFrame, meetings: DataFrame, ranks: np.ndarray, percent: int, n: int) -> DataFrame:
    """``(a, b)``: links that connect all sets of each group that similar sets connect, by prefix trees."""
    wanted = meetings.join(named, "set_id").groupBy("node").agg(F.collect_list(F.struct(*GROUP, "set_id")).alias("groups"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("node")).select("text", "groups")

    def send(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams, at = gram_sets(part.column(0), ranks, n)
                ids, grams = set_ids(grams, at), grams.astype(np.int64)
                rows = []
                for k, groups in enumerate(part.column(1).to_pylist()):
                    own = grams[at[k] : at[k + 1]]
                    for g in groups:
                        if g["set_id"] == ids[k]:  # a repeated doc_id brings other texts too
                            rest = own[np.searchsorted(own, g["gram"]) + 1 :]
                            rows.append((*g.values(), len(own), rest.tobytes()))
                        if len(rows) >= 500:
                            yield from sent(rows)
                            rows = []
                yield from sent(rows)

    def sent(rows):
        if rows:
            columns = list(zip(*rows))
            arrays = [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*GROUP, "set_id", "size", "rest"])

    def link(batches):
        for rows in _groups(batches, len(GROUP)):
            tree = PrefixTree(percent)
            for row in rows:
                tree.add(np.frombuffer(row[5], dtype=np.int64), row[4])
            yield _batch([(rows[a][3], rows[b][3]) for a, b in tree.links], ["a", "b"])

    kinds = "gram bigint, block_a bigint, block_b bigint, set_id bigint, size bigint, rest binary"
    dealt = texts.mapInArrow(send, kinds).repartition(*GROUP).sortWithinPartitions(*GROUP, "set_id")
    names = named.select("set_id", "node")
    pairs = dealt.mapInArrow(link, "a bigint, b bigint").distinct()
    return (
        pairs.join(names.toDF("a", "node_a"), "a").join(names.toDF("b", "node_b"), "b")
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )


def similar_sets(docs: DataFrame, percent: int = PERCENT, n: int = GRAM_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their
    sets of word n-grams. ``component_id`` is the smallest doc_id that a
    document reaches by links. Documents without words, null texts among
    them, have no n-grams and link with nothing. Rows that repeat a doc_id
    count as one document in the links; a null doc_id takes part but names no
    component.
    """
    ranks = common_slots(docs, n)
    sets = saved(_sets(docs, ranks, percent, n), "ngram_join")
    named = sets.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    named = saved(named, "ngram_join")
    meetings = _promising(saved(_meetings(sets), "ngram_join"), sets, percent)
    groups_found = components(_links(docs, named, meetings, ranks, percent, n))
    names = named.select("set_id", "node")
    of_set = names.join(groups_found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (
        sets.join(of_set, "set_id", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles, Jaccard similarity of 0.8 or more."""
    return similar_sets(documents(spark, tables_dir))
