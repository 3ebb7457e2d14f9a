"""The prefix tree of conversations, built as a burst trie.

Each turn becomes a fixed-width id, so that a conversation is one string and a
shared beginning is a shared prefix. Conversations lie in containers below the
heads of the trie. While a container is too large it bursts: its longest common
beginning becomes a head, and its conversations are dealt to new containers by
their next turn. What is left is sorted and swept into nodes, a container at a
time. Heads then add up what their containers report.
"""

from __future__ import annotations

import base64
import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.common import saved

WIDTH = 32
"""Characters of a turn's id: 8 for the size of its text, then 24 of a digest, both in base64."""

CONTAINER = 1024
ID_BLOCK = 1 << 14
NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
NODE_COLUMNS = [x.split()[0] for x in NODE.split(", ")]
NO_ENDS = hashlib.sha256().hexdigest()


def turn_id(role: Column, text: Column) -> Column:
    """Equal for equal turns only; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.base64(F.unhex(F.concat(F.lpad(F.hex(F.octet_length(text)), 12, "0"), F.substring(digest, 1, 36))))


def text_bytes(path: str, depth: int) -> int:
    """Bytes of the text of a path's turn at ``depth``, counted from 1."""
    at = (depth - 1) * WIDTH
    return int.from_bytes(base64.b64decode(path[at : at + 8]))


def _conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(path, conv_id, n, ends)`` for each different conversation: smallest id, number and digest of its ids."""
    said = turns.select("conv_id", F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id")).alias("said"))
    rows = said.union(conversations.select("conv_id", F.lit(None).cast(said.schema["said"].dataType)))
    paths = rows.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list("said"))["id"], "").alias("path"))
    # A very common conversation spreads over blocks of ids before its ids meet.
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.sort_array(F.collect_list("conv_id"))
    blocks = paths.groupBy("path", block).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids")
    )

    def digest(batches):
        now, first, n, sha = None, None, 0, None
        for batch in batches:
            done = []
            for path, block_first, block_n, text in zip(*(c.to_pylist() for c in batch.columns)):
                if path == now:
                    sha.update(b",")
                else:
                    if now is not None:
                        done.append((now, first, n, sha.hexdigest()))
                    now, first, n, sha = path, block_first, 0, hashlib.sha256()
                sha.update(text.encode())
                n += block_n
            if done:
                yield _batch(done, ("path", "conv_id", "n", "ends"))
        if now is not None:
            yield _batch([(now, first, n, sha.hexdigest())], ("path", "conv_id", "n", "ends"))

    ordered = blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "conv_id", "n", "ids")
    return ordered.mapInArrow(digest, "path string, conv_id bigint, n bigint, ends string")


def _batch(rows: list[tuple], names) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: list(column) for name, column in zip(names, zip(*rows))})


def _common_turns(a: Column, b: Column) -> Column:
    """How many turns two paths begin with alike."""
    shorter = F.floor(F.least(F.length(a), F.length(b)) / WIDTH).cast("int")
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differ = F.filter(places, lambda i: F.substring(a, i * WIDTH + 1, F.lit(WIDTH)) != F.substring(b, i * WIDTH + 1, F.lit(WIDTH)))
    return F.coalesce(F.get(differ, F.lit(0)), shorter)


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Deals the paths to containers of at most ``limit``, and lists the heads of each round.

    A path's ``at`` is the depth of its container's first node, ``heads`` names
    the heads above, ``above`` is the conv_id of the nearest one.
    """
    start = {"at": F.lit(0), "heads": F.array().cast("array<string>"), "above": F.lit(None).cast("bigint")}
    held, rounds = paths.withColumns(start), []
    while True:
        key = F.substring("path", F.lit(1), F.col("at") * WIDTH)
        sizes = held.groupBy("at", key.alias("key")).agg(
            F.count("*").alias("size"), F.min(F.struct("path", "ends")).alias("low"), F.max("path").alias("high"),
            F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("heads").alias("heads"), F.first("above").alias("above"),
        )
        # The root is always a head, so that no container holds the whole trie.
        large = sizes.where((F.col("size") > limit) | (F.size("heads") == 0))
        large = large.withColumn("common", _common_turns(F.col("low.path"), F.col("high")))
        large = large.withColumn("path", F.substring("low.path", F.lit(1), F.col("common") * WIDTH))
        ends = F.when(F.length("low.path") == F.length("path"), F.col("low.ends"))
        found = saved(large.withColumn("ends", ends).withColumn("name", F.md5("path")).drop("low", "high", "size"), "prefix_trie")
        if found.isEmpty():
            return held, rounds
        rounds.append(found)
        head = found.select("at", "key", "common", "name", F.col("conv_id").alias("head_conv_id"))
        dealt = held.withColumn("key", key).join(head, ["at", "key"], "left")
        # A conversation that ends at the head is told by the head itself.
        dealt = dealt.where(F.col("name").isNull() | (F.length("path") > F.col("common") * WIDTH))
        new = F.col("name").isNotNull()
        held = saved(dealt.select(
            "path", "conv_id", "n", "ends", F.when(new, F.col("common") + 1).otherwise(F.col("at")).alias("at"),
            F.when(new, F.concat("heads", F.array("name"))).otherwise(F.col("heads")).alias("heads"),
            F.when(new, F.col("head_conv_id")).otherwise(F.col("above")).alias("above"),
        ), "prefix_trie")


def sweep(paths: list[tuple[str, int, int, str]], at: int, above: int | None) -> list[tuple]:
    """The nodes from depth ``at`` down of one container's sorted ``(path, conv_id, n, ends)``, parents first."""
    depths, parents, smallest, n_convs, sizes, ends = [], [], [], [], [], []
    last, branch = "", []
    for path, conv_id, n, path_ends in paths:
        depth, same = len(path) // WIDTH, at - 1
        if branch:
            while same < min(depth, depths[branch[-1]]) and path[: (same + 1) * WIDTH] == last[: (same + 1) * WIDTH]:
                same += 1
            del branch[same - at + 1 :]
        for d in range(same + 1, depth + 1):
            parents.append(branch[-1] if branch else None)
            branch.append(len(depths))
            depths.append(d)
            smallest.append(conv_id)
            n_convs.append(0)
            sizes.append(text_bytes(path, d))
            ends.append(NO_ENDS)
        node, last = branch[-1], path
        smallest[node], n_convs[node], ends[node] = min(smallest[node], conv_id), n, path_ends
    children, leaves, saving = ([0] * len(depths) for _ in range(3))
    for node in reversed(range(len(depths))):
        leaves[node] = leaves[node] or 1
        saving[node] += (n_convs[node] - 1) * sizes[node]
        up = parents[node]
        if up is not None:
            smallest[up] = min(smallest[up], smallest[node])
            n_convs[up] += n_convs[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saving[up] += saving[node]
    told_by = [above if up is None else smallest[up] for up in parents]
    return list(zip(smallest, depths, told_by, n_convs, children, leaves, saving, ends))


def _container_nodes(held: DataFrame) -> DataFrame:
    """All containers' nodes; the first node of each also names the ``heads`` above it."""

    def run(batches):
        done, paths, container = [], [], None

        def close():
            at, _, heads, above = container
            nodes = sweep(paths, at, above)
            done.extend((*node, heads if k == 0 else None) for k, node in enumerate(nodes))

        for batch in batches:
            for path, conv_id, n, ends, at, heads, above in zip(*(c.to_pylist() for c in batch.columns)):
                key = path[: at * WIDTH]
                if container is None or container[1] != key:
                    if paths:
                        close()
                        paths = []
                    container = (at, key, heads, above)
                paths.append((path, conv_id, n, ends))
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)
                done = []
        if paths:
            close()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)

    schema = pa.schema([(c, pa.string() if c == "ends_sha256" else pa.int64()) for c in NODE_COLUMNS] + [("heads", pa.list_(pa.string()))])
    # No container's key begins another's, so the order of the paths keeps each container together.
    dealt = held.repartition(F.substring("path", F.lit(1), F.col("at") * WIDTH)).sortWithinPartitions("path")
    return dealt.select("path", "conv_id", "n", "ends", "at", "heads", "above").mapInArrow(run, f"{NODE}, heads array<string>")


def _saving(from_depth: Column) -> Column:
    """What a head's own nodes save from a depth down to the last one."""
    first = F.greatest(from_depth, F.lit(1))
    size = lambda d: F.conv(F.hex(F.unbase64(F.substring("path", (d - 1) * WIDTH + 1, F.lit(8)))), 16, 10).cast("bigint")
    total = F.aggregate(F.sequence(first, F.col("common")), F.lit(0).cast("bigint"), lambda sum_, d: sum_ + size(d))
    return F.when(F.col("common") >= first, (F.col("n_convs") - 1) * total).otherwise(F.lit(0).cast("bigint"))


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The heads' nodes, from what they hold themselves and what the containers below report."""
    below = tops.select("heads", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saving")).union(
        heads.select("heads", F.lit(0).cast("bigint"), _saving(F.col("at")))
    )
    told = below.select("leaves", "saving", F.size("heads").alias("last"), F.posexplode("heads").alias("place", "name"))
    sums = told.groupBy("name").agg(
        F.sum("leaves").alias("leaves"), F.sum("saving").alias("below"), F.count_if(F.col("place") == F.col("last") - 1).alias("children")
    )
    depth, end = F.col("depth"), F.col("depth") == F.col("common")
    chains = heads.join(sums, "name", "left").withColumn("depth", F.explode(F.sequence("at", "common")))
    return chains.select(
        "conv_id", depth.cast("bigint").alias("depth"), F.when(depth == F.col("at"), F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(end, F.coalesce("children", F.lit(0))).otherwise(F.lit(1)).cast("bigint").alias("n_children"),
        F.coalesce("leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
        (F.coalesce("below", F.lit(0)) + _saving(depth)).cast("bigint").alias("saved_tokens"),
        F.coalesce(F.when(end, F.col("ends")), F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row for each different beginning of a conversation, from the empty one at depth 0.

    ``turns`` holds ``conv_id, turn, role, text`` and ``conversations`` every
    ``conv_id``, also those without a turn; other columns are not read. Turns
    come in the order of ``turn``, null first; null roles and texts count as
    empty. A repeated row is a turn of its own. Turns with equal numbers come
    in the order of their ids, which is the same in every run. Rows without conv_id belong to no
    conversation. Without conversations there is no node.

    ``n_convs`` counts the conversations that begin like this and ``conv_id``
    is the smallest of them. ``saved_tokens`` adds up, over the node and all below
    it, the bytes that need not be stored again: those of the last text, once
    for each conversation but the first. ``ends_sha256`` is a digest of the
    sorted ids of the conversations that end here.

    A task holds the ids of one conversation's turns, 32 bytes each, or one
    container. Texts are never shuffled.
    """
    known = conversations.where("conv_id is not null").select("conv_id").distinct()
    held, rounds = _burst(saved(_conversation_paths(turns.where("conv_id is not null"), known), "prefix_trie"), container)
    nodes = saved(_container_nodes(held), "prefix_trie")
    if not rounds:
        return nodes.drop("heads")
    heads = reduce(DataFrame.union, rounds)
    return nodes.drop("heads").union(_head_nodes(heads, nodes.where("heads is not null")))
