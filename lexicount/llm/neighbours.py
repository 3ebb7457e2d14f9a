"""Nearest vectors by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of
equal size that keep neighbours together. A small classifier learns to tell a
vector's part. It places every vector of the table in its most probable part
and sends each query to its several most probable ones, where distances are
measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import saved
from lexicount.sources.tables import read_table

SAMPLE_ROWS = 12_000
PART_ROWS = 1_500
MAX_PARTS = 128
LINKS = 12
HIDDEN = 128
REACH = 0.96
HELD_OUT = 1_000
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048


def usable(v: Column) -> Column:
    """True for vectors with a direction: finite numbers throughout and not all zero."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(x: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The places in ``among`` of the ``k`` nearest vectors to each row of ``x``, without one equal to it."""
    norms, out = (among**2).sum(1), []
    for i in range(0, len(x), 128):
        far = (x[i : i + 128] ** 2).sum(1)[:, None] + norms - 2 * x[i : i + 128] @ among.T
        far[far < 1e-9 * norms.max()] = np.inf
        out.append(np.argpartition(far, k - 1, axis=1)[:, :k].astype(np.int32))
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, links: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each row, no part over 1.1 times an equal share, with few links between parts.

    Starts from repeated halving along the direction of greatest spread, then
    moves rows to the part of most of their neighbours while there is room.
    """
    label = np.zeros(len(x), dtype=np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        rows = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = x[rows] - x[rows].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(along, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for k, rows in enumerate(groups):
        label[rows] = k
    load, most = np.bincount(label, minlength=parts), int(1.1 * len(x) / parts) + 1
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), dtype=np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), links.shape[1]), label[links].ravel()), 1)
        np.add.at(votes, (links.ravel(), np.repeat(label, links.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), label]
        for r in np.argsort(-gain, kind="stable"):
            if gain[r] <= 0:
                break
            if load[best[r]] < most:
                load[label[r]] -= 1
                load[best[r]] += 1
                label[r] = best[r]
    return label


class Router:
    """A network with one hidden layer that gives the probability of each part for a vector."""

    def __init__(self, x: np.ndarray, label: np.ndarray, parts: int, epochs: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std() or 1.0
        x = self._scaled(x)
        self.w = [
            rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
            rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, parts)), np.zeros(parts),
        ]
        first, second, step = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                hidden = np.maximum(x[rows] @ self.w[0] + self.w[1], 0)
                error = self._softmax(hidden @ self.w[2] + self.w[3])
                error[np.arange(len(rows)), label[rows]] -= 1
                error /= len(rows)
                back = (error @ self.w[2].T) * (hidden > 0)
                step += 1
                for k, g in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.w[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._softmax(np.maximum(self._scaled(x) @ self.w[0] + self.w[1], 0) @ self.w[2] + self.w[3])


def fit_router(vectors: DataFrame, total: int, sample_rows: int = SAMPLE_ROWS) -> tuple[Router | None, int]:
    """The classifier and how many parts a query needs, from at most ``sample_rows`` vectors of the whole table.

    Some vectors are held out. Queries get as many parts as it takes to reach
    the share ``REACH`` of these vectors' nearest neighbours in the sample. In
    the whole table neighbours are nearer, so more of them are reached.
    """
    parts = int(min(MAX_PARTS, max(1, total // PART_ROWS)))
    if parts == 1:
        return None, 1
    share = min(1.0, 1.2 * sample_rows / total)
    drawn = vectors.select("embedding").sample(share, seed=3).limit(sample_rows).toArrow()["embedding"]
    if not len(drawn):
        return None, 1
    x = drawn.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    x = np.unique(x.reshape(len(drawn), -1), axis=0)
    if len(x) < max(2 * HELD_OUT, 4 * parts):
        return None, 1
    x = np.random.default_rng(1).permutation(x)
    held, x = x[:HELD_OUT], x[HELD_OUT:]
    router = Router(x, balanced_parts(x, nearest(x, x, LINKS), parts), parts)
    near = nearest(held, x, 10)
    place = np.argsort(np.argsort(-router(held), axis=1), axis=1)  # of each part in each vector's order
    needed = np.take_along_axis(place, router(x).argmax(1)[near], 1)
    return router, int(np.quantile(needed, REACH)) + 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``, by Euclidean distance.

    Both tables hold ``vec_id`` and ``embedding``. A query's own vec_id is no
    candidate; ties go to the smaller vec_id. Null vectors, zero vectors and
    vectors with null or non-finite numbers take no part. All vectors have one
    length. Rows that repeat a vec_id are candidates of their own.
    """
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    queries = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    router, probes = fit_router(vectors, vectors.count())

    def route(several: bool):
        def run(batches):
            for batch in batches:
                x = np.array(batch.column(1).to_pylist(), dtype=float)
                if router is None or not len(x):
                    chosen = [[0]] * len(x)
                else:
                    chosen = np.argsort(-router(x), axis=1)[:, : probes if several else 1].tolist()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], names=["vec_id", "embedding", "parts"])

        return run

    kinds = "vec_id bigint, embedding array<float>, parts array<int>"
    cast = F.col("embedding").cast("array<float>").alias("embedding")
    held = saved(vectors.select("vec_id", cast).mapInArrow(route(False), kinds).withColumn("part", F.explode("parts")).drop("parts"), "neighbours")
    asked = saved(queries.select("vec_id", cast).mapInArrow(route(True), kinds).withColumn("part", F.explode("parts")).drop("parts"), "neighbours")
    # Large parts are split into blocks of rows and of queries, and every pair of blocks is a group. One row for each part.
    count = lambda df, rows, name: df.groupBy("part").agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    blocks = F.broadcast(count(held, BLOCK_ROWS, "r").join(count(asked, BLOCK_QUERIES, "q"), "part"))
    deal = lambda df, own, other, is_row: (
        df.join(blocks, "part").withColumn(f"own_{own}", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
        .withColumn(f"own_{other}", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .select("part", "own_r", "own_q", F.lit(is_row).alias("is_row"), "vec_id", "embedding")
    )
    keys = ["part", "own_r", "own_q"]
    dealt = deal(held, "r", "q", 1).union(deal(asked, "q", "r", 0)).repartition(*keys).sortWithinPartitions(*keys, "is_row", "vec_id")

    def search(batches):
        key, asked_ids, asked_x, ids, x = None, [], [], [], []
        for batch in batches:
            for *group, is_row, vec_id, v in zip(*[c.to_pylist() for c in batch.columns]):
                if group != key:
                    yield from found(asked_ids, asked_x, ids, x)
                    key, asked_ids, asked_x, ids, x = group, [], [], [], []
                (ids if is_row else asked_ids).append(vec_id)
                (x if is_row else asked_x).append(np.array(v))
        yield from found(asked_ids, asked_x, ids, x)

    def found(asked_ids, asked_x, ids, x):
        if not asked_ids or not ids:
            return
        ids, x, rows = np.array(ids), np.array(x), []
        for q, v in zip(asked_ids, asked_x):
            far = np.sqrt(((x - v) ** 2).sum(1))
            far[ids == q] = np.inf
            near = np.flatnonzero(far <= np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1])
            near = near[np.lexsort((ids[near], far[near]))][:k]
            rows += [(q, int(ids[r]), float(far[r])) for r in near if np.isfinite(far[r])]
        if rows:
            a, b, c = zip(*rows)
            yield pa.RecordBatch.from_pydict({"query_id": a, "vec_id": b, "score": c})

    near = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector by id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
