"""Exact top-k search by inner product: ball trees with branch and bound.

All vectors are dealt into shards, and each shard gets a ball tree. A block of
queries visits a shard's balls in descending order of the inner product that any
vector inside could reach. A query leaves a ball out once that bound is below its
current k-th score. Queries start with the k-th score they have against a first
shard, so every other shard prunes with it from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import cut

_LEAF = 128
_LOWEST = -(2**62)


class Tree:
    """Ball tree over integer vectors, whose products are exact in 64-bit floats."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.balls: list[tuple[np.ndarray, float, int, int, int, int]] = []  # centre, radius, rows from, to, children
        if len(ids):
            self._ball(0, len(ids))
        self.ids, self.vectors = self.ids[self.order], self.vectors[self.order]

    def _ball(self, low: int, high: int) -> int:
        rows = self.vectors[self.order[low:high]]
        centre = rows.mean(0)
        away = np.sqrt(((rows - centre) ** 2).sum(1))
        at = len(self.balls)
        self.balls.append((centre, away.max(), low, high, -1, -1))
        if high - low > _LEAF and away.max() > 0:
            one = rows[away.argmax()]
            other = rows[((rows - one) ** 2).sum(1).argmax()]
            middle = (high - low) // 2
            self.order[low:high] = self.order[low:high][np.argpartition(rows @ (one - other), middle)]
            left, right = self._ball(low, low + middle), self._ball(low + middle, high)
            self.balls[at] = (centre, away.max(), low, high, left, right)
        return at

    def _bound(self, ball: int, queries: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The highest product that each query can have in a ball, widened by more than rounding may cost."""
        centre, radius, *_ = self.balls[ball]
        bound = queries @ centre + length * radius
        return bound + 1e-9 * (np.abs(queries) @ np.abs(centre) + length * radius) + 1e-6

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each query's k best (ids, scores), short ones filled with the lowest score;
        what scores below ``floor`` may be left out."""
        q = queries.astype(np.float64)
        length = np.sqrt((q * q).sum(1))
        ids, scores = np.full((len(q), k), 2**62, np.int64), np.full((len(q), k), _LOWEST, np.int64)
        kth = floor.copy()
        heap: list[tuple[float, int, np.ndarray]] = []

        def visit(ball: int, some: np.ndarray) -> None:
            bound = self._bound(ball, q[some], length[some])
            some, bound = some[bound >= kth[some]], bound[bound >= kth[some]]
            if len(some):
                heapq.heappush(heap, (-bound.max(), ball, some))

        if self.balls:
            visit(0, np.arange(len(q)))
        while heap:
            _, ball, some = heapq.heappop(heap)
            _, _, low, high, left, right = self.balls[ball]
            if left >= 0:
                visit(left, some)
                visit(right, some)
                continue
            some = some[self._bound(ball, q[some], length[some]) >= kth[some]]
            for start in range(low, high if len(some) else low, 4 * _LEAF):  # equal vectors make large leaves
                end = min(high, start + 4 * _LEAF)
                found = np.rint(q[some] @ self.vectors[start:end].T).astype(np.int64)
                own = np.broadcast_to(self.ids[start:end], found.shape)
                found = np.where(own == query_ids[some, None], _LOWEST, found)
                every, names = np.concatenate((scores[some], found), 1), np.concatenate((ids[some], own), 1)
                best = np.lexsort((names, -every), axis=1)[:, :k]
                scores[some], ids[some] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
                kth[some] = np.maximum(kth[some], scores[some, -1])
        return ids, scores


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """(name, ids, vectors) in blocks of about ``rows`` vectors, dealt by a hash of their ids."""
    n = max(1, -(-vectors.count() // rows))
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias(name)).agg(
        F.collect_list(F.struct("id", "vector")).alias("block")
    ).select(name, F.col("block.id").alias(f"{name}_ids"), F.col("block.vector").alias(f"{name}_vectors"))


def _matrix(batch: pa.RecordBatch, row: int, name: str) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column(f"{name}_ids")[row].values.to_numpy()
    return ids, batch.column(f"{name}_vectors")[row].values.flatten().to_numpy().reshape(len(ids), -1)


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """Each query's best in each pair of a shard and a block of queries, from its floor up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("shard")[row].as_py() != shard:
                    shard = batch.column("shard")[row].as_py()
                    tree = Tree(*_matrix(batch, row, "shard"))
                query_ids, queries = _matrix(batch, row, "query")
                floor = batch.column("floor")[row]
                floor = floor.values.to_numpy() if floor.is_valid else np.full(len(query_ids), _LOWEST)
                ids, scores = tree.search(query_ids, queries, floor.astype(np.float64), k)
                good = (scores > _LOWEST) & (scores >= floor[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, good.sum(1))), pa.array(ids[good]), pa.array(scores[good])],
                    ["query_id", "vec_id", "score"],
                )

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, shard_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both frames hold (id, vector), a vector being an array of whole numbers of
    one common length whose products stay below 2**53. A vector isn't compared
    with the query that has its id. Ties go to the smaller id. With k vectors or
    fewer, all are returned. Rows that share an id count once, by the smallest
    vector; rows where id or vector is null don't count.
    """
    once = lambda df: cut(df.filter("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    shards = cut(_blocks(once(vectors), shard_rows, "shard"))
    blocks = cut(_blocks(once(queries), query_rows, "query"))
    kind = "array<long>"
    first = F.broadcast(shards.orderBy("shard").limit(1))
    pilot = _searched(blocks.crossJoin(first).withColumn("floor", F.lit(None).cast(kind)), k)
    # A query's floor is its k-th score in the first shard; without k scores it has none.
    floors = pilot.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    with_floor = (
        blocks.select("query", F.posexplode("query_ids").alias("place", "query_id"))
        .join(floors, "query_id", "left")
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("floor", F.lit(_LOWEST)).alias("floor")))).alias("floors"))
        .select("query", F.col("floors.floor").alias("floor"))
    )
    # Sorted by shard, so that a task builds each tree once.
    sent = blocks.join(with_floor, "query").crossJoin(F.broadcast(shards.select("shard")))
    found = _searched(sent.join(shards.hint("merge"), "shard"), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(column: str, factor: int = 256) -> Column:
    """floor(factor * x) of an array's components; null if the array or a component is null or not finite."""
    x = F.transform(column, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(factor * v)))
