"""Clusters of whole-number vectors around centroids, assigned by a tournament of bisectors.

The plane halfway between two centroids has an integer normal and threshold, so
the sign of one linear test says which of the two is nearer. Every vector starts
with centroid 0 as its winner and meets the others in turn; after k - 1 tests the
nearest one is left. A zero, a tie, favours the smaller number. Only the winner's
distance is worked out, and all of it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import cut

LARGEST = 2**27


class Bisectors:
    """Normals and thresholds between all pairs of a few centroids."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        squares = (self.centroids**2).sum(1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        winner = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, other])
            winner[side > self.thresholds[winner, other]] = other
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(1)


def _rows(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _means(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floored mean of its vectors; one without vectors stays.

    A task sends one sum per centroid, whatever the number of its vectors.
    """
    bisectors = Bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(bisectors.centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch, 0)
                winner, _ = bisectors.nearest(rows)
                np.add.at(sums, winner, rows)
                counts += np.bincount(winner, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    parts = vectors.select("vector").mapInArrow(run, "cluster int, n long, sums array<long>").filter("n > 0")
    found = parts.select("cluster", "n", F.posexplode("sums").alias("place", "x")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum("x").alias("x")
    )
    moved = [list(c) for c in centroids]
    for row in found.collect():  # one row per centroid and component
        moved[row.cluster][row.place] = row.x // row.n
    return moved


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Every usable row of ``vectors`` (id, vector): id, cluster, distance, cluster_inertia, inertia, centroid.

    Centroids start as the ``k`` vectors whose text ``seed:id`` has the smallest
    SHA-256, in that order (all vectors, if there are fewer), and move ``rounds``
    times. ``distance`` is squared; the inertias sum it over the row's cluster and
    over all rows. ``vector`` is an array of whole numbers of one common length.
    Rows take no part if it is null or has a component beyond ``LARGEST``, where
    64-bit sums would no longer be exact. A null id counts as empty text; rows
    that share an id are vectors of their own. An empty table gives no rows.
    """
    small = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    vectors = vectors.select("id", "vector").filter("vector is not null").filter(small)
    label = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    centroids = [list(r.vector) for r in vectors.orderBy(label, "vector").limit(k).collect()]
    for _ in range(rounds if centroids else 0):
        centroids = _means(vectors, centroids)
    bisectors = Bisectors(centroids) if centroids else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                winner, distance = bisectors.nearest(_rows(batch, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(winner.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
                )

    kind = vectors.schema["id"].dataType.simpleString()
    assigned = cut(vectors.mapInArrow(run, f"id {kind}, cluster int, distance long"))
    sums = {r.cluster: r.x for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("x")).collect()}
    table = vectors.sparkSession.createDataFrame(
        [(i, sums[i], sum(sums.values()), centroids[i]) for i in sorted(sums)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(table), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
