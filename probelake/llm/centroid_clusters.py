"""k-means over whole numbers, with a vantage-point tree over the centroids.

Every round sends a tree of the centroids to all tasks.  A vector searches it
best branch first and skips branches that cannot hold a centroid as near as
the best one so far.  Vectors and centroids are integers and sums are exact, so the
result depends neither on how rows are split nor on the order of additions.
Tasks add up their vectors by cluster before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import saved

# Centroids in a leaf of the tree.
LEAF = 4
# Vectors compared at a time.
BLOCK = 4096
# Share of two distances that rounding may add to a bound made of them.
ROUNDING = 1e-12


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Nearest centroid by exact squared distance; of equally near ones the one with the smallest number."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        # A node: centroids to compare with, and branches as (least, greatest distance to the node's first centroid, node).
        self.nodes: list[tuple[list[int], list[tuple[float, float, int]]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append((members.tolist(), []))
        if len(members) > LEAF:
            vantage, rest = members[0], members[1:]
            distance = np.sqrt(squared(self.centroids[rest], self.centroids[vantage]))
            by_distance = np.argsort(distance, kind="stable")
            halves = np.array_split(by_distance, 2)
            self.nodes[number] = ([int(vantage)], [
                (distance[half[0]], distance[half[-1]], self._grow(rest[half])) for half in halves])
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector.

        ``waiting`` is the queue of every vector: the least distance at which
        each branch it has met can hold a centroid.  All vectors take a step
        together, each to the branch that promises most to it.
        """
        number = np.full(len(vectors), len(self.centroids))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        waiting = np.full((len(vectors), len(self.nodes)), np.inf)
        waiting[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = waiting[rows].argmin(axis=1)
            # A branch at just the best distance is searched too: it may hold an equally near centroid.
            open_ = waiting[rows, node] <= np.sqrt(best[rows])
            rows, node = rows[open_], node[open_]
            for here in np.unique(node):
                self._visit(here, rows[node == here], vectors, number, best, waiting)
        return number, best

    def _visit(self, here: int, rows: np.ndarray, vectors: np.ndarray, number: np.ndarray, best: np.ndarray,
               waiting: np.ndarray) -> None:
        waiting[rows, here] = np.inf
        members, branches = self.nodes[here]
        for member in members:
            distance = squared(vectors[rows], self.centroids[member])
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (member < number[rows]))
            best[rows[nearer]], number[rows[nearer]] = distance[nearer], member
        for least, greatest, branch in branches:
            away = np.sqrt(distance)
            waiting[rows, branch] = np.maximum(least - away, away - greatest) - ROUNDING * (away + greatest)


def _blocks(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[tuple]:
    """Ids, vectors, cluster numbers and distances, some vectors at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part.column(0), vectors, *tree.nearest(vectors)


def _sums(points: DataFrame, tree) -> DataFrame:
    """``cluster, component, total, size``, summed over all vectors of each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros_like(tree.value.centroids), np.zeros(len(tree.value.centroids), dtype=np.int64)
        for _, vectors, number, _ in _blocks(batches, tree.value):
            for cluster in np.unique(number):
                totals[cluster] += vectors[number == cluster].sum(axis=0)
            sizes += np.bincount(number, minlength=len(sizes))
        cluster, component = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (cluster, component, totals.ravel(), np.repeat(sizes, totals.shape[1]))],
            ["cluster", "component", "total", "size"])

    return (points.mapInArrow(run, "cluster bigint, component bigint, total bigint, size bigint")
            .where("size > 0").groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size")))


def _assigned(points: DataFrame, tree) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _blocks(batches, tree.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def whole_numbers(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id, point``: components times ``scale``, rounded down.

    Vectors that are null, have another number of components, or hold null or
    non-finite ones are left out, and so are components too large for a
    squared distance to fit into 64 bits.
    """
    most = (2 ** 63 / components) ** 0.5 / 2 / scale - 1
    return vectors.where(
        f"size(embedding) = {components} AND forall(embedding, x -> x IS NOT NULL AND abs(CAST(x AS DOUBLE)) < {most!r}D)"
    ).selectExpr("CAST(vec_id AS BIGINT) AS vec_id",
                 f"transform(embedding, x -> CAST(floor({scale}D * CAST(x AS DOUBLE)) AS BIGINT)) AS point")


def clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024,
             seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` of every usable vector.

    The first centroids are the vectors whose ids have the smallest hashes
    with the seed.  Each round moves every centroid to the mean of its
    vectors, rounded down; one without vectors stays where it is.  ``distance`` is squared;
    the inertias are its sums over the cluster and over all vectors.  Repeated
    rows count as often as they occur; where they share an id, the smaller
    vector comes first.  With fewer vectors than ``count`` there are fewer
    clusters, and none of either in an empty table.
    """
    spark = vectors.sparkSession
    points = saved(whole_numbers(vectors, components, scale), "cluster-points")
    first = (points.withColumn("drawn", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
             .orderBy("drawn", "point").limit(count).collect())
    centroids = np.array([row.point for row in first], dtype=np.int64).reshape(len(first), components)
    for _ in range(rounds if first else 0):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        moved = centroids.copy()
        for row in _sums(points, tree).collect():  # one row for every component of a centroid
            moved[row.cluster, row.component] = row.total // row.size
        tree.unpersist()
        if (moved == centroids).all():
            break
        centroids = moved
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    found = saved(_assigned(points, tree), "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), centroid) for number, centroid in enumerate(centroids.tolist())],
        "number int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(about), found["cluster"] == about["number"]).drop("number")

