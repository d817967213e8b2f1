"""Centroid clustering of vectors in exact integer arithmetic, with a vantage-point tree over the centroids.

Each round builds a tree over the centroids and broadcasts it. A node holds one centroid, its vantage point, and deals the
others out by their distance to it: the near half and the far half. A vector walks the tree best-first: it looks next at
the part whose least possible distance is smallest, and stops when no part can hold a centroid as near as its best. The
limit is inclusive, so a centroid of equal distance and smaller number is never missed. The vectors of a batch walk
together, each by its own order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import settled

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
SCALE = 64
SEED = 1
LEAF = 3
# Components up to this size keep all squared distances within 64 bits.
LARGEST = 1 << 27
_CELLS = 1 << 22


@dataclass
class _Node:
    members: np.ndarray  # centroids to compare with here: a leaf's own, or the vantage point
    children: list[tuple[int, float, float]] = field(default_factory=list)  # node, least and greatest distance to the vantage point


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """A search tree over integer centroids, a row each."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[_Node] = []
        self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(_Node(members))
        if len(members) <= LEAF:
            return at
        # The member farthest from the first one splits the rest well.
        vantage = members[squared_distances(self.centroids[members], self.centroids[members[0]]).argmax()]
        others = members[members != vantage]
        apart = np.sqrt(squared_distances(self.centroids[others], self.centroids[vantage]).astype(np.float64))
        order = np.argsort(apart, kind="stable")
        self.nodes[at].members = np.array([vantage])
        for half in np.array_split(order, 2):
            child = self._build(others[half])
            self.nodes[at].children.append((child, float(apart[half].min()), float(apart[half].max())))
        return at

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number and squared distance for each point; of equal ones the smaller number."""
        best = np.full(len(points), len(self.centroids))
        least = np.full(len(points), np.iinfo(np.int64).max)
        step = max(1, _CELLS // len(self.nodes))
        for start in range(0, len(points), step):
            self._search(points[start : start + step], best[start : start + step], least[start : start + step])
        return best, least

    def _search(self, points: np.ndarray, best: np.ndarray, least: np.ndarray) -> None:
        waiting = np.full((len(points), len(self.nodes)), np.inf)
        waiting[:, 0] = 0
        rows = np.arange(len(points))
        while len(rows):
            node = waiting[rows, :].argmin(axis=1)
            bound = waiting[rows, node]
            open_ = np.isfinite(bound) & (bound <= np.sqrt(least[rows].astype(np.float64)))
            rows, node, bound = rows[open_], node[open_], bound[open_]
            waiting[rows, node] = np.inf
            for at in np.unique(node):
                here = node == at
                own = rows[here]
                for member in self.nodes[at].members:
                    found = squared_distances(points[own], self.centroids[member])
                    nearer = (found < least[own]) | ((found == least[own]) & (member < best[own]))
                    least[own[nearer]], best[own[nearer]] = found[nearer], member
                apart = np.sqrt(found.astype(np.float64)) if self.nodes[at].children else None
                for child, low, high in self.nodes[at].children:
                    slack = 1e-12 * (apart + high + 1)  # more than the roots' rounding errors
                    waiting[own, child] = np.maximum(bound[here], np.maximum(apart - high, low - apart) - slack)


def _points(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a whole vector, and their components as integers floor(scale * x)."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(flat.reshape(len(rows), width) * scale)
        whole = (np.abs(scaled) <= LARGEST).all(axis=1)
    return rows[whole], scaled[whole].astype(np.int64)


def _assigned(vectors: DataFrame, centroids: np.ndarray, each: Callable, schema: str, width: int, scale: int) -> DataFrame:
    """Search every vector's centroid and hand (ids, points, clusters, distances) of each batch to `each`."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                rows, points = _points(batch.column(1), width, scale)
                yield batch.column(0).take(pa.array(rows)), points, *tree.value.nearest(points)

        yield from each(found())

    return vectors.mapInArrow(search, schema)


def _sums(width: int) -> Callable:
    """A worker's sums: a row for each cluster and place."""

    def each(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, points, clusters, _ in found:
            for c in np.unique(clusters).tolist():
                own = points[clusters == c]
                sums[c] = sums.get(c, 0) + np.append(own.sum(axis=0), len(own))
        for c, own in sums.items():
            yield pa.record_batch([pa.array([c] * width), pa.array(np.arange(width)), pa.array(own[:-1]), pa.array([int(own[-1])] * width)], names=["cluster", "place", "total", "size"])

    return each


def _nearest(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for ids, _, clusters, distances in found:
        yield pa.record_batch([ids, pa.array(clusters.astype(np.int32)), pa.array(distances)], names=["vec_id", "cluster", "distance"])


def first_centroids(vectors: DataFrame, clusters: int, width: int, scale: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of `seed:vec_id`, in that order; equal ids go by their components."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = _points(batch.column(1), width, scale)
            lists = pa.ListArray.from_arrays(np.arange(0, points.size + 1, width, dtype=np.int32), pa.array(points.ravel()))
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), lists], names=["vec_id", "point"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.mapInArrow(whole, "vec_id long, point array<long>").orderBy(digest, "point").limit(clusters).collect()
    return np.array([r.point for r in first], dtype=np.int64).reshape(-1, width)


def centroid_clusters(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector of `vectors` (vec_id, embedding and any other columns) to its nearest centroid.

    Components become integers floor(scale * x). Centroids start as `clusters` of the vectors, picked by a hash of their
    ids, or as all vectors if there are fewer. Each round replaces a centroid by the floor of its vectors' mean; one
    without vectors stays. Returns a row per vector (vec_id, cluster, distance: squared) and the final centroids, a row
    each. Only `clusters` * `width` numbers a round reach the driver.

    Vectors that are null, of another width, or hold null, NaN, infinite or huge components (over 2**27 when scaled) take
    no part. Rows that repeat a vec_id count as vectors of their own. Without vectors, both results are empty.
    """
    vectors = vectors.select("vec_id", "embedding")
    centroids = first_centroids(vectors, clusters, width, scale, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        parts = _assigned(vectors, centroids, _sums(width), "cluster long, place long, total long, size long", width, scale)
        centroids = centroids.copy()
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
            centroids[r.cluster, r.place] = r.total // r["size"]
    return _assigned(vectors, centroids, _nearest, "vec_id long, cluster int, distance long", width, scale), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the embeddings table, with each cluster's inertia, the total inertia and a hash of the centroid."""
    found, centroids = centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = settled(found)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    rows = [(c, i, total, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, i in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
