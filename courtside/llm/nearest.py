"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of equal size that keep neighbours
together. A small classifier learns where a vector's neighbours lie. It assigns every vector to its most probable
partition and routes each query to its most probable ones, where candidates are ranked by their exact inner product.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FITTED_VECTORS = 6000
PARTITIONS = 16
NEIGHBOURS = 20
HIDDEN = 128
ROUTED_SHARE = 0.94
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048

Router = list[np.ndarray]


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k rows of the largest inner product with each row, itself left out."""
    out = []
    for i in range(0, len(x), 1024):
        near = x[i : i + 1024] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_partition(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 6) -> np.ndarray:
    """Parts of nearly equal size: halved along the direction of most spread, then moved to where neighbours are."""
    part = np.zeros(len(x), dtype=np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                own = x[rows] - x[rows].mean(axis=0)
                along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
                part[rows[np.argsort(along, kind="stable")[len(rows) // 2 :]]] += 1 << level
    room = int(1.1 * len(x) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        for i in range(len(x)):
            votes = np.bincount(part[graph[i]], minlength=parts)
            votes[(sizes >= room) & (np.arange(parts) != part[i])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[i]]:
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i] = best
    return part


def probabilities(router: Router, x: np.ndarray) -> np.ndarray:
    """How the classifier spreads each vector's neighbours over the partitions."""
    w1, b1, w2, b2 = router
    z = np.maximum(x @ w1 + b1, 0) @ w2 + b2
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def fit_router(x: np.ndarray, parts: int = PARTITIONS, epochs: int = 40, seed: int = 9) -> Router:
    """Learn the partitions from sample vectors (one a row, of unit length)."""
    rng = np.random.default_rng(seed)
    k = min(NEIGHBOURS, len(x) - 1)
    wide = x.shape[1]
    weights = [rng.standard_normal((wide, HIDDEN)) * (2 / wide) ** 0.5 * 2, np.zeros(HIDDEN), rng.standard_normal((HIDDEN, parts)) * HIDDEN**-0.5, np.zeros(parts)]
    if k < 1:
        return weights
    graph = neighbour_graph(x, k)
    part = balanced_partition(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.arange(len(x))[:, None], part[graph]), 1 / k)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    n = 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            n += 1
            inner = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            d = (probabilities(weights, x[rows]) - target[rows]) / len(rows)
            d_inner = d @ weights[2].T * (inner > 0)
            for i, g in enumerate([x[rows].T @ d_inner, d_inner.sum(axis=0), inner.T @ d, d.sum(axis=0)]):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                weights[i] = weights[i] - 0.005 * (1 - epoch / epochs) * (mean[i] / (1 - 0.9**n)) / (np.sqrt(square[i] / (1 - 0.99**n)) + 1e-8)
    return weights


def _matrix(vectors: pa.Array | pa.ChunkedArray, wide: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, wide)


def routes(router: Router, x: np.ndarray, share: float) -> np.ndarray:
    """True where a vector is routed: to its most probable partitions, until they hold `share` of its neighbours."""
    p = probabilities(router, x / np.linalg.norm(x, axis=1, keepdims=True))
    order = np.argsort(-p, axis=1, kind="stable")
    before = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) - np.take_along_axis(p, order, axis=1)
    out = np.zeros(p.shape, dtype=bool)
    np.put_along_axis(out, order, before < share, axis=1)
    return out


def _routed(batches: Iterator[pa.RecordBatch], router: Router, share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, part = np.nonzero(routes(router, _matrix(batch.column(1), len(router[0])), share))
            yield pa.record_batch([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(part)], names=["vec_id", "embedding", "part"])


def _nearest(queries: pa.Table, vectors: pa.Table, k: int, wide: int) -> pa.Table:
    """The k best of a block's vectors for each query, ties to the smaller id."""
    kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not queries.num_rows or not vectors.num_rows:
        return kinds.empty_table()
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], _matrix(vectors["embedding"], wide)[order] + 0.0
    # Of equal vectors, only the k + 1 smallest ids can be among the k nearest of a query other than themselves.
    _, same = np.unique(x.view(np.dtype((np.void, x.itemsize * wide))).ravel(), return_inverse=True)
    by = np.argsort(same, kind="stable")
    first = np.searchsorted(same[by], same[by])
    kept = np.sort(by[np.arange(len(by)) - first <= k])
    ids, x = ids[kept], x[kept]
    q, own = _matrix(queries["embedding"], wide), queries["vec_id"].to_numpy()
    found = []
    for i in range(0, len(q), 256):
        near = q[i : i + 256] @ x.T
        near[own[i : i + 256, None] == ids] = -np.inf
        if len(ids) > k:
            least = -np.partition(-near, k - 1, axis=1)[:, k - 1 : k]
            row, col = np.nonzero((near >= least - 1e-9 * (1 + np.abs(least))) & (near > -np.inf))
        else:
            row, col = np.nonzero(near > -np.inf)
        score = (q[i + row] * x[col]).sum(axis=1)  # summed alike for each pair, so equal vectors tie exactly
        best = np.lexsort((ids[col], -score, row))
        place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
        best = best[place < k]
        found.append((own[i + row[best]], ids[col[best]], score[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], schema=kinds)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, share: float = ROUTED_SHARE) -> DataFrame:
    """Find the k vectors of the largest inner product for each query, among those in the partitions it is routed to.

    vectors, queries: vec_id, embedding and any other columns. Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller vec_id; a query's own vec_id is no candidate. Vectors that are null, zero, of another length than
    most sampled ones, or hold null or non-finite numbers take no part. Repeated rows of a vec_id count once. `share`
    is the share of neighbours that the routed partitions should hold: more finds more and reads more.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0), F.lit(False))
    # Of rows that repeat a vec_id, the one with the least embedding counts.
    vectors, queries = (v.where(sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding")) for v in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("embedding").toArrow()["embedding"].to_pylist()
    lengths = [len(v) for v in sample]
    wide = max(sorted(set(lengths)), key=lengths.count, default=1)
    x = np.array([v for v in sample if len(v) == wide], dtype=np.float64).reshape(-1, wide)
    router = fit_router(x / np.linalg.norm(x, axis=1, keepdims=True))
    kind = dict(vectors.dtypes)["embedding"]
    fits = F.size("embedding") == wide
    schema = f"vec_id long, embedding {kind}, part long"
    placed = vectors.where(fits).mapInArrow(lambda b: _routed(b, router, 0.0001), schema)
    asked = queries.where(fits).mapInArrow(lambda b: _routed(b, router, share), schema)
    sizes = {r.part: r["count"] for r in placed.groupBy("part").count().collect()}
    asked_sizes = {r.part: r["count"] for r in asked.groupBy("part").count().collect()}
    # Large partitions are dealt out in blocks: every block of queries meets every block of vectors.
    blocks = lambda counts, size: F.element_at(F.lit([-(-counts.get(p, 0) // size) or 1 for p in range(PARTITIONS)]), (F.col("part") + 1).cast("int"))
    n_vectors, n_queries = blocks(sizes, BLOCK_VECTORS), blocks(asked_sizes, BLOCK_QUERIES)
    spread = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    placed = placed.select("*", own(n_vectors).alias("v_block"), spread(n_queries).alias("q_block"))
    asked = asked.select("*", own(n_queries).alias("q_block"), spread(n_vectors).alias("v_block"))
    keys = ["part", "v_block", "q_block"]
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(
        functools.partial(_nearest, k=k, wide=wide), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by 20, among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
