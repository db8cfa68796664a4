"""Centroid clustering with Orchard's search for the nearest centroid.

Every centroid lists the others from the nearest to the farthest. A search holds
the best centroid found so far and walks its list; a closer one takes over at
once, with its own list. It ends when the next centroid is more than twice as far
from the best one as the vector is: by the triangle inequality, none of the rest
can be as close. Vectors and centroids are whole numbers, so distances, sums and
ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.storage import saved

_ROWS_AT_ONCE = 1 << 16
_LARGEST = 1 << 27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance; the smaller number wins a tie.

    All vectors take their steps together, each on its own list.
    """
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    least = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    at = np.zeros(len(vectors), np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        walking = walking[at[walking] < len(centroids)]
        there = lists[best[walking], at[walking]]
        # Squares of distances: twice as far is four times as much.
        near = between[best[walking], there] <= 4 * least[walking]
        walking, there = walking[near], there[near]
        at[walking] += 1
        new = ~visited[walking, there]
        rows, there = walking[new], there[new]
        visited[rows, there] = True
        far = ((vectors[rows] - centroids[there]) ** 2).sum(axis=1)
        closer = (far < least[rows]) | ((far == least[rows]) & (there < best[rows]))
        rows = rows[closer]
        best[rows], least[rows], at[rows] = there[closer], far[closer], 0
    return best, least


def _vectors(column: pa.Array, scale: int) -> np.ndarray:
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    if len(flat) and np.abs(flat).max() > _LARGEST:
        raise ValueError("a component is too large for exact distances")
    return flat.astype(np.int64).reshape(len(column), -1)


def _parts(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            yield part.column(0), _vectors(part.column(1), scale)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of this task's vectors for each centroid."""
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for _, vectors in _parts(batches, scale):
        best, _ = nearest(vectors, centroids)
        np.add.at(sums, best, vectors)
        counts += np.bincount(best, minlength=len(centroids))
    yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids))), pa.array(counts), pa.array(list(sums))], ["cluster", "n", "sums"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _parts(batches, scale):
        best, least = nearest(vectors, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(best), pa.array(least)], ["vec_id", "cluster", "distance"])


def cluster(rows: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the vectors of ``rows`` (``vec_id``, ``embedding``); components become ``floor(scale * x)``.

    Only vectors with ``size`` components, all finite, are kept. The first
    centroids are the vectors whose ``vec_id`` hashes lowest; fewer vectors give
    fewer centroids. A round moves each centroid to its vectors' mean, rounded
    down; one without vectors stays. Returns ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``. Rows that
    repeat a ``vec_id`` count as often as they occur. Components beyond 2^27
    after scaling are an error, as their distances would not fit a long.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where((F.size("embedding") == size) & F.forall("embedding", finite))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "embedding").limit(clusters).collect()
    if not first:
        kinds = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return rows.sparkSession.createDataFrame([], kinds)
    centroids = np.floor(scale * np.array([r["embedding"] for r in first])).astype(np.int64)
    for _ in range(rounds):
        sums = vectors.mapInArrow(partial(_sums, centroids=centroids, scale=scale), "cluster long, n long, sums array<long>")
        total = [F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(size)]
        for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect():
            if row["n"]:
                centroids[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]
    found = saved(vectors.mapInArrow(partial(_assign, centroids=centroids, scale=scale), "vec_id long, cluster long, distance long"))
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    listed = lambda values: F.array(*map(F.lit, values))[F.col("cluster")]
    return found.select(
        "vec_id",
        F.col("cluster").cast("int").alias("cluster"),
        "distance",
        listed([inertia.get(k, 0) for k in range(len(names))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        listed(names).alias("centroid_sha256"),
    )
