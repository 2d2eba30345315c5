"""k-means over embedding vectors in whole numbers, with a table of pivot distances.

Components become integers, so that sums, means and distances are exact and
the clusters do not depend on how Spark deals the rows.  The distances of each
vector to a few fixed pivots are stored with it once.  By the triangle
inequality, the difference between a vector's and a centroid's distance to a
pivot bounds their own distance from below; only centroids that this bound
can't exclude are measured.  A round sends one sum per cluster and component
to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import output_folder


def largest_component(dimensions: int) -> int:
    """The bound within which squared distances fit in 64 bits."""
    return isqrt((1 << 62) // dimensions) // 2


def whole_numbers(vector: Column, scale: int, dimensions: int) -> Column:
    """Each component times ``scale``, rounded down; the array is null if it isn't a complete, finite vector."""
    limit = float(largest_component(dimensions))
    fine = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int")))


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``vectors`` to ``point``, exactly."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one of a tie) and the squared distance."""
    bound = np.zeros((len(vectors), len(centroids)))
    for number, pivot in enumerate(pivots):
        apart = np.sqrt(squared(centroids, pivot))
        np.maximum(bound, np.abs(to_pivots[:, number, None] - apart), out=bound)
    bound -= 1e-9 * (1 + to_pivots.max(axis=1, initial=0)[:, None] + bound)  # what rounding may have added
    guess = bound.argmin(axis=1)
    gap = vectors - centroids[guess]
    cluster, distance = guess, np.einsum("ij,ij->i", gap, gap)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((guess != number) & (bound[:, number] <= np.sqrt(distance)))
        measured = squared(vectors[left], centroid)
        closer = (measured < distance[left]) | (measured == distance[left]) & (number < cluster[left])
        cluster[left[closer]], distance[left[closer]] = number, measured[closer]
    return cluster, distance


def matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, numbers) with ``to_pivots``, stored once for all rounds."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = matrix(batch["numbers"], np.int64, pivots.shape[1])
            roots = np.sqrt(np.stack([squared(numbers, pivot) for pivot in pivots], axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(roots), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "to_pivots"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, numbers array<int>, to_pivots array<double>"
    folder = output_folder(vectors.sparkSession, "vectors")
    vectors.mapInArrow(rows, schema).write.parquet(folder, compression="zstd")
    return vectors.sparkSession.read.parquet(folder)


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round; each task adds up its own vectors first."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            numbers = matrix(batch["numbers"], np.int64, width)
            cluster, _ = nearest(numbers, matrix(batch["to_pivots"], float, len(pivots)), centroids, pivots)
            np.add.at(total, cluster, np.pad(numbers, ((0, 0), (0, 1)), constant_values=1))
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(total.ravel())],
                                         names=["cluster", "component", "part"])

    parts = table.select("numbers", "to_pivots").mapInArrow(sums, "cluster bigint, component bigint, part bigint")
    total = np.zeros((count, width + 1), object)
    for r in parts.groupBy("cluster", "component").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("s")).collect():
        total[r.cluster, r.component] = int(r.s)
    return np.array([[s // sums[-1] for s in sums[:-1]] if sums[-1] else list(old)
                     for sums, old in zip(total, centroids)], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, embedding): vec_id, cluster and distance per vector, and the centroids.

    Components are multiplied by ``scale`` and rounded down.  The vectors with
    the smallest SHA-256 of ``seed:vec_id`` are the first centroids and the
    pivots; if there are fewer than ``clusters``, so are the clusters.  A
    cluster without vectors keeps its centroid.  ``distance`` is squared.
    Vectors that are null, of another length or not finite throughout are left
    out.  Components beyond what distances in 64 bits allow are taken as that
    limit.  Repeated rows count each, and rows without vec_id never start a
    cluster unless too few have one.  Other columns are ignored.
    """
    kept = (vectors.select("vec_id", whole_numbers(F.col("embedding"), scale, dimensions).alias("numbers"))
            .where("numbers IS NOT NULL"))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(by_hash.asc_nulls_last(), "numbers").limit(clusters).collect()
    pivots = centroids = np.array([r.numbers for r in first], np.int64).reshape(-1, dimensions)
    vec_id = kept.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {vec_id}, cluster int, distance bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), centroids
    table = with_pivot_distances(kept, pivots)
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch["numbers"], np.int64, dimensions),
                                        matrix(batch["to_pivots"], float, len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(rows, schema), centroids
