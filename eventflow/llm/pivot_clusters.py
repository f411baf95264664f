"""k-means over integer vectors that skips most distances with a table of pivots.

Each vector's distances to a few fixed pivots are stored once. In every round the differences
between a vector's and a centroid's pivot distances bound their own distance from below (the
triangle inequality), so only centroids that could still be nearest get an exact distance. All
distances and means are whole numbers, so results don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import written
from eventflow.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share of two distances that their rounded difference may be off by, with ample room.
SLACK = 1e-9


def squared(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = vectors.astype(np.int64) - other
    return np.einsum("ij,ij->i", apart, apart)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], 1).astype(np.float64))


def nearest(vectors: np.ndarray, stored: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
    apart = to_pivots(centroids, pivots)
    bound = np.stack([(np.abs(stored - c) - SLACK * (stored + c)).max(1) for c in apart], 1)
    cluster = first = bound.argmin(1)
    distance = squared(vectors, centroids[first])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((np.maximum(bound[:, number], 0) ** 2 <= distance * (1 + SLACK)) & (first != number))
        exact = squared(vectors[left], centroid)
        closer = (exact < distance[left]) | (exact == distance[left]) & (number < cluster[left])
        cluster = cluster.copy()
        cluster[left[closer]], distance[left[closer]] = number, exact[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, vec_id: str, column: str, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the usable vectors, as packed 32-bit integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            units = np.clip(np.floor(values * float(scale)), -LARGEST, LARGEST).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.array([row.tobytes() for row in units], pa.binary())], names=["vec_id", "vector"])

    usable = (F.size(column) == dimensions) & F.forall(column, lambda x: F.abs(x) < float("inf"))
    own = vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    return written(own.mapInArrow(pack, "vec_id long, vector binary"), "whole-vectors")


def unpacked(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """The rows of a binary column as one matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The pivot table: ``vectors`` with their distances to all pivots, stored once."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_pivots(unpacked(batch.column(1), np.int32, pivots.shape[1]), pivots)
            yield pa.record_batch([*batch.columns, pa.array([r.tobytes() for r in rows], pa.binary())], names=["vec_id", "vector", "to_pivots"])

    return written(vectors.mapInArrow(measure, "vec_id long, vector binary, to_pivots binary"), "pivot-table")


def moved_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    many, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((many, width + 1), np.int64)
        for batch in batches:
            vectors = unpacked(batch.column(0), np.int32, width)
            cluster, _ = nearest(vectors, unpacked(batch.column(1), np.float64, len(pivots)), centroids, pivots)
            for number in range(many):
                own = vectors[cluster == number]
                sums[number] += np.append(own.sum(0, dtype=np.int64), len(own))
        cluster, position = np.divmod(np.arange(sums.size), width + 1)
        yield pa.record_batch([pa.array(cluster), pa.array(position), pa.array(sums.ravel())], names=["cluster", "position", "total"])

    parts = table.select("vector", "to_pivots").mapInArrow(add, "cluster long, position long, total long")
    totals = np.zeros((many, width + 1), object)
    for r in parts.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[r.cluster, r.position] = int(r.total)
    return np.array([[t // row[-1] for t in row[:-1]] if row[-1] else old for row, old in zip(totals, centroids.tolist(), strict=True)], np.int64)


def clustered(
    vectors: DataFrame, vec_id: str = "vec_id", column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED,
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for each usable row.

    Components are multiplied by ``scale`` and rounded down; beyond 2**27 they count as that. The
    first centroids, which also serve as pivots, are the vectors whose ids have the smallest
    SHA-256 with ``seed``. Distances are squared; inertia is their sum over a cluster and over all.

    Rows whose vector is null, has another length, or holds a null, NaN or infinite component are
    left out. Rows that repeat an id or a vector count one by one, and a null id is a value like
    others. With fewer rows than ``clusters`` each row starts a cluster. No rows give no rows.
    """
    whole = whole_vectors(vectors, vec_id, column, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = whole.orderBy(order, "vector").limit(clusters).collect()
    if not chosen:
        return whole.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "array(0L) centroid")
    pivots = centroids = np.stack([np.frombuffer(r.vector, np.int32) for r in chosen]).astype(np.int64)
    table = with_pivot_distances(whole, pivots)
    for _ in range(rounds):
        centroids = moved_centroids(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpacked(batch.column(1), np.int32, dimensions), unpacked(batch.column(2), np.float64, len(pivots))
            cluster, distance = nearest(*rows, centroids, pivots)
            yield pa.record_batch([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = written(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    of_cluster = lambda values: F.array(*values)[F.col("cluster")]
    return assigned.select(
        "*",
        of_cluster([F.lit(sums.get(k, 0)).cast("long") for k in range(len(centroids))]).alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        of_cluster([F.lit(c) for c in centroids.tolist()]).alias("centroid"),
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its cluster, the sums of squared distances, and a digest of its centroid."""
    found = clustered(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
