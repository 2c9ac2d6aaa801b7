"""Centroid clustering in whole numbers, with most centroids ruled out by a few rotated coordinates.

Vectors are rotated onto the principal axes of the collection.  Kept are the leading
coordinates, where most of the spread lies, and the length of the rest.  The distance of
the leading coordinates plus the squared difference of these lengths is never more than
the true squared distance, so centroids whose bound is too large need no closer look.
The others are compared in integers, which makes results equal on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workline.llm.storage import stored

#: Whole steps in which a component of 1 is measured.
SCALE = 256
#: Leading coordinates kept of a rotated vector.
LEADING = 12
#: Components beyond this have squared distances that no 64-bit integer holds.
LARGEST = 2**27
#: Vectors compared with all centroids at once.
ROWS = 4_096
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _whole(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width).astype(np.int64)


def _moments(width: int):
    """Count, sums and sums of products of a task's vectors, one row per component (the count as component -1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), _whole(batch.column("whole"), width)])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(width + 1), width + 1)), pa.array(np.tile(np.arange(width + 1), width + 1)),
                                          pa.array(total.ravel())], ["i", "j", "total"])

    return run


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes as columns, those with most spread first, from the moments of all vectors."""
    parts = vectors.select("whole").mapInArrow(_moments(width), "i long, j long, total double")
    total = np.zeros((width + 1, width + 1))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("total")).collect():  # (width + 1) squared numbers
        total[i, j] = value
    mean = total[0, 1:] / total[0, 0]
    return np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))[1][:, ::-1]


def rotated(x: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Leading coordinates of each row of ``x``, followed by the length of the rest."""
    y = x @ axes
    return np.column_stack([y[:, :leading], np.sqrt((y[:, leading:] ** 2).sum(axis=1))])


def nearest(x: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equals) and squared distance, for each row of ``x``.

    ``short`` and ``short_centroids`` are the forms that ``rotated`` gives.
    """
    sizes, centre_sizes = (short**2).sum(axis=1)[:, None], (short_centroids**2).sum(axis=1)
    bound = sizes + centre_sizes - 2 * short @ short_centroids.T
    bound -= 1e-9 * (sizes + centre_sizes + 1)  # rounding must not rule out the nearest
    first = bound.argmin(axis=1)
    best = ((x - centroids[first]) ** 2).sum(axis=1)
    rows, others = np.nonzero(bound <= best[:, None])
    exact = ((x[rows] - centroids[others]) ** 2).sum(axis=1)
    order = np.lexsort((others, exact, rows))
    rows, at = np.unique(rows[order], return_index=True)
    return others[order][at], exact[order][at]


def _assigned(centroids: np.ndarray, axes: np.ndarray, leading: int):
    """For batches of ``whole`` and ``short``: the vectors, their nearest centroids and distances."""
    short_centroids = rotated(centroids, axes, leading)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = _whole(part.column("whole"), centroids.shape[1])
                short = np.frombuffer(b"".join(part.column("short").to_pylist())).reshape(len(x), -1)
                yield part, x, *nearest(x, short, centroids, short_centroids)

    return run


def moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    assigned = _assigned(centroids, axes, leading)
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for _, x, cluster, _ in assigned(batches):
            np.add.at(total, cluster, np.column_stack([np.ones(len(x), np.int64), x]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
                                          pa.array(total[used].ravel())], ["cluster", "i", "total"])

    sums = (vectors.select("whole", "short").mapInArrow(run, "cluster long, i long, total long")
            .groupBy("cluster", "i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    total = {(r.cluster, r.i): int(r.total) for r in sums.collect()}  # one number per component of a centroid
    new = centroids.copy()
    for cluster in {c for c, _ in total}:
        new[cluster] = [total[cluster, i] // total[cluster, 0] for i in range(1, width + 1)]
    return new


def clustered_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: int = 2, leading: int = LEADING) -> DataFrame:
    """One row per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Components are measured in whole steps of 1/256, rounded down.  The first centroids are
    the vectors whose ``seed:vec_id`` has the smallest SHA-256 (null ids last, equal ids by
    their components).  Distances are squared; ``inertia`` sums them over all vectors,
    ``cluster_inertia`` over a cluster, and ``centroid_sha256`` names the final centroid.

    Left out are vectors that are null, of another length, or hold null, non-finite or huge
    components (half a million and more).  Repeated rows each count.  With fewer vectors than
    ``clusters`` there are fewer centroids; without any the result is empty.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE))
    sound = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    usable = (vectors.where((F.size("embedding") == width) & sound)
              .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole"), F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("long").cast("string")), 256).alias("draw")))
    first = usable.orderBy(F.asc_nulls_last("draw"), "whole").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.whole for r in first], np.int64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("whole").flatten().to_numpy().reshape(-1, width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([row.tobytes() for row in x], pa.binary())], ["vec_id", "whole"])

    plain = stored(usable.select("vec_id", "whole").mapInArrow(packed, "vec_id long, whole binary"), "whole-vectors")
    axes = principal_axes(plain, width)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = rotated(_whole(batch.column("whole"), width), axes, leading)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in short], pa.binary())], ["vec_id", "whole", "short"])

    ready = stored(plain.mapInArrow(shortened, "vec_id long, whole binary, short binary"), "rotated-vectors")
    for _ in range(rounds):
        centroids = moved(ready, centroids, axes, leading)
    assigned = _assigned(centroids, axes, leading)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(ready.mapInArrow(placed, "vec_id long, cluster int, distance long"), "assigned-vectors")
    names = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # one row per cluster
    facts = spark.createDataFrame([(k, sums.get(k, 0), sum(sums.values()), name) for k, name in names],
                                  T.StructType.fromDDL("cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place all embeddings in 40 clusters."""
    return clustered_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
