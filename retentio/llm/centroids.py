"""Clustering vectors around centroids in whole numbers, so that every run gives the same clusters.

The squared distance of a vector to a centroid follows from their dot product.
The dot products of every vector with all centroids are kept from round to round,
and a round adds only what changed: the moved components of each centroid. Late
rounds move few, so they multiply little. Once no centroid moves, none will again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm.tables import written

CLUSTERS, COMPONENTS, ROUNDS = 8, 64, 10
#: A component becomes the whole number floor(SCALE * x).
SCALE = 1024
#: Up to here, any distance between two vectors of 64 components fits a long.
LARGEST = 1 << 27


def in_whole_numbers(vectors: DataFrame, column: str, components: int, scale: int) -> DataFrame:
    """vec_id and ``vector`` of the rows with ``components`` finite components, floored after scaling."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def floored(x):
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double") * scale) < LARGEST, value).otherwise(
            F.raise_error(F.lit(f"a component times {scale} reaches {LARGEST}: scale the vectors down")).cast("long"))

    return (vectors.filter((F.size(column) == components) & finite)
            .select("vec_id", F.transform(column, floored).alias("vector")))


def as_lists(values: np.ndarray) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32), values.ravel())


def reassign(state: DataFrame, centroids: np.ndarray, moves: np.ndarray) -> DataFrame:
    """Bring every vector's dot products up to date after ``moves`` and choose its nearest centroid.

    ``centroids`` are those after the moves, a row each; ties go to the smaller number.
    """
    lengths = (centroids * centroids).sum(axis=1)
    moved = [(number, np.flatnonzero(move)) for number, move in enumerate(moves)]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, centroids.shape[1])
            dots = batch["dots"].flatten().to_numpy().reshape(-1, len(centroids)).copy()
            for number, components in moved:
                dots[:, number] += vectors[:, components] @ moves[number, components]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], as_lists(dots), pa.array(nearest, pa.int32()),
                 pa.array(distances.min(axis=1))], ["vec_id", "vector", "dots", "cluster", "distance"])

    id_type = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "vector", "dots").mapInArrow(
        update, f"vec_id {id_type}, vector array<long>, dots array<long>, cluster int, distance long")


def floored_means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, every component rounded down; empty clusters stay where they are."""
    sums = [F.sum(F.get("vector", F.lit(i))) for i in range(centroids.shape[1])]
    means = centroids.copy()
    for number, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        means[number] = [total // count for total in totals]
    return means


def cluster(vectors: DataFrame, column: str = "embedding", clusters: int = CLUSTERS, components: int = COMPONENTS,
            rounds: int = ROUNDS, scale: int = SCALE, seed: int = 3) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids by squared distance.

    The centroids start as the vectors whose ids hash lowest with ``seed`` and
    move to the mean of their vectors in each round. All numbers are whole.
    Vectors that are null, of another length, or hold a null or non-finite
    component are left out; if fewer remain than clusters, each is a centroid.
    Repeated rows count as often as they occur, and an empty table gives no rows.
    Components so large that a distance would not fit a long stop the job.

    Returns vec_id, cluster, distance (squared) and centroid, the final one.
    """
    spark = vectors.sparkSession
    kept = written(in_whole_numbers(vectors, column, components, scale), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row["vector"] for row in kept.orderBy(order, "vector").limit(clusters).collect()]
    if not first:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                           F.col("vector").alias("centroid"))
    # Seen from centroids at the origin, all dot products are 0.
    centroids, following = np.zeros((len(first), components), dtype=np.int64), np.array(first, dtype=np.int64)
    state = kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(first)))
    for turn in range(rounds + 1):
        if turn and (following == centroids).all():
            break
        # Kept for speed: what a lost executor held is worked out again from the written vectors.
        before, state = state, reassign(state, following, following - centroids).persist()
        centroids = following
        if turn < rounds:
            following = floored_means(state, centroids)
            before.unpersist()
    final = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in row]) for row in centroids])
    assigned = written(state.select("vec_id", "cluster", "distance"), "clusters")
    state.unpersist()
    return assigned.withColumn("centroid", F.get(final, F.col("cluster")))


def clusters_of_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's cluster and squared distance, with the cluster's and all clusters' sums of distances."""
    assigned = cluster(spark.read.parquet(f"{location.rstrip('/')}/embeddings.parquet"))
    sums = assigned.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"),
        F.sha2(F.array_join(F.first("centroid"), ","), 256).alias("centroid_sha256"))
    # One row for each cluster.
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    return (assigned.join(F.broadcast(sums), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
