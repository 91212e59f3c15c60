"""Cluster vectors around centroids in exact whole numbers.

Each vector keeps its inner products with all centroids.  When centroids move, the products change by
the vector times the movement, so a turn multiplies only the components in which some centroid moved,
and the nearest centroid follows from the stored products.  Whole numbers make every sum exact: the
result depends neither on how rows are partitioned nor on a task that runs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.session import checkpoint_root

LARGEST = 1 << 19  # components from here on would overflow a squared distance
STATE = "vec_id {kind}, vector array<int>, products array<bigint>, cluster int, distance bigint"


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def _moved(vectors: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The state of each vector after the centroids moved from ``old`` to ``new``."""
    by = new - old
    changed = np.flatnonzero(by.any(0))  # components in which a centroid moved
    squares, (count, size) = (new ** 2).sum(1), new.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch["vector"], size).astype(np.int64)
                products = _rows(batch["products"], count) + rows[:, changed] @ by[:, changed].T
                apart = squares - 2 * products
                nearest = apart.argmin(1)  # the first of equals
                distance = apart[np.arange(len(rows)), nearest] + (rows ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], _lists(products, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)],
                    names=["vec_id", "vector", "products", "cluster", "distance"])

    return vectors.select("vec_id", "vector", "products").mapInArrow(
        update, STATE.format(kind=vectors.schema["vec_id"].dataType.simpleString()))


def cluster(vectors: DataFrame, count: int = 40, turns: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of each vector, and the centroids.

    Vectors have ``size`` components, none NULL, infinite or not a number, and take part as
    ``floor(scale * x)``; others, and those with a component of 2**19 or more, are left out.  The first
    centroids are the vectors whose ids have the smallest hashes (equal ids: by components).  A turn
    assigns every vector to its nearest centroid, the smaller number among equals, and moves each
    centroid to the floor of its vectors' mean; one without vectors stays.  Equal rows count each.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    sound = vectors.where(F.size("embedding") == size).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("x")).where(
        F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)))
    whole = sound.select("vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("int")).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(count).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)
    if not len(first):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    state = whole.withColumn("products", F.array_repeat(F.lit(0).cast("bigint"), len(first)))
    state = _moved(state, np.zeros_like(centroids), centroids).checkpoint()
    for _ in range(turns):
        sums = [F.sum(F.get("vector", F.lit(i)).cast("bigint")).alias(f"_{i}") for i in range(size)]
        moved = centroids.copy()
        for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # a row a centroid
            moved[row.cluster] = [row[f"_{i}"] // row.n for i in range(size)]
        if (moved == centroids).all():
            break
        state, centroids = _moved(state, centroids, moved).checkpoint(), moved
    return state.select("vec_id", "cluster", "distance"), centroids


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters after 5 turns: vec_id, cluster, distance,
    cluster_inertia, inertia and the SHA-256 of the cluster's centroid."""
    placed, centroids = cluster(table(spark, root, "embeddings").select("vec_id", "embedding"))
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # a row a cluster
    facts = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
