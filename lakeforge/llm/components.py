"""Connected components of links by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root

FEW = 1_000_000  # links that one task settles by itself: 16 MB


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ends of the links ``a, b`` and the smallest end that each one reaches."""
    ends, flat = np.unique(np.r_[a, b], return_inverse=True)
    a, b, root = flat[:len(a)], flat[len(a):], np.arange(len(ends))
    while len(a):
        low, last = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, root[a], low)  # whole trees move with their roots
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == last).all():
            break
    return ends, ends[root]


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    yield pa.RecordBatch.from_arrays(list(map(pa.array, smallest_linked(rows["a"].to_numpy(), rows["b"].to_numpy()))), names=["node", "root"])


def connected_components(links: DataFrame, few: int = FEW) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a, b``, whole numbers); the component is its
    smallest node.

    Each turn moves every node to the smallest neighbour of its smallest neighbour and rewrites the
    links between what is left.  Their number falls geometrically if nodes are hashes; along a chain
    numbered in order it falls slowly.  Once at most ``few`` links are left, one task settles them.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    while True:
        last = edges.limit(few + 1).count() <= few
        if last:
            hop = edges.coalesce(1).mapInArrow(_settled, "node bigint, root bigint").checkpoint()
        else:
            ends = edges.union(edges.select("b", "a"))
            near = ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("next"))
            hop = near.join(near.select(F.col("node").alias("next"), F.col("next").alias("root")), "next").select("node", "root").checkpoint()
        if labels is None:
            labels = hop.withColumnRenamed("root", "component")
        else:
            labels = (join_measured(labels, hop.withColumnRenamed("node", "component"), "component", "left")
                      .select("node", F.coalesce("root", "component").alias("component"))).checkpoint()
        if last:
            return labels
        edges = (edges.join(hop.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
                 .join(hop.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
                 .where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .distinct().checkpoint())
