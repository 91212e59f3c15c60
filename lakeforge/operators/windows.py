"""Ordered window functions that do not gather a whole key into one task.

``Window.partitionBy(key)`` sends every row of a key to one task; a key holding a third of the
data then sorts in a single straggler.  :func:`distributed_lag` range-partitions on
(key, order) instead, so a hot key is spread over consecutive partitions, computes ``lag`` inside
each partition and repairs each partition's first row of a key from the previous partition's last
value, looked up in a table bounded by (partitions x keys per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.columns import col
from lakeforge.session import checkpoint_root


def distributed_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = the previous row's ``value`` within each key by ascending ``order``
    (NULL for a key's first row); ``order`` should be unique within a key."""
    checkpoint_root(df.sparkSession)
    sort = [col(k).asc_nulls_first() for k in keys] + [col(o).asc_nulls_first() for o in order]
    ranged = df.repartitionByRange(*sort).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_pid", *[col(k) for k in keys]).orderBy(*[col(o).asc_nulls_first() for o in order])
    rows = (ranged.withColumn("_lag", F.lag(col(value)).over(local))
            .withColumn("_rn", F.row_number().over(local)))
    last = ranged.groupBy("_pid", *[col(k) for k in keys]).agg(
        F.max_by(col(value), F.struct(*[col(o) for o in order])).alias("_last"))
    prev = last.withColumn("_prev", F.lag("_last").over(Window.partitionBy(*[col(k) for k in keys]).orderBy("_pid")))
    joined = rows.join(prev.select("_pid", *keys, "_prev"),
                       [F.col("_pid") == prev["_pid"]] if not keys else ["_pid", *keys], "left")
    out = F.when(F.col("_rn") == 1, F.col("_prev")).otherwise(F.col("_lag"))
    return joined.select(*[col(c) for c in df.columns], out.alias(name))
