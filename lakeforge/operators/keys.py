"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are range-partitioned
on the natural key, sorted within each partition and materialised with a reliable checkpoint
(range bounds are sampled, so the partitioning must be fixed before it is used twice).  On the
checkpointed scan ``monotonically_increasing_id()`` holds the partition index in its upper bits and
the row's position within the partition in its lower 33 bits, so every row knows its local rank
without another shuffle; a table with one row per partition supplies the cumulative offsets.  It is
bounded by the partition count, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.columns import col
from lakeforge.session import checkpoint_root


def _sort_orders(order: Sequence[str], descending: Sequence[str] = ()):
    out = []
    for c in order:
        out.append(col(c).desc_nulls_last() if c in descending else col(c).asc_nulls_first())
    return out


def surrogate_keys(df: DataFrame, order: Sequence[str], name: str,
                   descending: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ascending, NULL first unless listed in ``descending``).

    ``order`` should be unique per row; ties get distinct but arbitrary keys.
    """
    checkpoint_root(df.sparkSession)
    orders = _sort_orders(order, descending)
    ranged = df.repartitionByRange(partitions, *orders) if partitions else df.repartitionByRange(*orders)
    ranged = ranged.sortWithinPartitions(*orders).checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    located = ranged.select("*", F.shiftright(mono, 33).alias("_pid"),
                            mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (located.join(F.broadcast(offsets), "_pid")
            .select((F.col("_pos") + F.col("_off") + 1).cast("bigint").alias(name),
                    *[col(c) for c in df.columns]))


def row_numbers_small(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Global ``row_number`` for inputs known to be tiny (a handful of rows, e.g. a top-k result)."""
    w = Window.orderBy(*_sort_orders(order))
    return df.select(F.row_number().over(w).cast("bigint").alias(name), *[col(c) for c in df.columns])
