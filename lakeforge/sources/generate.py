"""Synthetic rows drawn with replacement from a pool, reproducible from a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.keys import surrogate_keys


def generate_rows(spark: SparkSession, pool: DataFrame, value: str, n: int, seed: int,
                  id_name: str = "row_id", partitions: int | None = None) -> DataFrame:
    """``n`` rows (ids 1..n), each with a value drawn uniformly with replacement from ``pool``.

    The pool is numbered densely (distributed), each row hashes (seed, id) to a pool index, and
    the index is resolved with an equi-join; the pool is never collected to the driver, and the
    join stays a shuffle join unless adaptive execution measures the pool as small.
    """
    numbered = surrogate_keys(pool.select(value).distinct(), [value], "_idx")
    size = numbered.agg(F.max("_idx")).scalar()
    ids = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias(id_name))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("pool"), F.col(id_name)), size) + 1
    return ids.select(id_name, draw.alias("_idx")).join(numbered, "_idx", "inner").select(id_name, value)
