"""Compare the rows of a bucket with each other without gathering a large bucket in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT, RIGHT, BOTH = 1, 2, 3


def spread(rows: DataFrame, key: str, spot: Column, lefts: Column, rights: Column, is_left: Column, size: int) -> DataFrame:
    """Deal ``rows`` to cells ``(key, _i, _j)`` so that every left row meets every row of its bucket.

    ``lefts`` and ``rights`` are the bucket's numbers of left rows and of all rows.  A bucket of up to
    ``size`` rows is one cell, in which a row appears once (``_side`` 3 if it is a left row, else 2).
    A larger one becomes a grid: each row is sent along its line, so no cell holds much more than twice
    ``size`` rows, whatever the bucket holds.
    """
    across = F.greatest(F.lit(1), F.ceil(lefts / size)).cast("int")
    down = F.greatest(F.lit(1), F.ceil(rights / size)).cast("int")
    i, j = F.pmod(spot, across).cast("int"), F.pmod(spot, down).cast("int")

    def cell(i: Column, j: Column, side: Column) -> Column:
        return F.struct(i.alias("_i"), j.alias("_j"), side.alias("_side"))

    one = F.array(cell(F.lit(0), F.lit(0), F.when(is_left, BOTH).otherwise(RIGHT)))
    right = F.transform(F.sequence(F.lit(0), across - 1), lambda a: cell(a, j, F.lit(RIGHT)))
    left = F.transform(F.sequence(F.lit(0), down - 1), lambda b: cell(i, b, F.lit(LEFT)))
    grid = F.when(is_left, F.concat(left, right)).otherwise(right)
    dealt = rows.withColumn("_cell", F.explode(F.when((across == 1) & (down == 1), one).otherwise(grid)))
    return (dealt.select("*", "_cell.*").drop("_cell").repartition(key, "_i", "_j").sortWithinPartitions(key, "_i", "_j"))


def cells(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each cell of a sorted partition, one cell at a time; single rows are left out."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        marks = [batch[c].to_numpy() for c in (key, "_i", "_j")]
        edges = np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks], axis=0)) + 1 if len(batch) else np.zeros(0, int)
        starts = np.r_[0, edges]
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 1:
                yield batch.iloc[a:b]
        rest = batch.iloc[starts[-1]:]
    if rest is not None and len(rest) > 1:
        yield rest
