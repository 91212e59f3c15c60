"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeforge.columns import col


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicates (NULLs compare equal), over all or the given columns."""
    return (df.select(*[col(c) for c in columns]) if columns else df).distinct()


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)
