"""Nested data: struct lifting, array cleanup and JSON projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.columns import col, quote


def empty_array_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.size(x) > 0, x)


def flatten_struct_columns(df: DataFrame, sep: str = "_") -> list[Column]:
    """Select list that lifts (nested) struct fields to top-level columns; arrays stay intact."""
    out: list[Column] = []

    def walk(prefix: list[str], dtype, path: Column):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, path.getField(f.name))
        else:
            out.append(path.alias(sep.join(prefix)))

    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            walk([f.name], f.dataType, F.col(quote(f.name)))
        else:
            out.append(F.col(quote(f.name)))
    return out


def array_or_empty(c: str | Column, element_type: str) -> Column:
    """Absent lists become ``[]`` of the given element type."""
    return F.coalesce(col(c), F.array().cast(f"array<{element_type}>"))
