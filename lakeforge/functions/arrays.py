"""Array and map expressions (higher-order functions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col


def top_values(c: str | Column, n: int = 3) -> Column:
    """The ``n`` largest elements, descending (repeats kept)."""
    return F.slice(F.sort_array(col(c), asc=False), 1, n)


def sum_over(c: str | Column, divisor: float | None = None) -> Column:
    """Sum of the elements as a double, optionally divided by a fixed number."""
    total = F.aggregate(col(c), F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
    return total / F.lit(float(divisor)) if divisor else total


def map_filter_sum(c: str | Column, fn, where) -> Column:
    """Map each element, keep those matching ``where``, and sum them."""
    mapped = F.filter(F.transform(col(c), fn), where)
    return F.aggregate(mapped, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def distinct_map_values(c: str | Column) -> Column:
    return F.array_distinct(F.map_values(col(c)))
