"""Money and rating measures of a film."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col


def profit(revenue="revenue", budget="budget") -> Column:
    return col(revenue) - col(budget)


def roi(revenue="revenue", budget="budget") -> Column:
    """(revenue - budget) / budget as a ratio; NULL when the budget is 0 or unknown."""
    return F.try_divide((col(revenue) - col(budget)).cast("double"), col(budget).cast("double"))


def per_minute(value: str | Column, runtime="runtime_minutes") -> Column:
    """value / runtime, NULL unless the runtime is above 0."""
    r = col(runtime)
    return F.when(r > 0, col(value).cast("double") / r.cast("double"))
