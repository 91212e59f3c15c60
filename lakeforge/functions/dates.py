"""Date parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col

DAY_FIRST = "d/M/yyyy"


def parse_date(c: str | Column, fmt: str = DAY_FIRST) -> Column:
    """Text to date; invalid text ('00/00/0000', '31/02/2023') is NULL instead of an error."""
    return F.try_to_date(col(c), fmt)


def age_years(start: str | Column, end: str | Column) -> Column:
    """Whole years as floor(days / 365), not calendar age."""
    return F.floor(F.datediff(col(end), col(start)) / F.lit(365)).cast("int")


def bucket_start(year: str | Column, width: int = 10, origin: int = 0) -> Column:
    """Start year of the ``width``-year bucket containing ``year``."""
    y = col(year)
    return (F.floor((y - F.lit(origin)) / F.lit(width)) * F.lit(width) + F.lit(origin)).cast("int")


def band(c: str | Column, bands, default) -> Column:
    """Label by inclusive ranges ``[(low, high, label), ...]``; anything else, NULL too, is ``default``."""
    x = col(c)
    out = None
    for low, high, label in bands:
        cond = x.between(low, high) if low is not None and high is not None else (
            x >= low if low is not None else x <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)
