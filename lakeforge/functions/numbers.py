"""Parsing of numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col

PLAIN_INTEGER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_int(c: str | Column, type_: str = "int") -> Column:
    """Cast text made only of digits (optional sign); anything else, or overflow, is NULL."""
    x = col(c)
    return F.when(x.rlike(PLAIN_INTEGER), x.try_cast(type_))


def plain_double(c: str | Column) -> Column:
    """Cast a plain decimal number ('7.5'); '7,5', 'N', 'NaN' or '' give NULL."""
    x = col(c)
    return F.when(x.rlike(PLAIN_DECIMAL), x.try_cast("double"))


def parse_number(c: str | Column, strip: str = "", type_: str = "double", default=None) -> Column:
    """Remove decoration characters (such as '$', ',' and '+'), then cast; failures get ``default``."""
    x = col(c)
    if strip:
        x = F.translate(x, strip, "")
    if type_ in ("int", "bigint", "smallint"):
        out = F.when(x.rlike(PLAIN_INTEGER), x.try_cast(type_))
    else:
        out = F.when(x.rlike(PLAIN_DECIMAL), x.try_cast(type_))
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast(type_))
    return out


def round_half_up(c: str | Column, scale: int) -> Column:
    """Spark's ``round`` rounds halves away from zero (HALF_UP) for doubles and decimals."""
    return F.round(col(c), scale)
