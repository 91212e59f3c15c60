"""Content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.columns import col


def sha1_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes; NULL stays NULL."""
    return F.sha1(F.encode(col(c), "UTF-8"))
