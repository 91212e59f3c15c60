"""Column-name helpers.

Names may hold spaces, dots, accents, '%' or '#', so every generic operator resolves the names it
is given through :func:`col`, which quotes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str | Column) -> Column:
    """A column reference that treats ``name`` literally (no dotted-path parsing)."""
    if isinstance(name, Column):
        return name
    return F.col(quote(name))


def cols(names: Iterable[str | Column]) -> list[Column]:
    return [col(n) for n in names]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def null_safe_on(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    """Join condition that matches NULL keys with NULL keys."""
    cond = None
    for k in keys:
        term = left[quote(k)].eqNullSafe(right[quote(k)])
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def table(spark, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
