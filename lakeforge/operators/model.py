"""Dimensional modelling: entities, dimensions, facts, key resolution and bridges.

Dimensions get dense keys through :func:`lakeforge.operators.keys.surrogate_keys`; facts swap
natural keys for surrogate keys with null-safe left joins on unique dimension keys, so a fact row
never multiplies and a NULL natural key still finds its (NULL-valued) dimension row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.columns import col, quote
from lakeforge.operators.keys import surrogate_keys


def normalize_entities(wide: DataFrame, entities: Mapping[str, tuple[str, Sequence[str]]]) -> dict[str, DataFrame]:
    """Split a wide table into one table per entity ``{name: (key, attributes)}``, one row per key
    (a key with conflicting attributes keeps its smallest tuple)."""
    out = {}
    for name, (key, attrs) in entities.items():
        if attrs:
            out[name] = (wide.groupBy(col(key)).agg(F.min(F.struct(*[col(a) for a in attrs])).alias("_a"))
                         .select(col(key), "_a.*"))
        else:
            out[name] = wide.select(col(key)).distinct()
    return out


def star_views(tables: Mapping[str, DataFrame], spec: Mapping[str, tuple[str, Sequence[str]]]) -> list[str]:
    """Register one temporary view per ``{view: (table, columns)}`` (a fact view and its
    dimension views over normalised tables); returns the view names."""
    for view, (source, columns) in spec.items():
        tables[source].select(*[col(c) for c in columns]).createOrReplaceTempView(view)
    return list(spec)


def build_dimension(df: DataFrame, columns: Sequence[str], key: str, drop_null: bool = False) -> DataFrame:
    """Distinct attribute tuples with a dense key in tuple order (NULL first)."""
    d = df.select(*[col(c) for c in columns])
    if drop_null:
        d = d.where(F.greatest(*[col(c).isNotNull() for c in columns]) if len(columns) > 1 else col(columns[0]).isNotNull())
    return surrogate_keys(d.distinct(), list(columns), key).select(key, *[col(c) for c in columns])


def counted_dimension(df: DataFrame, columns: Sequence[str], entity: str, key: str, name: str = "count") -> DataFrame:
    """Dimension tuples with the number of distinct ``entity`` values each holds (never row counts)."""
    d = (df.where(F.greatest(*[col(c).isNotNull() for c in columns]) if len(columns) > 1 else col(columns[0]).isNotNull())
         .groupBy(*[col(c) for c in columns]).agg(F.count_distinct(col(entity)).alias(name)))
    return surrogate_keys(d, list(columns), key)


def build_fact(df: DataFrame, key: str, measures: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """Add derived measures in one select and a dense fact key in ``order``."""
    return surrogate_keys(df.select("*", *[expr.alias(n) for n, expr in measures.items()]), list(order), key)


def resolve_keys(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, Sequence[str]]], drop_natural: bool = True) -> DataFrame:
    """Swap natural keys for surrogate keys: ``{key_column: (dimension, natural columns)}``.

    Null-safe left joins on the dimension's (unique) natural key; no match gives a NULL key."""
    out = fact
    for key, (dim, natural) in dims.items():
        d = dim.select(col(key), *[col(c).alias(f"_n_{c}") for c in natural])
        cond = None
        for c in natural:
            t = out[quote(c)].eqNullSafe(d[f"_n_{c}"])
            cond = t if cond is None else cond & t
        out = out.join(d, cond, "left").drop(*[f"_n_{c}" for c in natural])
        if drop_natural:
            out = out.drop(*natural)
    return out


def build_bridge(pairs: DataFrame, fact: DataFrame, dim: DataFrame, fact_key: str, natural: str, member: str,
                 dim_key: str) -> DataFrame:
    """Distinct (fact key, member key) pairs for a many-valued attribute.

    ``pairs`` has the fact's natural key ``natural`` and one member per row; NULL members drop out,
    facts without members have no bridge rows."""
    p = pairs.where(col(member).isNotNull()).select(col(natural), col(member)).distinct()
    keyed = p.join(fact.select(col(natural), col(fact_key)), [natural], "inner")
    return keyed.join(dim.select(col(member), col(dim_key)), [member], "inner").select(fact_key, dim_key).distinct()
