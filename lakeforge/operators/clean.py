"""Projections, filters and cleaning (every rewrite is one ``select`` so plans stay flat)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.columns import col, string_columns
from lakeforge.functions import dates, text
from lakeforge.functions.nested import empty_array_to_null as _empty_to_null


def _rewrite(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(*[exprs[f].alias(f) if f in exprs else col(f) for f in df.columns])


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str], suffix: str = "") -> DataFrame:
    """Keep and rename columns in one select; ``suffix`` tags every output name (before a join)."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else [(c, c) for c in mapping]
    return df.select(*[col(src).alias(dst + suffix) for src, dst in pairs])


def filter_compare(df: DataFrame, condition: Column) -> DataFrame:
    return df.where(condition)


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Inclusive range on both ends."""
    return df.where(col(column).between(low, high))


def filter_membership(df: DataFrame, column: str, values: Iterable, negate: bool = False) -> DataFrame:
    """``IN`` / ``NOT IN``; a NULL value passes neither."""
    cond = col(column).isin(list(values))
    return df.where(col(column).isNotNull() & (~cond if negate else cond))


def filter_like_any(df: DataFrame, column: str, terms: Iterable[str]) -> DataFrame:
    return df.where(text.contains_any(column, list(terms)))


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c).isNotNull()
    return df.where(cond)


def filter_array_overlap(df: DataFrame, column: str, wanted: Iterable[str]) -> DataFrame:
    """Rows whose list ``column`` shares an element with ``wanted``; none if there is nothing wanted."""
    values = F.array(*[F.lit(w) for w in wanted]).cast(df.schema[column].dataType)
    return df.where(F.coalesce(F.arrays_overlap(col(column), values), F.lit(False)))


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """'' becomes NULL in every (or the given) string column."""
    targets = set(columns) if columns is not None else set(string_columns(df))
    return _rewrite(df, {c: text.blank_to_null(c) for c in targets})


def sentinel_to_null(df: DataFrame, columns: Iterable[str], values=(), regex: str | None = None) -> DataFrame:
    return _rewrite(df, {c: text.sentinel_to_null(c, values, regex) for c in columns})


def zero_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return _rewrite(df, {c: F.nullif(col(c), F.lit(0)) for c in columns})


def empty_array_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return _rewrite(df, {c: _empty_to_null(c) for c in columns})


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return _rewrite(df, {c: F.coalesce(col(c), F.lit(v)) for c, v in defaults.items()})


def normalize_text(df: DataFrame, columns: Iterable[str], case: str | None = None, unicode: bool = False) -> DataFrame:
    return _rewrite(df, {c: text.normalize_text(c, case, unicode) for c in columns})


def repair_shifted_rows(df: DataFrame, where: Column, columns: Sequence[str], gap: str) -> DataFrame:
    """Rows matching ``where`` lost the cell ``gap``: it becomes NULL and every later column in
    ``columns`` takes the value of the column before it (the last cell's value moves out)."""
    i = list(columns).index(gap)
    exprs = {gap: F.when(where, F.lit(None).cast(df.schema[gap].dataType)).otherwise(col(gap))}
    for j in range(i + 1, len(columns)):
        exprs[columns[j]] = F.when(where, col(columns[j - 1])).otherwise(col(columns[j]))
    return _rewrite(df, exprs)


def map_codes(df: DataFrame, column: str, mapping: Mapping, output: str, default=None) -> DataFrame:
    """Code to label through a literal map; unknown codes get ``default`` (NULL by default)."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    out = F.try_element_at(m, col(column))
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return df.withColumn(output, out)


def band_values(df: DataFrame, column: str, bands, output: str, default) -> DataFrame:
    return df.withColumn(output, dates.band(column, bands, default))


def seeded_choice(key: Column, salt: str, seed: int, options: Sequence) -> Column:
    """Uniform pick from ``options`` from the hash of (seed, salt, key): independent per salt."""
    idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(len(options)))
    return F.element_at(F.array(*[F.lit(o) for o in options]), (idx + 1).cast("int"))


def seeded_int(key: Column, salt: str, seed: int, low: int, high: int) -> Column:
    """Uniform integer in [low, high] from the hash of (seed, salt, key)."""
    span = high - low + 1
    return (F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(span))).cast("int")


def seeded_attributes(df: DataFrame, key: str, specs: Mapping[str, Sequence | tuple[int, int]], seed: int) -> DataFrame:
    """Add one independent uniform column per spec: a list of options or an inclusive (low, high)."""
    out = []
    for name, spec in specs.items():
        if isinstance(spec, tuple) and len(spec) == 2 and all(isinstance(x, int) for x in spec):
            out.append(seeded_int(col(key), name, seed, spec[0], spec[1]).alias(name))
        else:
            out.append(seeded_choice(col(key), name, seed, list(spec)).alias(name))
    return df.select("*", *out)


def dedupe_names(names: Sequence[str]) -> list[str]:
    """Repeated header names get suffixes that no other name has: ``x``, ``x_1``, ``x_2``."""
    taken, out = set(names), []
    for n in names:
        new, k = n, 0
        while new in out or (k and new in taken):
            k += 1
            new = f"{n}_{k}"
        out.append(new)
    return out


