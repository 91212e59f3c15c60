"""Data-quality checks: incomplete rows, count expectations, key loss, constraints, rollups, fan-out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.columns import col


def incomplete_rows(df: DataFrame, column: str, allow: Iterable = (), key: str | None = None) -> DataFrame:
    """Rows whose ``column`` is NULL, minus reviewed exceptions listed by ``key``."""
    out = df.where(col(column).isNull())
    allow = list(allow)
    if allow and key:
        out = out.where(~col(key).isin(allow))
    return out


def expect_counts(df: DataFrame, key: str, rows: int, keys: int) -> DataFrame:
    """Expected against actual row and distinct-key counts, with a pass flag."""
    return df.agg(F.lit(rows).cast("bigint").alias("expected_rows"), F.count(F.lit(1)).alias("actual_rows"),
                  F.lit(keys).cast("bigint").alias("expected_keys"),
                  F.count_distinct(col(key)).alias("actual_keys")).withColumn(
        "passed", (F.col("actual_rows") == F.col("expected_rows")) & (F.col("actual_keys") == F.col("expected_keys")))


def key_loss(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    return before.select(col(key)).distinct().join(after.select(col(key)).distinct(), [key], "left_anti")


@dataclass
class TableRules:
    """Primary key columns and foreign keys ``{column: (table, column)}`` of one table."""

    primary_key: Sequence[str]
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def check_constraints(tables: Mapping[str, DataFrame], spec: Mapping[str, TableRules]) -> DataFrame:
    """One row per (table, rule) with its violation count.

    ``primary_key`` counts key values that are NULL or repeated (each extra occurrence counts);
    ``fk_<column>`` counts non-NULL values absent from the referenced table (NULL is allowed).
    """
    parts = []
    for name, rules in spec.items():
        t = tables[name]
        pk = [col(c) for c in rules.primary_key]
        any_null = reduce(lambda a, b: a | b, [c.isNull() for c in pk])
        per_key = t.groupBy(*pk).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
        pk_v = per_key.agg(F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(F.col("_n") - 1)),
                                      F.lit(0)).alias("violations"))
        parts.append(pk_v.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                                 F.col("violations").cast("bigint")))
        for column, (ref_table, ref_col) in rules.foreign_keys.items():
            ref = tables[ref_table].select(col(ref_col).alias("_ref")).distinct()
            missing = (t.where(col(column).isNotNull()).select(col(column).alias("_ref"))
                       .join(ref, "_ref", "left_anti").agg(F.count(F.lit(1)).alias("violations")))
            parts.append(missing.select(F.lit(name).alias("table_name"), F.lit(f"fk_{column}").alias("rule"),
                                        F.col("violations").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def galaxy_constraints() -> dict[str, TableRules]:
    """Keys of the twelve Refined film tables."""
    return {
        "fact_film": TableRules(["film_key"], {"franchise_key": ("dim_franchise", "franchise_key"),
                                               "details_key": ("dim_details", "details_key"),
                                               "language_key": ("dim_language", "language_key")}),
        "dim_artist": TableRules(["artist_key"]),
        "dim_franchise": TableRules(["franchise_key"]),
        "dim_details": TableRules(["details_key"]),
        "dim_genre": TableRules(["genre_key"]),
        "dim_language": TableRules(["language_key"]),
        "dim_country": TableRules(["country_key"]),
        "dim_company": TableRules(["company_key"]),
        "bridge_film_artist": TableRules(["film_key", "artist_key"], {"film_key": ("fact_film", "film_key"),
                                                                      "artist_key": ("dim_artist", "artist_key")}),
        "bridge_film_genre": TableRules(["film_key", "genre_key"], {"film_key": ("fact_film", "film_key"),
                                                                    "genre_key": ("dim_genre", "genre_key")}),
        "bridge_film_country": TableRules(["film_key", "country_key"],
                                          {"film_key": ("fact_film", "film_key"),
                                           "country_key": ("dim_country", "country_key")}),
        "bridge_film_company": TableRules(["film_key", "company_key"],
                                          {"film_key": ("fact_film", "film_key"),
                                           "company_key": ("dim_company", "company_key")}),
    }


def file_counts(df: DataFrame, category: str, file: str, name: str = "records") -> DataFrame:
    """Rows per (category, file), per category and overall in one rollup; ``level`` is the
    grouping id (0 detail, 1 category subtotal, 3 grand total), so a NULL category stays distinct."""
    # the grand total comes from a global aggregate, which yields its row even for empty input
    # (a rollup's empty grouping set yields nothing when there are no rows)
    detail = (df.rollup(col(category), col(file))
              .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias(name))
              .where(F.col("level") < 3).select(col(category), col(file), "level", name))
    total = df.agg(F.count(F.lit(1)).alias(name)).select(
        F.lit(None).cast(df.schema[category].dataType).alias(category),
        F.lit(None).cast(df.schema[file].dataType).alias(file), F.lit(3).alias("level"), name)
    return detail.unionByName(total)


def fanout_audit(exploded: DataFrame, key: str, measure: str) -> DataFrame:
    """Rows against distinct keys, and the summed measure against its one-row-per-key total."""
    per_key = exploded.groupBy(col(key)).agg(F.count(F.lit(1)).alias("_rows"), F.max(col(measure)).alias("_m"))
    return per_key.agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"),
                       F.sum(F.col("_m") * F.col("_rows")).alias("inflated_total"),
                       F.sum("_m").alias("true_total"))
