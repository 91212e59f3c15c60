"""Frame-level wrappers of the column functions: dates, money, tags, nested data and arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.columns import col
from lakeforge.functions import arrays, dates, finance, nested, tags


def parse_dates(df: DataFrame, columns: Sequence[str], fmt: str = dates.DAY_FIRST) -> DataFrame:
    """Parse text dates in place; invalid text is NULL and absent columns are skipped."""
    present = set(df.columns)
    return df.select(*[dates.parse_date(c, fmt).alias(c) if c in columns and c in present else col(c)
                       for c in df.columns])


def decade_bucket(df: DataFrame, year: str, width: int = 10, origin: int = 0, name: str = "decade") -> DataFrame:
    return df.withColumn(name, dates.bucket_start(year, width, origin))


def financial_metrics(df: DataFrame, revenue: str = "revenue", budget: str = "budget",
                      runtime: str = "runtime_minutes", votes: str = "votes") -> DataFrame:
    """Profit, ROI (NULL at zero budget) and profit and votes per minute (NULL unless runtime > 0)."""
    p = finance.profit(revenue, budget)
    return df.select("*", p.alias("profit"), finance.roi(revenue, budget).alias("roi"),
                     finance.per_minute(p, runtime).alias("profit_per_minute"),
                     finance.per_minute(votes, runtime).alias("votes_per_minute"))


def split_tags(df: DataFrame, column: str, name: str = "tags", explode: bool = False) -> DataFrame:
    t = tags.split_tags(column)
    return df.select("*", (F.explode(t) if explode else t).alias(name))


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift (nested) struct fields to top-level columns; arrays stay intact."""
    return df.select(*nested.flatten_struct_columns(df, sep))


def explode_nested(df: DataFrame, arrays_: Sequence[str], keep_empty: bool = True, sep: str = "_") -> DataFrame:
    """One row per combination of the elements of several array columns, struct fields lifted.

    ``keep_empty`` keeps rows whose list is NULL or empty (one NULL element) instead of dropping them."""
    explode = F.explode_outer if keep_empty else F.explode
    out = df
    for a in arrays_:
        out = out.select(*[col(c) for c in out.columns if c != a], explode(col(a)).alias(a))
    return flatten_structs(out, sep)


def json_project(df: DataFrame, payload: str, schema: T.StructType, list_defaults: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON text column through a declared schema (fields outside it are pruned); absent
    lists become ``[]``."""
    parsed = df.select("*", F.from_json(col(payload), schema).alias("_j")).select(
        *[col(c) for c in df.columns if c != payload], "_j.*")
    for name in list_defaults:
        element = schema[name].dataType.elementType.simpleString()
        parsed = parsed.withColumn(name, nested.array_or_empty(name, element))
    return parsed


def top_scores_mean(df: DataFrame, column: str, n: int = 3) -> DataFrame:
    """Each row's ``n`` highest scores and their sum / n, even when fewer exist."""
    top = arrays.top_values(column, n)
    return df.select("*", top.alias("top_scores"), arrays.sum_over(top, n).alias("top_scores_mean"))


def map_filter_sum(df: DataFrame, column: str, fn, where, sep: str = ",", name: str = "total") -> DataFrame:
    """Parse a packed number list, map, filter and sum its elements."""
    nums = F.transform(F.split(col(column), sep), lambda x: F.trim(x).try_cast("bigint"))
    return df.withColumn(name, arrays.map_filter_sum(nums, fn, where))


def zip_to_rows(df: DataFrame, arrays_: Sequence[str], index: str = "index") -> DataFrame:
    """Align parallel lists into rows with a zero-based index."""
    keep = [col(c) for c in df.columns if c not in arrays_]
    z = df.select(*keep, F.posexplode(F.arrays_zip(*[col(a) for a in arrays_])).alias(index, "_z"))
    return z.select(*keep, index, *[F.col(f"_z.{a}").alias(a) for a in arrays_])


def distinct_map_values(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    return df.select(F.explode(arrays.distinct_map_values(column)).alias(name)).distinct()


def flag_common(df: DataFrame, value: str, share: str, name: str = "common") -> DataFrame:
    """Flag rows whose value's share exceeds the plain mean of the distinct values' shares."""
    from lakeforge.operators.aggregates import common_values
    return df.join(common_values(df, value, share).withColumn(name, F.lit(True)), [value], "left") \
        .withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def sample_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, NULLs, mean, sample deviation, extremes and exact quartiles per numeric column."""
    from lakeforge.operators.quantiles import grouped_with_quantiles
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), col(c).cast("double").alias("v"))
                                         for c in columns])).alias("_s")).select("_s.*")
    aggs = [F.count("v").alias("n"), (F.count(F.lit(1)) - F.count("v")).alias("nulls"), F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max")]
    return grouped_with_quantiles(long, ["measure"], aggs, {"p25": ("v", 0.25), "p50": ("v", 0.5),
                                                            "p75": ("v", 0.75)})


def dependents_of_lowest(facts: DataFrame, deps: DataFrame, key: str, amount, where=None) -> DataFrame:
    """Dependents of the key with the lowest total among keys having both facts and dependents.

    Totals are aggregated before the dependents are joined, so they are never multiplied."""
    src = facts.where(where) if where is not None else facts
    totals = src.groupBy(col(key)).agg(F.sum(amount).alias("total")).join(deps.select(col(key)), [key], "left_semi")
    chosen = totals.orderBy(F.col("total"), col(key)).limit(1)
    return deps.join(F.broadcast(chosen), [key], "inner")  # one row

