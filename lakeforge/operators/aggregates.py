"""Aggregations.  All of them are partial-aggregatable (map-side combine before the shuffle)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.columns import col
from lakeforge.functions import text
from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root


def row_count(df: DataFrame, where: Column | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    if where is not None:
        aggs.append(F.count_if(where).alias("matching"))
    return df.agg(*aggs)


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Exact number of distinct values, a NULL counted once."""
    return df.select(col(column)).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def group_totals(df: DataFrame, keys: Sequence[str], amount: str | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    if amount:
        aggs.append(F.sum(col(amount)).alias("total"))
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def group_average(df: DataFrame, keys: Sequence[str], expr: Column, scale: int, name: str = "mean") -> DataFrame:
    return df.groupBy(*[col(k) for k in keys]).agg(F.round(F.avg(expr), scale).alias(name))


def group_stats(df: DataFrame, keys: Sequence[str], column: str, scale: int = 2) -> DataFrame:
    """Row count (NULL values included), max, min and rounded mean."""
    c = col(column)
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"), F.max(c).alias("max"), F.min(c).alias("min"),
        F.round(F.avg(c), scale).alias("mean"))


def commission(sales: DataFrame, sellers: DataFrame, on: str, amount: Column, rate: str, scale: int = 2) -> DataFrame:
    """Sum per seller, joined to the seller's percentage rate: round(total * rate / 100, scale)."""
    totals = sales.groupBy(col(on)).agg(F.sum(amount).alias("total"))
    return totals.join(sellers, [on], "inner").withColumn(
        "commission", F.round(F.col("total") * col(rate) / F.lit(100), scale))


def value_counts(df: DataFrame, column: str, normalize: bool = False, scale: int = 2) -> DataFrame:
    """Frequency (or percentage) of non-NULL values, count descending then value."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column)).agg(F.count(F.lit(1)).alias("n"))
    if normalize:
        total = F.sum("n").over(Window.partitionBy())
        counts = counts.withColumn("pct", F.round(F.col("n") * 100.0 / total, scale))
    return counts.orderBy(F.col("n").desc(), col(column))


def attach_share(df: DataFrame, column: str, name: str, scale: int = 2) -> DataFrame:
    """Each row gets its value's share of *all* rows (percent, rounded); a NULL value gets NULL.  The shares
    are counted and broadcast, so the rows of a frequent value stay where they are read."""
    checkpoint_root(df.sparkSession)
    total = df.agg(F.count(F.lit(1))).scalar()
    freq = (df.where(col(column).isNotNull()).groupBy(col(column)).agg(F.count(F.lit(1)).alias("_cnt"))
            .select(col(column), F.round(F.col("_cnt") * 100.0 / total, scale).alias(name)).checkpoint())
    return join_measured(df, freq, [column], "left")


def common_values(shares: DataFrame, value: str, share: str) -> DataFrame:
    """Distinct values whose share exceeds the plain mean of the distinct values' shares."""
    per_value = shares.where(col(value).isNotNull()).select(col(value), col(share)).distinct()
    mean = per_value.agg(F.avg(col(share))).scalar()
    return per_value.where(col(share) > mean).select(col(value))


def collapse_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key; each column takes its value from the first row (by ``order``) where it is not NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    o = F.struct(*[col(c) for c in order])
    return df.groupBy(*[col(k) for k in keys]).agg(
        *[F.min_by(col(c), F.when(col(c).isNotNull(), o)).alias(c) for c in columns])


def merge_sets(df: DataFrame, key: str, sets: Mapping[str, str], mins: Mapping[str, str] = {},
               maxs: Mapping[str, str] = {}, sep: str = "|") -> DataFrame:
    """Per key: sorted distinct non-NULL values joined with ``sep`` ('' if none), minima and maxima."""
    aggs = [F.concat_ws(sep, F.sort_array(F.collect_set(col(src)))).alias(dst) for dst, src in sets.items()]
    aggs += [F.min(col(src)).alias(dst) for dst, src in mins.items()]
    aggs += [F.max(col(src)).alias(dst) for dst, src in maxs.items()]
    return df.groupBy(col(key)).agg(*aggs)


def summary_stats(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Min, max, mean and exact interpolated median."""
    from lakeforge.operators.quantiles import grouped_with_quantiles
    c = col(column)
    return grouped_with_quantiles(df, keys, [F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("mean")],
                                  {"median": (column, 0.5)})


def signed_balance(df: DataFrame, keys: Sequence[str], amount: str, side: str, credit="C") -> DataFrame:
    """Credits add, everything else subtracts."""
    signed = F.when(col(side) == F.lit(credit), col(amount)).otherwise(-col(amount))
    return df.groupBy(*[col(k) for k in keys]).agg(F.sum(signed).alias("balance"))


def word_count(df: DataFrame, column: str, order: str | None = None) -> DataFrame:
    """Case-sensitive Unicode-whitespace tokens with their counts.

    With an ``order`` column the words come back in order of first appearance."""
    if order is None:
        return (df.select(F.explode(text.words(column)).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    tok = df.select(col(order).alias("_o"), F.posexplode(text.words(column)).alias("_p", "word"))
    return (tok.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_o", "_p")).alias("_first"))
            .orderBy("_first").drop("_first"))


def snapshot_summary(df: DataFrame, snapshot: Sequence[str], order: str, record: str, first_cols: Mapping[str, str],
                     item: str, preview: int = 9) -> DataFrame:
    """Per snapshot: row count, first/last record by ``order``, distinct items and a preview of the
    first ``preview`` records.  The preview comes from a bounded top-n per group, not a full list."""
    keys = [col(k) for k in snapshot]
    aggs = [F.count(F.lit(1)).alias("lines")]
    for out, src in first_cols.items():
        aggs.append(F.min_by(col(src), col(order)).alias(f"first_{out}"))
        aggs.append(F.max_by(col(src), col(order)).alias(f"last_{out}"))
    aggs.append(F.count_distinct(col(item)).alias("distinct_products"))
    summary = df.groupBy(*keys).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy(col(order))
    head = (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= preview)
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(col(order).alias("_o"), col(record).alias("_r"))))
                                .alias("_h"))
            .select(*keys, F.transform("_h", lambda x: x["_r"]).alias("preview")))
    return summary.join(head, list(snapshot), "left")
