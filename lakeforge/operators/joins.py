"""Joins: chains, enrichment, child counts, semi/anti forms and bridge traversal.

No join here is hinted except when one side is provably small (one row, or a top-k result);
everything else is left to adaptive execution, which converts to a broadcast join only after
measuring the side at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.columns import col


def join_inner_chain(df: DataFrame, steps: Sequence[tuple[DataFrame, str | Sequence[str] | Column]]) -> DataFrame:
    """Inner equi-joins applied in order: ``[(other, on), ...]``."""
    out = df
    for other, on in steps:
        out = out.join(other, on, "inner")
    return out


def join_left_enrich(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Left join; repeated right keys multiply left rows."""
    return left.join(right, on, "left")


def count_children(parent: DataFrame, child: DataFrame, on: Sequence[str], name: str = "children") -> DataFrame:
    """Children per parent, zero included: aggregate the child first, then left join."""
    counts = child.groupBy(*[col(k) for k in on]).agg(F.count(F.lit(1)).alias(name))
    return parent.join(counts, list(on), "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def childless_parents(parent: DataFrame, child: DataFrame, on: Sequence[str]) -> DataFrame:
    return parent.join(child.select(*[col(k) for k in on]), list(on), "left_anti")


def keep_top_groups(df: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """All rows of the ``k`` keys with the highest ``score`` (ties on score broken by key)."""
    top = (df.select(col(key), col(score)).distinct()
           .orderBy(col(score).desc_nulls_last(), col(key).asc_nulls_first()).limit(k))
    return df.join(F.broadcast(top.select(col(key))), [key], "left_semi")


def above_average(df: DataFrame, column: str) -> DataFrame:
    """Rows strictly above the mean of the non-NULL values, ascending."""
    return df.where(col(column) > df.agg(F.avg(col(column))).scalar()).orderBy(col(column))


def lookup_split(items: DataFrame, details: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Left join items to details; returns (matched rows, items without a match)."""
    flagged = details.select(col(key)).distinct().withColumn("_hit", F.lit(True))
    j = items.join(flagged, [key], "left")
    matched = j.where(F.col("_hit").isNotNull()).drop("_hit").join(details, [key], "inner")
    rejects = j.where(F.col("_hit").isNull()).drop("_hit")
    return matched, rejects


def bridge_join(fact: DataFrame, bridge: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows once per bridge member, with the member's dimension attributes."""
    return fact.join(bridge.select(col(fact_key), col(dim_key)).distinct(), [fact_key], "inner").join(dim, [dim_key], "inner")


def join_measured(left: DataFrame, right: DataFrame, on, how: str = "inner", broadcast_rows: int = 100_000) -> DataFrame:
    """Join with a small side whose size is only known at run time.

    ``right`` must already be materialised (a checkpoint or a written table), since it is counted.
    Up to ``broadcast_rows`` rows it is broadcast, so a hot key of ``left`` stays where it is read;
    beyond that both sides are shuffled and adaptive execution splits skewed keys.  The rows are
    the same either way.
    """
    small = right.limit(broadcast_rows + 1).count() <= broadcast_rows
    return left.join(F.broadcast(right) if small else right, on, how)
