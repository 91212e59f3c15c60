"""Windows, sorts, limits and top-k.  Every limit gets a total order so ties are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.columns import col


def rank_top_n(df: DataFrame, group: Sequence[str], item: Sequence[str], amount: str, n: int,
               rank_name: str = "rank", total_name: str = "total") -> DataFrame:
    """Sum ``amount`` per (group, item) and keep items ranked <= n in their group; ties share a rank."""
    totals = df.groupBy(*[col(c) for c in list(group) + list(item)]).agg(F.sum(col(amount)).alias(total_name))
    w = Window.partitionBy(*[col(g) for g in group]).orderBy(F.col(total_name).desc())
    return totals.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= n)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """First whole row per key by ascending ``order`` (``dropDuplicates`` would keep an arbitrary one).

    A ``min_by`` aggregate rather than a window: it combines map-side, so a key holding a large
    share of the rows never has to be sorted in one task."""
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[col(c) for c in rest]), F.struct(*[col(c) for c in order])).alias("_first")
    return df.groupBy(*[col(k) for k in keys]).agg(first).select(*[col(k) for k in keys], "_first.*") \
        .select(*[col(c) for c in df.columns])


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*[col(c) if isinstance(c, str) else c for c in order])


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a bounded TakeOrderedAndProject), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    if position is None:
        return top
    w = Window.orderBy(*order)  # at most k rows reach this window
    return top.select(F.row_number().over(w).cast("int").alias(position), *[col(c) for c in df.columns])


def top_groups(df: DataFrame, keys: Sequence[str], measure: Column, k: int, asc: bool = False,
               name: str = "measure") -> DataFrame:
    """Aggregate per key, then keep the best (or worst) ``k`` groups, ties broken by the keys."""
    agg = df.groupBy(*[col(c) for c in keys]).agg(measure.alias(name))
    o = [F.col(name).asc() if asc else F.col(name).desc()] + [col(c).asc() for c in keys]
    return top_k(agg, o, k)


def max_rows(df: DataFrame, column: str, ties: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows holding the largest non-NULL value (all ties, or only the first by ``tie_break``)."""
    if not ties:
        return df.where(col(column).isNotNull()).orderBy(col(column).desc(), *[col(c) for c in tie_break]).limit(1)
    return df.where(col(column) == df.agg(F.max(col(column))).scalar())


def head_rows(df: DataFrame, order: Sequence[Column], n: int, where: Column | None = None) -> DataFrame:
    src = df.where(where) if where is not None else df
    return src.orderBy(*order).limit(n)


def top_k_total(df: DataFrame, column: str, where: Column, k: int) -> DataFrame:
    """The ``k`` largest values passing ``where`` (repeats kept), descending, and their sum."""
    top = df.where(where & col(column).isNotNull()).select(col(column).alias("_x")).orderBy(F.col("_x").desc()).limit(k)
    return top.agg(F.sort_array(F.collect_list("_x"), asc=False).alias("values"),
                   F.sum(F.col("_x").cast("bigint")).alias("total"))
