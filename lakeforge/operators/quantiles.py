"""Exact grouped quantiles that scale to hot groups.

``percentile``/``median`` keep a value->count map per group in one aggregation buffer, which
fails when one group holds a third of the data and its values are mostly distinct.  Here each
group's quantiles are found in two partial-aggregatable passes over the input:

1. per group (together with the caller's ordinary aggregates): the non-NULL count of each measure
   and a ``percentile_approx`` bracket [lo, hi] around each wanted rank.  The sketch's rank error
   is at most n / accuracy, so a +-2/accuracy bracket contains the exact rank;
2. rows below ``lo`` are only counted; rows inside the bracket are counted per distinct value, so
   at most ~4n/accuracy values per group survive the map-side combine.  A running count over that
   small histogram finds the values at the two closest ranks, interpolated at q * (n - 1).

A bracket that misses its rank (not expected) is detected, and only those groups are recomputed
with the exact ``percentile`` aggregate, so the result is always exact.  The per-group tables
(one row per group, and per group and quantile) are checkpointed, so the input is read once per
pass and the rescue branch only touches groups that need it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.columns import col
from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root

DEFAULT_ACCURACY = 10000


def _match(left: DataFrame, right: DataFrame, names: Sequence[str]):
    cond = F.lit(True)
    for n in names:
        cond = cond & left[n].eqNullSafe(right[n])
    return cond


def grouped_with_quantiles(df: DataFrame, keys: Sequence[str], aggs: Sequence,
                           quantiles: Mapping[str, tuple[str, float]],
                           accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``groupBy(keys).agg(*aggs)`` plus exact quantile columns ``{name: (value column, q)}``.

    Groups whose values are all NULL get NULL quantiles; group keys compare null-safely.
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    gk = [f"_g{i}" for i in range(len(keys))]
    measures = sorted({v for v, _ in quantiles.values()})
    specs = [(name, measures.index(v), float(q)) for name, (v, q) in quantiles.items()]
    eps = 1.0 / accuracy

    # pass 1: caller aggregates, counts and approximate brackets, one row per group
    stat_aggs = []
    for name, mi, q in specs:
        stat_aggs.append(F.percentile_approx(f"_v{mi}", [max(0.0, q - 2 * eps), min(1.0, q + 2 * eps)],
                                             accuracy).alias(f"_b_{name}"))
    for i in range(len(measures)):
        stat_aggs.append(F.count(f"_v{i}").alias(f"_n{i}"))
    user = [a for a in aggs]
    grouped = df.select(*[col(k).alias(g) for k, g in zip(keys, gk)], *[col(c) for c in df.columns],
                        *[col(m).cast("double").alias(f"_v{i}") for i, m in enumerate(measures)])
    stats = (grouped.groupBy(*gk).agg(*user, *stat_aggs) if gk else grouped.agg(*user, *stat_aggs))
    # one row per group: materialised so the brackets and the final result share one pass
    stats = stats.checkpoint(eager=True)

    # bracket table: one row per (group, quantile spec)
    per_spec = F.explode(F.array(*[F.struct(F.lit(si).alias("qi"), F.lit(mi).alias("mi"), F.lit(q).alias("q"),
                                            F.col(f"_b_{name}")[0].alias("lo"), F.col(f"_b_{name}")[1].alias("hi"),
                                            F.col(f"_n{mi}").alias("n"))
                                   for si, (name, mi, q) in enumerate(specs)])).alias("_s")
    brackets = (stats.select(*gk, per_spec).select(*gk, "_s.*").where(F.col("n") > 0)
                .withColumn("pos", F.col("q") * (F.col("n") - 1))
                .withColumn("k1", F.floor("pos")).withColumn("k2", F.ceil("pos")))

    # pass 2: per spec, count rows below the bracket and histogram the values inside it
    values = grouped.select(*gk, F.array(*[F.col(f"_v{i}") for i in range(len(measures))]).alias("_vals"))
    b = brackets.select(*[F.col(g).alias("_b" + g) for g in gk], *[c for c in brackets.columns if c not in gk])
    cond = F.lit(True)
    for g in gk:
        cond = cond & values[g].eqNullSafe(b["_b" + g])
    joined = join_measured(values, b, cond).select(*gk, "qi", "pos", "k1", "k2", "lo", "hi",
                                         F.col("_vals")[F.col("mi")].alias("_v"))
    joined = joined.where(F.col("_v").isNotNull())
    inside = (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
    hist = (joined.groupBy(*gk, "qi", "pos", "k1", "k2", F.when(inside, F.col("_v")).alias("_w"))
            .agg(F.count(F.lit(1)).alias("_c"), F.count_if(F.col("_v") < F.col("lo")).alias("_below")))
    part = Window.partitionBy(*gk, "qi")
    running = part.orderBy(F.col("_w").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (hist.withColumn("_below_all", F.sum("_below").over(part))
              .withColumn("_cum", F.sum(F.when(F.col("_w").isNotNull(), F.col("_c"))).over(running))
              .withColumn("_first", F.col("_below_all") + F.col("_cum") - F.col("_c"))
              .withColumn("_last", F.col("_below_all") + F.col("_cum") - 1))

    def at(k):
        hit = F.col("_w").isNotNull() & (F.col("_first") <= F.col(k)) & (F.col(k) <= F.col("_last"))
        return F.max(F.when(hit, F.col("_w")))

    picked = ranked.groupBy(*gk, "qi", "pos", "k1", "k2").agg(at("k1").alias("_v1"), at("k2").alias("_v2"))
    # one row per (group, quantile): materialised so the found and rescue branches share one pass
    picked = picked.checkpoint(eager=True)
    interp = F.when(F.col("k1") == F.col("k2"), F.col("_v1")).otherwise(
        (F.col("k2") - F.col("pos")) * F.col("_v1") + (F.col("pos") - F.col("k1")) * F.col("_v2"))
    ok = F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    found = picked.where(ok).select(*gk, "qi", interp.alias("_q"))

    # exact recomputation, only for groups with a bracket that missed its rank
    missed = picked.where(~ok).select(*[F.col(g).alias("_m" + g) for g in gk]).distinct()
    mcond = F.lit(True)
    for g in gk:
        mcond = mcond & values[g].eqNullSafe(missed["_m" + g])
    picks = [F.max(F.when(F.col("qi") == si, F.col("_q"))) for si in range(len(specs))]
    long = found
    if not missed.isEmpty():
        rescue = join_measured(values, missed, mcond, "left_semi")
        exact = (rescue.groupBy(*gk) if gk else rescue.groupBy()).agg(
            *[F.percentile(F.col("_vals")[mi], q).alias(f"_e{si}") for si, (_, mi, q) in enumerate(specs)])
        long = found.unionByName(exact, allowMissingColumns=True)
        picks = [F.coalesce(pick, F.max(f"_e{si}")) for si, pick in enumerate(picks)]
    picks = [pick.alias(name) for pick, (name, _, _) in zip(picks, specs)]
    wide = long.groupBy(*gk).agg(*picks) if gk else long.agg(*picks)

    base = stats.select(*gk, *[a for a in stats.columns if a not in gk and not a.startswith("_b_")
                               and not (a.startswith("_n") and a[2:].isdigit())])
    if not gk:
        out = base.select("*", F.lit(1).alias("_one")).join(wide.select("*", F.lit(1).alias("_one")), "_one", "left")
        return out.drop("_one")
    w2 = wide.select(*[F.col(g).alias("_w" + g) for g in gk], *[n for n, _, _ in specs])
    jc = F.lit(True)
    for g in gk:
        jc = jc & base[g].eqNullSafe(w2["_w" + g])
    out = base.join(w2, jc, "left")
    return out.select(*[F.col(g).alias(k) for g, k in zip(gk, keys)],
                      *[c for c in base.columns if c not in gk], *[n for n, _, _ in specs])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group: the keys and one exact interpolated quantile column per ``probs`` entry."""
    return grouped_with_quantiles(df, keys, [], {n: (value, q) for n, q in probs.items()}, accuracy)
