"""Spread documents over shards so that linked documents share one and shard sizes stay equal.

Documents with the same text are linked.  Balanced label propagation starts from a hash of the
document and repeatedly moves whole groups of linked documents to the shard where most of their members
are among those that have room for them.  Groups that no shard has room for, then documents without
links, fill the shards up to exact quotas.

Links are never listed as pairs: the members of a group of equal texts are counted per cell (a hash
of the document id), so a group that holds a third of all rows is at most ``CELLS`` rows of the graph.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.operators.keys import surrogate_keys
from lakeforge.session import checkpoint_root

CELLS = 64
LARGE = 100  # groups of more than this part of a shard are placed one by one, the largest first
BUCKETS = 1024  # of the small groups that ask for a shard; admitted as far as they fit


def propagate(cells: DataFrame, quota: list[int]) -> DataFrame:
    """``link, shard`` of each group of linked documents (``link, cell, members``) that fits in a shard.

    No shard gets more documents than its ``quota``.  In each round a group asks for a shard with room
    for all of it, and a hash deals those that ask to buckets, which are admitted while they fit.  Rounds
    go on until no shard has room for any group that still waits.
    """
    spark, shards = cells.sparkSession, len(quota)
    home = F.pmod("cell", F.lit(shards))
    votes = F.array(*[F.sum(F.when(home == s, F.col("members")).otherwise(0)) for s in range(shards)])
    groups = cells.groupBy("link").agg(F.sum("members").alias("total"), votes.alias("votes")).where(
        F.col("total").between(2, max(quota))).checkpoint()
    large = F.col("total") * LARGE > max(quota)
    free, found = list(quota), []
    for group in groups.where(large).orderBy(F.desc("total"), "link").collect():  # at most LARGE a shard's worth of rows
        fits = [s for s in range(shards) if free[s] >= group.total]
        if fits:
            to = min(fits, key=lambda s: (free[s], -group.votes[s]))
            free[to] -= group.total
            found.append((group.link, to))
    placed, waiting, turn = spark.createDataFrame(found, "link bigint, shard int"), groups.where(~large), 0
    while left := waiting.agg(F.sum("total")).first()[0]:
        room = F.array(*[F.lit(f).cast("bigint") for f in free])
        wish = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.when(
            F.get(room, s) >= F.col("total"),
            F.struct(F.get("votes", s).alias("votes"), F.xxhash64("link", s, F.lit(turn)).alias("chance"), s.alias("shard")))))
        # where far more ask than fit, only about as many take part as could fill the shard
        part = F.array(*[F.lit(min(1.0, 2 * shards * f / left)) for f in free])
        chance = F.shiftrightunsigned(F.xxhash64("link", F.lit(turn)), 11) / F.lit(float(1 << 53))
        asking = (waiting.withColumn("shard", wish["shard"]).where("shard is not null")
                  .withColumn("bucket", F.floor(chance * BUCKETS / F.get(part, F.col("shard"))).cast("bigint")).checkpoint())
        admitted = []
        for r in asking.where(F.col("bucket") < BUCKETS).groupBy("shard", "bucket").agg(F.sum("total").alias("members")).orderBy("shard", "bucket").collect():
            if r.members <= free[r.shard]:
                free[r.shard] -= r.members
                admitted.append((r.shard, r.bucket))
        fit = F.broadcast(spark.createDataFrame(admitted, "shard int, bucket bigint"))
        placed = placed.unionByName(asking.join(fit, ["shard", "bucket"], "left_semi").select("link", "shard"))
        waiting, turn = asking.join(fit, ["shard", "bucket"], "left_anti").select("link", "total", "votes"), turn + 1
    return placed


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    Shard counts differ by one at most, and slots run from 0 without gaps in each shard.  ``size`` is
    the UTF-8 length plus 1.  NULL texts have size 1, no checksum and no links; empty texts link with
    each other.  Equal rows get slots of their own.  A group is split only where it does not fit.
    """
    checkpoint_root(docs.sparkSession)
    data = F.col("text").cast("binary")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                       F.crc32(data).alias("text_crc32"),
                       F.when(F.col("text").isNotNull(), F.xxhash64("text", F.crc32(data))).alias("link"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell")).checkpoint()
    total = rows.count()
    cells = rows.where("link is not null").groupBy("link", "cell").agg(F.count(F.lit(1)).alias("members"))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    whole = cells.select("link", "cell").join(propagate(cells, quota), "link")
    placed = rows.join(whole, ["link", "cell"], "left").withColumn("shard", F.coalesce("shard", F.lit(shards))).checkpoint()  # the others come last
    ranked = surrogate_keys(placed.drop("cell"), ["shard", "link", "doc_id", "size"], "place")

    linked = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}  # a row a shard
    held = [linked.get(s, 0) for s in range(shards)]
    start = [0, *accumulate(held)]
    free = [0, *accumulate(q - h for h, q in zip(held, quota))]

    def at(values: list[int], index):
        return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), (index + 1).cast("int"))

    filled = F.size(F.filter(F.array(*[F.lit(v).cast("bigint") for v in free[1:]]), lambda end: end <= F.col("own")))
    stays = F.col("shard") < shards
    return (ranked.withColumn("own", F.col("place") - 1 - at(start, F.col("shard"))).withColumn("filled", filled)
            .select("doc_id", "size", "text_crc32",
                    F.when(stays, F.col("shard")).otherwise(F.col("filled")).cast("int").alias("to"),
                    F.when(stays, F.col("own")).otherwise(
                        F.col("own") - at(free, F.col("filled")) + at([*held, 0], F.col("filled"))).alias("slot"))
            .withColumnRenamed("to", "shard"))


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 8 shards whose row counts differ by one at most, equal texts together:
    doc_id, size, text_crc32, law, shard, slot, grown_shard (NULL: adding a shard moves any rows)."""
    placed = assign_shards(table(spark, root, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
