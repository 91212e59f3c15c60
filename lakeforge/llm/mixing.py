"""Mix sources of documents to target weights by exact word budgets.

Every source gets a share of all words by weight, limited to a number of epochs over its own words;
what a limited source leaves is shared again among the others.  Within a source, documents are
ordered by a hash of their content and the source's budget is cut at an exact word.

The ordering never sorts a whole source: the hash splits it into equal key ranges, their word sums
are aggregated before the shuffle and summed up in order, and only the one range in which the budget
ends is sorted.  All work is DataFrame functions, and the hash makes reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.columns import col, table
from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root

SPACE = r"\x20\x09-\x0D"
RANGE_BITS = 12  # 4096 key ranges a source


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """Target words per source from ``source, source_size`` (one row per source).

    Sources in code-point order, NULL last, get ``weights`` in turn.  Filling all sources evenly by
    weight until the words are spent has a closed form: with sources ordered by the level at which
    they reach their limit, the level of each prefix is (words left) / (weight left), and the final
    level is the largest of them.
    """
    n = len(weights)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % n + 1).cast("int"))
    most = F.col("source_size").cast("double") * most_epochs
    return (sizes.withColumn("weight", weight).withColumn("limit_level", most / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .select("source", "source_size",
                    F.least(most, F.col("weight") * F.max("level").over(everything)).alias("target")))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3, seed: int = 17, name: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``name``: size, source_size, target, epochs, part, taken.

    ``epochs`` is how often the whole document is taken, ``part`` the words of one further, partial
    copy, and ``taken = epochs * size + part``.  NULL or blank texts have size 0 and take nothing.
    A NULL source is a source of its own.  Equal rows are separate documents.  An existing column
    called ``name`` is replaced; other columns pass through untouched.
    """
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c.lower() != name.lower()]
    packed = docs.select(F.struct(*[col(c) for c in columns]).alias("row"))
    order = F.xxhash64(F.lit(seed), packed["row"].getField(key), packed["row"].getField(text))
    size = word_count(packed["row"].getField(text))
    bucket = F.shiftrightunsigned(order, 64 - RANGE_BITS)
    own_source = packed["row"].getField(source)

    ranges = (packed.select(own_source.alias("source"), bucket.alias("bucket"), size.alias("size"))
              .groupBy("source", "bucket").agg(F.sum("size").alias("words")).checkpoint())
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    budget = F.round("target").cast("bigint")
    full = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    plan = targets.withColumn("epochs", full).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).withColumnRenamed("source", "in_source")
    cut = (plan.join(sums, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("ahead") < F.col("rest"))
                     & (F.col("rest") <= F.col("ahead") + F.col("words")), "left")
           .select(F.struct("source", "source_size", "target", "epochs", "rest", F.coalesce("bucket", F.lit(-1)).alias("bucket"),
                            F.coalesce("ahead", F.lit(0)).alias("ahead")).alias("plan")).checkpoint())

    placed = join_measured(packed, cut, own_source.eqNullSafe(cut["plan.source"])).withColumn("order", order)
    at_cut = bucket == F.col("plan.bucket")
    within = (Window.partitionBy("plan.source").orderBy("order", F.col("row").getField(key), "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    ended = (placed.where(at_cut).withColumn("size", size)
             .withColumn("left", F.col("plan.rest") - F.col("plan.ahead") - F.coalesce(F.sum("size").over(within), F.lit(0)))
             .withColumn("part", F.greatest(F.lit(0), F.least("size", "left"))).drop("left"))
    others = placed.where(~at_cut).withColumn("size", size).withColumn(
        "part", F.when(bucket < F.col("plan.bucket"), F.col("size")).otherwise(0))
    whole = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    epochs = F.when(F.col("size") == 0, 0).otherwise(F.col("plan.epochs") + whole.cast("bigint"))
    return others.unionByName(ended).select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        F.struct("size", F.col("plan.source_size").alias("source_size"), F.col("plan.target").alias("target"),
                 epochs.cast("bigint").alias("epochs"), F.when(whole, 0).otherwise(F.col("part")).cast("bigint").alias("part"),
                 (F.col("plan.epochs") * F.col("size") + F.col("part")).cast("bigint").alias("taken")).alias(name))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, white space between the words kept."""
    pieces = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")  # each piece ends with a word
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def take_mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: one row per copy taken, the last one of
    a source cut to its budget.  Documents of which nothing is taken are left out."""
    mixed = mix(docs, text=text, name="_mix", **options)
    copies = F.col("_mix.epochs") + (F.col("_mix.part") > 0).cast("bigint")
    taken = mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies)))
    cut = F.when(F.col("_copy") > F.col("_mix.epochs"), first_words(col(text), F.col("_mix.part"))).otherwise(col(text))
    return taken.select(*[(cut.alias(c) if c == text else col(c)) for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document when all sources are mixed by weights 5, 2, 1 up to 3 epochs:
    doc_id, size, source_size, target, taken."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
