"""History of film details: one row per version of a film, valid from one landing to the next change.

A version is opened by a film's first state, and by each state that differs from the one just before it
in a tracked column.  So a change back to earlier values is a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.columns import null_safe_on
from lakeforge.plans.films import clean_details

TRACKED = ["title", "release_date", "status", "budget", "revenue", "vote_average", "popularity"]
COLUMNS = ["id_tmdb", "valid_from", "valid_to", *TRACKED]


def states(raw: DataFrame) -> DataFrame:
    """A film's tracked values at each landing time, from the record of its first source file."""
    details = clean_details(raw, keep=["landed_at"])
    first = F.struct(F.col("source_file").isNull(), "source_file", *TRACKED)
    return details.groupBy("id_tmdb", F.col("landed_at").alias("valid_from")).agg(
        F.min_by(F.struct(*TRACKED), first).alias("state"))


def versions(found: DataFrame) -> DataFrame:
    """Versions from ``id_tmdb, valid_from, state``; the last one of each film stays open."""
    film = Window.partitionBy("id_tmdb").orderBy("valid_from")
    changed = found.select("*", F.lag("state").over(film).alias("before"), F.row_number().over(film).alias("place")).where(
        (F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("id_tmdb", "valid_from", F.lead("valid_from").over(film).alias("valid_to"), "state.*").select(*COLUMNS)


def changed_versions(history: DataFrame, load: DataFrame) -> DataFrame:
    """What a later ``load`` of raw records adds to ``history`` or closes in it.

    Only the open versions of the loaded films are read.  States no newer than a film's open version are
    known already, so loading the same records again changes nothing.
    """
    new = states(load)
    current = history.where("valid_to is null")
    touched = current.join(new.select("id_tmdb").distinct(), null_safe_on(current, new, ["id_tmdb"]), "left_semi").select(
        "id_tmdb", "valid_from", F.struct(*TRACKED).alias("state"), F.lit(True).alias("known"))
    both = touched.unionByName(new.withColumn("known", F.lit(False)))
    since = F.max(F.when(F.col("known"), F.col("valid_from"))).over(Window.partitionBy("id_tmdb"))
    return versions(both.withColumn("since", since).where("known or since is null or valid_from > since").drop("known", "since"))


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The details as they stood at ``moment`` (a timestamp as text), at most one row a film."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
