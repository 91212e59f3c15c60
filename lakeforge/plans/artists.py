"""Questions about artists: what they are known for, who is who, and what they earned before a film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.films import FilmModel, film_attributes, trusted_credits


def packed_ids(column: str) -> Column:
    """The distinct ids of a comma-packed list, without spaces around them and without empty elements."""
    return F.array_distinct(F.filter(F.transform(F.split(column, ","), lambda x: F.trim(x)), lambda x: x != ""))


def known_titles(model: FilmModel) -> DataFrame:
    """Each film an artist is known for, with its title, whether the artist is credited in it and whether
    the model holds it.  Ids the lake does not know keep their row."""
    named = model.credits.where("artist_name is not null")
    known = named.where("known_for is not null").select("artist_name", "known_for").distinct().select(
        "artist_name", F.explode(packed_ids("known_for")).alias("known_film_id"), F.lit(True).alias("known"))
    credited = named.select("artist_name", F.col("film_id").alias("known_film_id"), F.lit(False).alias("known"))
    # both kinds of pairs meet in one aggregation, so a name with many credits is combined before the shuffle
    pairs = known.union(credited).groupBy("artist_name", "known_film_id").agg(
        F.max("known").alias("known"), (~F.min("known")).alias("credited")).where("known").drop("known")
    titles = film_attributes(model.credits).select(F.col("film_id").alias("known_film_id"), "title")
    held = model.films.select(F.col("film_id").alias("known_film_id"), F.lit(True).alias("held"))
    return (pairs.join(titles.join(held, "known_film_id", "left"), "known_film_id", "left")
            .select("artist_name", "known_film_id", "title", "credited", F.coalesce("held", F.lit(False)).alias("in_model")))


def artist_known_titles(spark: SparkSession, root: str) -> DataFrame:
    """Readable titles of the films each artist is known for."""
    return known_titles(FilmModel.from_raw(spark, root, materialize=False))


def identities(credits: DataFrame) -> DataFrame:
    """Persons behind each artist name, one per birth year, with their credits and films.

    Credits without a birth year go to the name's only person, or to the one person who shares a known
    title with them.  What is left of a name stays together in a row without a birth year.
    """
    rows = credits.where("artist_name is not null").groupBy("artist_name", "birth_year", "known_for", "film_id").agg(
        F.count(F.lit(1)).alias("credits"), F.max("death_year").alias("death_year"))
    dated, undated = rows.where("birth_year is not null"), rows.where("birth_year is null")
    span = [F.min("birth_year").alias("first"), F.max("birth_year").alias("last")]
    only = dated.groupBy("artist_name").agg(*span).where("first = last").select("artist_name", F.col("first").alias("only"))

    def by_title(part: DataFrame, *columns: str) -> DataFrame:
        return part.where("known_for is not null").select("artist_name", *columns).distinct().withColumn(
            "title", F.explode(packed_ids("known_for")))

    owners = by_title(dated, "known_for", "birth_year").groupBy("artist_name", "title").agg(*span)
    shared = (by_title(undated, "known_for").join(owners, ["artist_name", "title"]).groupBy("artist_name", "known_for")
              .agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first = last")
              .select("artist_name", "known_for", F.col("first").alias("matched")))
    settled = undated.join(only, "artist_name", "left").join(shared, ["artist_name", "known_for"], "left").withColumn(
        "birth_year", F.coalesce("only", "matched"))
    return dated.unionByName(settled.select(*dated.columns)).groupBy("artist_name", "birth_year").agg(
        F.max("death_year").alias("death_year"), F.sum("credits").alias("credits"), F.count_distinct("film_id").alias("films"))


def artist_identities(spark: SparkSession, root: str) -> DataFrame:
    """Tell namesakes apart by birth year and known titles."""
    return identities(trusted_credits(spark, root))


def track_records(model: FilmModel) -> DataFrame:
    """Per film, the mean over its artists of what their films of earlier years returned on average.

    An artist's films are summed per year first, so the running total has a row a year, however many
    films carry the name.
    """
    films = model.films.select("film_id", "release_year", "roi")
    cast = model.artist_pairs.join(films, "film_id")
    earlier = Window.partitionBy("artist_name").orderBy("release_year").rowsBetween(Window.unboundedPreceding, -1)
    years = cast.groupBy("artist_name", "release_year").agg(F.sum("roi").alias("total"), F.count("roi").alias("films"))
    records = years.select("artist_name", "release_year", F.try_divide(F.sum("total").over(earlier), F.sum("films").over(earlier)).alias("record"))
    per_film = cast.select("film_id", "artist_name", "release_year").join(records, ["artist_name", "release_year"]).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("artists"), F.count("record").alias("proven_artists"), F.avg("record").alias("cast_roi"))
    none = F.lit(0).cast("bigint")
    return films.join(per_film, "film_id", "left").select(
        "film_id", "release_year", F.coalesce("artists", none).alias("artists"), F.coalesce("proven_artists", none).alias("proven_artists"),
        "cast_roi", "roi")


def cast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """What the cast of each film had earned before it."""
    return track_records(FilmModel.from_raw(spark, root))
