"""Analyses over the Refined film model.

Each crosses at most one bridge, so a film counts once per group.  Medians and percentiles are
exact (:mod:`lakeforge.operators.quantiles`), computed without gathering a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import age_years, band
from lakeforge.functions.tags import residual_tags, split_tags
from lakeforge.operators.clean import filter_array_overlap
from lakeforge.operators.quantiles import exact_quantiles, grouped_with_quantiles
from lakeforge.operators.ranking import top_k
from lakeforge.operators.sets import union_by_name
from lakeforge.operators.windows import distributed_lag
from lakeforge.plans.films import FOCUS_GENRES, FilmModel
from lakeforge.session import scratch_path
from lakeforge.sources import sinks

TOP_TITLES = 20
# Budget bands in dollars: below 20M is low, 20M to 60M inclusive is mid, above is high.
BUDGET_BANDS = [(None, 19_999_999, "low"), (20_000_000, 60_000_000, "mid")]
FRANCHISE_GAP_YEARS = 4
NICHE_GENRES = ("Sci-Fi", "History")
PROFILE_MEASURES = ["budget", "revenue", "profit", "roi", "rating", "vote_average", "votes", "popularity",
                    "runtime_minutes"]


def _model(spark: SparkSession, root: str, reused: bool = True) -> FilmModel:
    """The model; ``reused=False`` for analyses that read the film table only once."""
    return FilmModel.from_raw(spark, root, materialize=reused)


def _films():
    """Number of films, where each appears once in a group."""
    return F.count("film_id").alias("films")


# ---------------------------------------------------------------- top titles

def most_voted(films: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    return top_k(films.select("film_id", "title", "votes", "rating", "budget", "revenue", "profit"),
                 [F.col("votes").desc(), F.col("film_id").asc()], k)


def top_voted_titles(spark: SparkSession, root: str) -> DataFrame:
    return most_voted(_model(spark, root, reused=False).films).select("position", "film_id", "title", "votes", "rating")


def top_rated_titles(spark: SparkSession, root: str) -> DataFrame:
    films = _model(spark, root, reused=False).films.select("film_id", "title", "rating", "votes")
    return top_k(films, [F.col("rating").desc(), F.col("votes").desc(), F.col("film_id").asc()], TOP_TITLES)


def recurring_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists in at least two of the most-voted films; alive when no death year is recorded."""
    m = _model(spark, root, reused=False)
    top = F.broadcast(most_voted(m.films).select("film_id"))  # at most TOP_TITLES rows
    credited = m.artist_pairs.join(top, "film_id", "left_semi")
    recurring = credited.groupBy("artist_name").agg(F.count_distinct("film_id").alias("films")).where(
        F.col("films") >= 2)
    deaths = (m.credits.join(recurring.select("artist_name"), "artist_name", "left_semi")
              .groupBy("artist_name").agg(F.max("death_year").alias("_death")))
    return recurring.join(deaths, "artist_name", "left").select(
        "artist_name", "films", F.col("_death").isNull().alias("alive"))


def profitable_top_titles(spark: SparkSession, root: str) -> DataFrame:
    top = most_voted(_model(spark, root, reused=False).films).where(F.col("revenue") >= F.col("budget"))
    w = Window.orderBy(F.col("profit").desc(), F.col("film_id").asc())  # at most TOP_TITLES rows
    return top.select(F.row_number().over(w).cast("int").alias("position"), "film_id", "title", "budget",
                      "revenue", "profit")


# ---------------------------------------------------------------- medians by group

def roi_by_genre_of(m: FilmModel) -> DataFrame:
    df = m.with_members("genre", ["film_id", "budget", "profit", "roi"])
    return grouped_with_quantiles(df, ["genre"], [_films()],
                                  {"median_budget": ("budget", 0.5), "median_profit": ("profit", 0.5),
                                   "median_roi": ("roi", 0.5)})


def roi_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return roi_by_genre_of(_model(spark, root))


def genre_pair_frame(m: FilmModel) -> DataFrame:
    return m.with_members("genre", ["film_id", "focus_class", "revenue", "rating", "vote_average", "votes",
                                    "popularity"])


def revenue_by_genre_pair_of(m: FilmModel) -> DataFrame:
    df = genre_pair_frame(m)
    return grouped_with_quantiles(df, ["focus_class", "genre"], [_films()],
                                  {"median_revenue": ("revenue", 0.5)})


def revenue_by_genre_pair(spark: SparkSession, root: str) -> DataFrame:
    """Film count and exact median revenue per focus class and associated genre."""
    return revenue_by_genre_pair_of(_model(spark, root))


def approx_revenue_by_genre_pair(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Same groups, with a one-pass ``percentile_approx`` median (rank error <= n / accuracy)."""
    df = genre_pair_frame(_model(spark, root, reused=False))
    return df.groupBy("focus_class", "genre").agg(
        _films(),
        F.percentile_approx(F.col("revenue").cast("double"), 0.5, accuracy).alias("approx_median_revenue"))


def reception_by_genre_of(m: FilmModel) -> DataFrame:
    df = genre_pair_frame(m)
    return grouped_with_quantiles(df, ["focus_class", "genre"], [_films()],
                                  {"median_rating": ("rating", 0.5), "median_vote_average": ("vote_average", 0.5),
                                   "median_votes": ("votes", 0.5), "median_popularity": ("popularity", 0.5)})


def reception_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return reception_by_genre_of(_model(spark, root))


def roi_by_budget_band_of(m: FilmModel) -> DataFrame:
    films = m.films
    df = films.select(band("budget", BUDGET_BANDS, "high").alias("band"), "roi")
    return grouped_with_quantiles(df, ["band"], [F.count(F.lit(1)).alias("films")],
                                  {"median_roi": ("roi", 0.5)})


def roi_by_budget_band(spark: SparkSession, root: str) -> DataFrame:
    return roi_by_budget_band_of(_model(spark, root))


def franchise_vs_standalone_of(m: FilmModel) -> DataFrame:
    films = m.films
    df = films.select(F.col("collection_id").isNotNull().alias("in_franchise"), "revenue", "profit", "roi")
    return grouped_with_quantiles(df, ["in_franchise"], [F.count(F.lit(1)).alias("films")],
                                  {"median_revenue": ("revenue", 0.5), "median_profit": ("profit", 0.5),
                                   "median_roi": ("roi", 0.5)})


def franchise_vs_standalone(spark: SparkSession, root: str) -> DataFrame:
    return franchise_vs_standalone_of(_model(spark, root))


def franchise_release_gaps_of(m: FilmModel) -> DataFrame:
    """Each franchise film after the first, by whole years (days / 365) since the previous one."""
    films = m.films.where(F.col("collection_id").isNotNull() & F.col("release_date").isNotNull())
    gaps = distributed_lag(films.select("collection_id", "film_id", "roi", "rating", "release_date"),
                           ["collection_id"], ["release_date", "film_id"], "release_date", "_prev")
    gaps = gaps.where(F.col("_prev").isNotNull())
    df = gaps.select(F.when(age_years("_prev", "release_date") < FRANCHISE_GAP_YEARS, F.lit("under_4"))
                     .otherwise(F.lit("4_or_more")).alias("gap_band"), "roi", "rating")
    return grouped_with_quantiles(df, ["gap_band"], [F.count(F.lit(1)).alias("films")],
                                  {"median_roi": ("roi", 0.5), "median_rating": ("rating", 0.5)})


def franchise_release_gaps(spark: SparkSession, root: str) -> DataFrame:
    return franchise_release_gaps_of(_model(spark, root))


def country_performance_of(m: FilmModel) -> DataFrame:
    df = m.with_members("country_name", ["film_id", "focus_class", "roi", "revenue", "rating"])
    return grouped_with_quantiles(df, ["country_name", "focus_class"], [_films()],
                                  {"median_roi": ("roi", 0.5), "median_revenue": ("revenue", 0.5),
                                   "median_rating": ("rating", 0.5)})


def country_performance(spark: SparkSession, root: str) -> DataFrame:
    return country_performance_of(_model(spark, root))


# ---------------------------------------------------------------- other analyses

def popularity_rating_correlation_of(m: FilmModel) -> DataFrame:
    """Pearson r as covariance over the product of deviations; NULL for constant or single-row groups."""
    films = m.films.where(F.col("popularity").isNotNull() & F.col("rating").isNotNull())
    return films.groupBy("focus_class").agg(
        F.count(F.lit(1)).alias("films"),
        F.try_divide(F.covar_samp("popularity", "rating"),
                     F.stddev_samp("popularity") * F.stddev_samp("rating")).alias("correlation"))


def popularity_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    return popularity_rating_correlation_of(_model(spark, root, reused=False))


def period_trends_of(m: FilmModel) -> DataFrame:
    films = m.films
    per = films.groupBy("decade").agg(F.count(F.lit(1)).alias("films"), F.avg("budget").alias("mean_budget"),
                                      F.avg("revenue").alias("mean_revenue"), F.avg("profit").alias("mean_profit"))
    w = Window.orderBy(F.col("mean_profit").desc())  # one row per decade
    return per.withColumn("profit_rank", F.rank().over(w).cast("int"))


def period_trends(spark: SparkSession, root: str) -> DataFrame:
    return period_trends_of(_model(spark, root, reused=False))


def fact_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, NULLs, mean, sample deviation, extremes and quartiles of each numeric fact measure."""
    films = _model(spark, root).films
    long = films.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                                            for m in PROFILE_MEASURES])).alias("_s")).select("_s.*")
    aggs = [F.count("v").alias("n"), (F.count(F.lit(1)) - F.count("v")).alias("nulls"), F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max")]
    out = grouped_with_quantiles(long, ["measure"], aggs,
                                 {"p25": ("v", 0.25), "p50": ("v", 0.5), "p75": ("v", 0.75)})
    return out.select("measure", "n", "nulls", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def rating_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Films rated below q1 - 1.5 * IQR (the low tail the analyses trim)."""
    films = _model(spark, root).films.where(F.col("rating").isNotNull())
    q = exact_quantiles(films, [], "rating", {"q1": 0.25, "q3": 0.75})
    fence = q.select((F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("fence")).scalar()
    return films.where(F.col("rating") < fence).select("film_id", "title", "rating")


def trim_outliers(df: DataFrame, column: str, side: str = "lower") -> DataFrame:
    """Drop rows beyond 1.5 x IQR on one side (or both) of a column."""
    q = exact_quantiles(df.where(F.col(column).isNotNull()), [], column, {"q1": 0.25, "q3": 0.75})
    lo = q.select((F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")))).scalar()
    hi = q.select((F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))).scalar()
    keep = F.col(column) >= lo if side == "lower" else (F.col(column) <= hi if side == "upper" else
                                                       F.col(column).between(lo, hi))
    return df.where(keep | F.col(column).isNull())


def star_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the star grain (credit x company x country) inflates film counts and revenue."""
    m = _model(spark, root, reused=False)
    credit_rows = m.credits.groupBy("film_id").agg(F.count(F.lit(1)).alias("_credits"))
    per = m.films.select("film_id", "revenue",
                         F.greatest(F.lit(1), F.coalesce(F.size("production_companies"), F.lit(0))).alias("_co"),
                         F.greatest(F.lit(1), F.coalesce(F.size("production_countries"), F.lit(0))).alias("_cn"))
    per = per.join(credit_rows, "film_id", "left").select(
        "revenue", (F.coalesce(F.col("_credits"), F.lit(0)) * F.col("_co") * F.col("_cn")).cast("bigint").alias("m"))
    dec = "decimal(38,0)"
    out = per.agg(F.count(F.lit(1)).alias("films"), F.sum("m").cast("bigint").alias("star_rows"),
                  F.sum(F.col("revenue").cast(dec)).cast(dec).alias("revenue_true"),
                  F.sum(F.col("m").cast(dec) * F.col("revenue").cast(dec)).cast(dec).alias("revenue_inflated"))
    return out.select("films", "star_rows", "revenue_true", "revenue_inflated",
                      F.try_divide(F.col("revenue_inflated").cast("double"),
                                   F.nullif(F.col("revenue_true"), F.lit(0)).cast("double")).alias("inflation"))


def model_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    from lakeforge.operators.quality import check_constraints, galaxy_constraints
    tables = _model(spark, root).materialized_tables()
    return check_constraints(tables, galaxy_constraints())


def genre_decade_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Films and exact median ROI per associated genre and release decade."""
    m = _model(spark, root)
    df = m.with_members("genre", ["film_id", "decade", "roi"])
    return grouped_with_quantiles(df, ["genre", "decade"], [_films()], {"median_roi": ("roi", 0.5)})


def franchise_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per franchise of the fact: films, first and last release date and total revenue."""
    films = _model(spark, root, reused=False).films.where(F.col("collection_id").isNotNull())
    return films.groupBy("collection_id").agg(
        F.min("collection_name").alias("collection_name"), F.count(F.lit(1)).alias("films"),
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"),
        F.sum(F.col("revenue").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_revenue"))


def language_performance(spark: SparkSession, root: str) -> DataFrame:
    """Films and exact median ROI and rating per original language and focus class."""
    films = _model(spark, root).films.select("film_id", "original_language", "focus_class", "roi", "rating")
    return grouped_with_quantiles(films, ["original_language", "focus_class"], [_films()],
                                  {"median_roi": ("roi", 0.5), "median_rating": ("rating", 0.5)})


def artist_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last release year and number of films of each artist in the model."""
    m = _model(spark, root)
    years = m.artist_pairs.join(m.films.select("film_id", "release_year"), "film_id")
    return years.groupBy("artist_name").agg(F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
                                            F.count(F.lit(1)).alias("films"))


def niche_films(spark: SparkSession, root: str, genres: Sequence[str] = NICHE_GENRES) -> DataFrame:
    """Crime films that also belong to any of ``genres``, with those they have in ascending order."""
    crime = _model(spark, root, reused=False).films.where(F.col("focus_class").isin("crime", "crime&war")).withColumn(
        "genre_list", residual_tags(split_tags("genres"), FOCUS_GENRES))
    wanted = F.array(*[F.lit(g) for g in genres]).cast("array<string>")
    return filter_array_overlap(crime, "genre_list", genres).select(
        "film_id", "title", "release_year", F.array_sort(F.array_intersect(wanted, F.col("genre_list"))).alias("matched_genres"),
        "popularity", "budget", "revenue", "roi")


# ---------------------------------------------------------------- similar titles

SIMILAR = 5


def most_alike(m: FilmModel, k: int = SIMILAR) -> DataFrame:
    """For each film the ``k`` others with most associated genres in common, then most votes.

    Films with the same genres have the same candidates, so genre sets are compared instead of films:
    their number depends on the genres there are, not on the films.  Of each set only the ``k + 1`` films
    with most votes can be among anyone's first ``k``; the one more stands in for the film itself.
    """
    films = m.genre_pairs.groupBy("film_id").agg(F.array_sort(F.collect_set("genre")).alias("genres")).join(
        m.films.select("film_id", "votes"), "film_id").checkpoint()
    order = [F.desc("votes"), F.col("candidate")]
    best = (films.select("genres", "votes", F.col("film_id").alias("candidate"))
            .withColumn("place", F.row_number().over(Window.partitionBy("genres").orderBy(*order))).where(F.col("place") <= k + 1).drop("place"))
    sets = films.select("genres").distinct().withColumn("genre", F.explode("genres"))
    alike = sets.join(sets.select(F.col("genres").alias("others"), "genre"), "genre").groupBy("genres", "others").agg(
        F.count(F.lit(1)).cast("int").alias("shared_genres"))
    near = Window.partitionBy("genres").orderBy(F.desc("shared_genres"), *order)
    listed = (alike.join(best.withColumnRenamed("genres", "others"), "others").withColumn("place", F.row_number().over(near))
              .where(F.col("place") <= k + 1).groupBy("genres")
              .agg(F.array_sort(F.collect_list(F.struct("place", "candidate", "shared_genres"))).alias("listed")))
    others = F.slice(F.filter("listed", lambda x: x.candidate != F.col("film_id")), 1, k)
    return (films.join(listed, "genres").select("film_id", F.posexplode(others).alias("at", "found"))
            .select("film_id", (F.col("at") + 1).cast("int").alias("position"), F.col("found.candidate").alias("similar_film_id"),
                    "found.shared_genres"))


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """Five similar films for every film of the model."""
    return most_alike(_model(spark, root))


# ---------------------------------------------------------------- executive report

# Each question of the report with the columns that name its groups.
QUESTIONS = {
    "roi_by_genre": (roi_by_genre_of, ["genre"]),
    "revenue_by_genre_pair": (revenue_by_genre_pair_of, ["focus_class", "genre"]),
    "roi_by_budget_band": (roi_by_budget_band_of, ["band"]),
    "popularity_rating_correlation": (popularity_rating_correlation_of, ["focus_class"]),
    "reception_by_genre": (reception_by_genre_of, ["focus_class", "genre"]),
    "franchise_vs_standalone": (franchise_vs_standalone_of, ["in_franchise"]),
    "franchise_release_gaps": (franchise_release_gaps_of, ["gap_band"]),
    "period_trends": (period_trends_of, ["decade"]),
    "country_performance": (country_performance_of, ["country_name", "focus_class"]),
}


def answers(m: FilmModel) -> DataFrame:
    """All questions in one long table: question, group_1, group_2, measure, value."""
    parts = []
    for question, (ask, keys) in QUESTIONS.items():
        found = ask(m)
        measures = [c for c in found.columns if c not in keys]
        groups = [F.col(c).cast("string") for c in keys] + [F.lit(None).cast("string")]
        wide = found.select(F.lit(question).alias("question"), groups[0].alias("group_1"), groups[1].alias("group_2"),
                            *[F.col(c).cast("double").alias(c) for c in measures])
        parts.append(wide.unpivot(["question", "group_1", "group_2"], measures, "measure", "value"))
    return union_by_name(parts)


def write_report(m: FilmModel, path: str) -> None:
    """Replace the report table at ``path``.  All answers describe the one model ``m``, built once."""
    sinks.parquet_sink(answers(m), path)


def executive_report(spark: SparkSession, root: str) -> DataFrame:
    """Every question of the executive film report, written as one table for a dashboard."""
    path = scratch_path(spark, "executive-report")
    write_report(_model(spark, root), path)
    return spark.read.parquet(path)
