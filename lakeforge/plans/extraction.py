"""Extraction side of the film lake: landed search pages, detail lookups, planning and landing.

The extraction run asks a film API, per focus genre and five-year release period, for result
pages of at most 20 films, then fetches each listed film's details.  These jobs work on what that
run landed: they turn pages into items, match items with detail records, plan the period grid,
land detail records by load date and export them in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.columns import table
from lakeforge.operators.quality import file_counts
from lakeforge.plans.films import GENRE_CODES, read_raw_details, trusted_details
from lakeforge.sources import sinks

PAGE_SIZE = 20
MAX_PAGES = 500
PERIOD_WIDTH = 5
FIRST_PERIOD, LAST_PERIOD_START = 1900, 2020
LAST_YEAR = 2024
BATCH_RECORDS = 100

PAGE_PAYLOAD = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()), T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("popularity", T.DoubleType())]))),
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("total_results", T.IntegerType()),
])
SLICE = ["run_id", "genre_code", "period_start"]


def paged_results(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Items of the pages each slice really reached.

    A page number is failed when none of its requests succeeded.  Per slice a page is kept when it
    succeeded, is within ``max_pages`` and the reported page total, and lies below the slice's
    first failed page.  A retried page counts once.
    """
    ok = F.col("status") == 200
    per_page = pages.groupBy(*SLICE, "page").agg(
        F.max(ok).alias("_ok"),
        F.min_by("payload", F.when(ok, F.col("request_id"))).alias("payload"),
        F.min_by("total_pages", F.when(ok, F.col("request_id"))).alias("total_pages"))
    first_failed = (per_page.where(~F.col("_ok")).groupBy(*SLICE).agg(F.min("page").alias("_failed")))
    kept = (per_page.where(F.col("_ok") & (F.col("page") <= max_pages) & (F.col("page") <= F.col("total_pages")))
            .join(first_failed, SLICE, "left")
            .where(F.col("_failed").isNull() | (F.col("page") < F.col("_failed"))))
    parsed = kept.select(*SLICE, "page", F.from_json("payload", PAGE_PAYLOAD).alias("_p"))
    items = parsed.select(*SLICE, "page", F.posexplode("_p.results").alias("position", "_r"))
    return items.select(*SLICE, "page", F.col("position").cast("int"),
                        F.col("_r.id").alias("id_tmdb"), F.col("_r.title").alias("title"),
                        F.try_to_date(F.col("_r.release_date"), "yyyy-MM-dd").alias("release_date"),
                        F.col("_r.genre_ids").alias("genre_ids"), F.col("_r.popularity").alias("popularity"))


def listing_page_items(spark: SparkSession, root: str) -> DataFrame:
    return paged_results(table(spark, root, "listing_pages"))


def lookup_details(items: DataFrame, details: DataFrame) -> DataFrame:
    """One row per listed (genre, film) with how many detail records were landed for it."""
    listed = items.groupBy("genre_code", "id_tmdb").agg(F.min("period_start").alias("period_start"))
    found = details.groupBy("id_tmdb").agg(F.count(F.lit(1)).alias("detail_rows"),
                                            F.min("imdb_id").alias("imdb_id"))
    j = listed.join(found, "id_tmdb", "left")
    rows = F.coalesce(F.col("detail_rows"), F.lit(0)).cast("bigint")
    return j.select("genre_code", "id_tmdb", "period_start", rows.alias("detail_rows"),
                    (rows > 0).alias("has_details"), "imdb_id")


def detail_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup_details(listing_page_items(spark, root),
                          table(spark, root, "film_details").select("id_tmdb", "imdb_id"))


def write_lookup(lookup: DataFrame, matched_path: str, rejects_path: str) -> None:
    """Store matched listings and, separately, the listed films whose detail lookup failed."""
    sinks.parquet_sink(lookup.where(F.col("has_details")), matched_path)
    sinks.parquet_sink(lookup.where(~F.col("has_details")), rejects_path)


def code_of_file(source_file: str = "source_file"):
    """Genre code from a listing file name 'genre-<code>-...'; NULL when it does not match."""
    return F.regexp_extract(F.col(source_file), r"^genre-([0-9]+)-", 1).try_cast("int")


def period_of(date_col: str = "release_date", first: int = FIRST_PERIOD, last_year: int = LAST_YEAR):
    y = F.year(F.col(date_col))
    start = (F.lit(first) + F.lit(PERIOD_WIDTH) * F.floor((y - F.lit(first)) / F.lit(PERIOD_WIDTH))).cast("int")
    return F.when(y.between(first, last_year), start)


def period_grid(spark: SparkSession, details: DataFrame) -> DataFrame:
    """Every focus genre x five-year period with its distinct films, pages and over-cap flag."""
    codes = F.array(*[F.lit(c) for c in GENRE_CODES])
    grid = (spark.range(1).select(F.explode(codes).alias("genre_code"))
            .select("genre_code", F.explode(F.sequence(F.lit(FIRST_PERIOD), F.lit(LAST_PERIOD_START),
                                                       F.lit(PERIOD_WIDTH))).alias("period_start")))
    counted = (details.select(code_of_file().alias("genre_code"), period_of().alias("period_start"), "id_tmdb")
               .where(F.col("genre_code").isin(list(GENRE_CODES)) & F.col("period_start").isNotNull())
               .groupBy("genre_code", "period_start").agg(F.count_distinct("id_tmdb").alias("films")))
    films = F.coalesce(F.col("films"), F.lit(0)).cast("bigint")
    pages = F.ceil(films / F.lit(PAGE_SIZE)).cast("bigint")
    return (grid.join(F.broadcast(counted), ["genre_code", "period_start"], "left")  # <= 50 rows
            .select(F.col("genre_code").cast("int"), F.col("period_start").cast("int"),
                    (F.col("period_start") + PERIOD_WIDTH - 1).cast("int").alias("period_end"),
                    films.alias("films"), pages.alias("pages"), (pages > MAX_PAGES).alias("over_cap")))


def extraction_period_grid(spark: SparkSession, root: str) -> DataFrame:
    return period_grid(spark, table(spark, root, "film_details").select("source_file", "release_date", "id_tmdb"))


def batched_rows(details: DataFrame) -> DataFrame:
    """Trusted detail rows keyed for the batched JSON export."""
    y = F.year("release_date")
    start = (F.lit(FIRST_PERIOD) + F.lit(PERIOD_WIDTH) * F.floor((y - F.lit(FIRST_PERIOD)) / F.lit(PERIOD_WIDTH)))
    return details.select("id_tmdb", "imdb_id", "title", "genre", start.cast("int").alias("period_start"))


def details_batched_export(spark: SparkSession, root: str) -> DataFrame:
    return batched_rows(trusted_details(spark, root))


def write_batched_export(rows: DataFrame, path: str, size: int = BATCH_RECORDS) -> None:
    """JSON lines by genre and period, at most ``size`` records per file."""
    sinks.json_batched_sink(rows, path, ["genre", "period_start"], size)


def records_per_file_rollup(spark: SparkSession, root: str) -> DataFrame:
    from lakeforge.plans.films import genre_of_file
    d = table(spark, root, "film_details").select(genre_of_file().alias("genre"), "source_file")
    return file_counts(d, "genre", "source_file")


LANDING_COLUMNS = ["id_tmdb", "title", "release_date", "overview", "budget", "revenue", "imdb_id", "source_file",
                   "landed_at"]


def landing_rows(raw: DataFrame) -> DataFrame:
    return raw.select(*LANDING_COLUMNS, F.to_date("landed_at").alias("ingest_date"))


def raw_details_landing(spark: SparkSession, root: str) -> DataFrame:
    return landing_rows(read_raw_details(spark, f"{root}/film_details.parquet"))


def land_details(spark: SparkSession, raw_path: str, lake_root: str, compression: str | None = "gzip") -> str:
    """Land raw detail records with all their columns under ``{lake_root}/film_details/ingest_date=...``;
    reloading a day replaces only that day."""
    raw = spark.read.parquet(raw_path)
    return sinks.land_snapshot(sinks.with_ingest_date(raw), lake_root, "film_details",
                               "ingest_date", compression)


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per focus genre and period: films the search pages listed, how many have landed details,
    and the covered percentage (rounded to 2 places)."""
    lookup = detail_lookup(spark, root)
    per = lookup.groupBy("genre_code", "period_start").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("has_details").alias("with_details"))
    return per.withColumn("coverage_pct", F.round(F.col("with_details") * 100.0 / F.col("listed"), 2))


def pages_to_fetch(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Search pages without a good answer: those a slice reports or requested, up to ``max_pages``, less
    those that some request got with a result list.

    A slice's page numbers are sets of at most ``max_pages`` elements, so one aggregation is enough.
    """
    results = F.from_json("payload", "results array<string>").results
    asked = F.when(F.col("page") <= max_pages, F.col("page"))
    slices = pages.groupBy(*SLICE).agg(
        F.max("total_pages").alias("total"), F.collect_set(asked).alias("asked"),
        F.collect_set(F.when((F.col("status") == 200) & results.isNotNull(), asked)).alias("good"))
    reported = F.when(F.col("total") >= 1, F.sequence(F.lit(1), F.least("total", F.lit(max_pages)))).otherwise(F.array().cast("array<int>"))
    return slices.select(*SLICE, F.explode(F.array_except(F.array_union(reported, F.col("asked")), F.col("good"))).alias("page"))


def extraction_retry_plan(spark: SparkSession, root: str) -> DataFrame:
    """What the next extraction run has to fetch: search pages, and listed films without details."""
    pages = pages_to_fetch(table(spark, root, "listing_pages"))
    films = detail_lookup(spark, root).where("not has_details")
    none = F.lit(None)
    return pages.select(F.lit("page").alias("kind"), *SLICE, "page", none.cast("bigint").alias("id_tmdb")).union(
        films.select(F.lit("film"), none.cast("bigint"), "genre_code", "period_start", none.cast("int"), "id_tmdb"))
