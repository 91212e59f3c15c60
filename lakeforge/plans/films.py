"""Film data lake: Raw credits and details to Trusted tables, then the Refined galaxy model.

Trusted credits come from a pipe-CSV export (one row per film x artist, all text); Trusted
details from landed JSON records (one row per film and genre listing file).  The Refined model
has one fact row per film, seven dimensions and four many-to-many bridges (artist, associated
genre, production country, production company), so every analysis crosses at most one bridge and
a film counts once per group.

Scale notes:
* film attributes repeat on every credit row and one film may hold a large share of the credits,
  so credits are reduced per film (``min`` aggregates, map-side combined) before any join;
* each list is exploded on its own for its bridge, never country x company x credit together;
* dense keys use range partitions (:mod:`lakeforge.operators.keys`), never a global window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.columns import table
from lakeforge.functions import finance, nested, numbers, tags, text
from lakeforge.operators.aggregates import collapse_first, merge_sets
from lakeforge.operators.keys import surrogate_keys
from lakeforge.session import checkpoint_root

FOCUS_GENRES = ("Crime", "War")
# Genre listing files are named genre-{code}-{from}-{to}-{batch}.json; these are the focus codes.
GENRE_CODES = {80: "Crime", 10752: "War"}
# Substrings that mark a credits row as a focus film (the Portuguese spelling of War included).
CREDIT_GENRE_TERMS = ("Crime", "Guerra", "War")

CREDIT_COLUMNS = ["film_id", "title", "original_title", "release_year", "runtime_minutes", "genres",
                  "rating", "votes", "artist_gender", "character", "artist_name", "birth_year",
                  "death_year", "professions", "known_for"]
CREDITS_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CREDIT_COLUMNS])
CREDIT_INT_COLUMNS = ["release_year", "runtime_minutes", "votes", "birth_year", "death_year"]
CREDIT_PLACEHOLDER_COLUMNS = ["genres", "character", "known_for"]

COMPANY = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])
COUNTRY = T.StructType([T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())])
LANGUAGE = T.StructType([T.StructField("iso_639_1", T.StringType()), T.StructField("name", T.StringType())])
DETAILS_RAW_SCHEMA = T.StructType([
    T.StructField("id_tmdb", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()), T.StructField("overview", T.StringType()),
    T.StructField("poster_path", T.StringType()), T.StructField("backdrop_path", T.StringType()),
    T.StructField("production_companies", T.ArrayType(COMPANY)),
    T.StructField("production_countries", T.ArrayType(COUNTRY)),
    T.StructField("spoken_languages", T.ArrayType(LANGUAGE)),
    T.StructField("budget", T.LongType()), T.StructField("revenue", T.LongType()),
    T.StructField("vote_average", T.DoubleType()), T.StructField("adult", T.BooleanType()),
    T.StructField("belongs_to_collection", T.StructType([T.StructField("id", T.LongType()),
                                                         T.StructField("name", T.StringType())])),
    T.StructField("homepage", T.StringType()), T.StructField("imdb_id", T.StringType()),
    T.StructField("original_language", T.StringType()), T.StructField("popularity", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("tagline", T.StringType()),
    T.StructField("video", T.BooleanType()), T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
TRUSTED_DETAIL_COLUMNS = ["id_tmdb", "title", "release_date", "overview", "poster_path", "backdrop_path",
                          "budget", "revenue", "vote_average", "adult", "collection_id", "collection_name",
                          "homepage", "imdb_id", "original_language", "popularity", "status", "tagline",
                          "video", "source_file", "genre", "production_companies", "production_countries",
                          "spoken_languages"]
DETAIL_LISTS = ["production_companies", "production_countries", "spoken_languages"]
DESCRIPTIVE_COLUMNS = ["overview", "poster_path", "backdrop_path", "homepage", "status", "tagline", "video",
                       "source_file"]


# ---------------------------------------------------------------- Raw to Trusted

def read_raw_credits(spark: SparkSession, path: str) -> DataFrame:
    """The credits export through its declared all-nullable, all-text schema."""
    return spark.read.schema(CREDITS_RAW_SCHEMA).parquet(path)


def read_raw_details(spark: SparkSession, path: str) -> DataFrame:
    """Landed detail records through the declared schema, money as 64-bit integers."""
    return spark.read.schema(DETAILS_RAW_SCHEMA).parquet(path)


def clean_credits(raw: DataFrame) -> DataFrame:
    """Trusted credits of crime and war films.

    Order matters: blanks and placeholders become NULL and numbers are typed, exact repeats are
    dropped, and only then are titles normalised (rows equal only after that step all stay);
    the genre filter comes last.
    """
    blank = {c: text.blank_to_null(c) for c in CREDIT_COLUMNS}
    for c in CREDIT_PLACEHOLDER_COLUMNS:
        blank[c] = text.sentinel_to_null(blank[c], ["N"])
    typed = {c: blank[c] for c in CREDIT_COLUMNS}
    for c in CREDIT_INT_COLUMNS:
        typed[c] = numbers.plain_int(blank[c])
    typed["rating"] = numbers.plain_double(blank["rating"])
    df = raw.select(*[typed[c].alias(c) for c in CREDIT_COLUMNS]).distinct()
    df = df.select(*[F.lower(F.trim(F.col(c))).alias(c) if c in ("title", "original_title") else F.col(c)
                     for c in CREDIT_COLUMNS])
    return df.where(text.contains_any("genres", CREDIT_GENRE_TERMS))


def genre_of_file(source_file: str = "source_file"):
    """Focus genre from the code between 'genre-' and the next '-' of the file name."""
    code = F.regexp_extract(F.col(source_file), r"genre-([^-]*)-", 1)
    m = F.create_map(*[x for k, v in GENRE_CODES.items() for x in (F.lit(str(k)), F.lit(v))])
    return F.try_element_at(m, code.try_cast("bigint").cast("string"))


def clean_details(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trusted details: one row per landed record (no deduplication), nested lists kept.  ``keep`` names
    raw columns to carry along as they are."""
    out = {}
    string_cols = [f.name for f in DETAILS_RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    for c in string_cols:
        out[c] = text.blank_to_null(c)
    for c in ("title", "homepage"):
        out[c] = F.lower(F.trim(out[c]))
    for c in ("budget", "revenue"):
        out[c] = F.nullif(F.col(c), F.lit(0))
    for c in DETAIL_LISTS:
        out[c] = nested.empty_array_to_null(c)
    out["collection_id"] = F.col("belongs_to_collection.id")
    out["collection_name"] = F.col("belongs_to_collection.name")
    out["genre"] = genre_of_file("source_file")
    return raw.select(*[(out[c] if c in out else F.col(c)).alias(c) for c in TRUSTED_DETAIL_COLUMNS], *keep)


def write_trusted(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace a Trusted table with Parquet output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def trusted_credits(spark: SparkSession, root: str) -> DataFrame:
    return clean_credits(read_raw_credits(spark, f"{root}/film_credits.parquet"))


def trusted_details(spark: SparkSession, root: str) -> DataFrame:
    return clean_details(read_raw_details(spark, f"{root}/film_details.parquet"))


def run_trusted_jobs(spark: SparkSession, raw_root: str, trusted_root: str) -> dict[str, str]:
    """Clean both raw tables and replace the Trusted tables under ``trusted_root``."""
    paths = {"credits": f"{trusted_root}/credits", "details": f"{trusted_root}/details"}
    write_trusted(trusted_credits(spark, raw_root), paths["credits"])
    write_trusted(trusted_details(spark, raw_root), paths["details"])
    return paths


# ---------------------------------------------------------------- Flattened export

FLAT_COLUMNS = ["id_tmdb", "imdb_id", "title", "release_date", "budget", "revenue", "genre", "source_file"]


def flatten_details(details: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per record x company x country x spoken language, struct fields lifted.

    With ``keep_empty`` a NULL list counts as one NULL element, so no record is lost; without it
    the inner explode drops records lacking any list (the loss audited by :func:`explode_key_loss`).
    """
    explode = F.explode_outer if keep_empty else F.explode
    df = details.select(*FLAT_COLUMNS, *DETAIL_LISTS)
    df = df.select(*FLAT_COLUMNS, "production_countries", "spoken_languages",
                   explode("production_companies").alias("_co"))
    df = df.select(*FLAT_COLUMNS, "_co", "spoken_languages", explode("production_countries").alias("_cn"))
    df = df.select(*FLAT_COLUMNS, "_co", "_cn", explode("spoken_languages").alias("_lg"))
    return df.select(*FLAT_COLUMNS,
                     F.col("_co.name").alias("company_name"), F.col("_co.id").alias("company_id"),
                     F.col("_cn.iso_3166_1").alias("country_iso"), F.col("_cn.name").alias("country_name"),
                     F.col("_lg.iso_639_1").alias("language_iso"), F.col("_lg.name").alias("language_name"))


def flattened_details_export(spark: SparkSession, root: str) -> DataFrame:
    return flatten_details(trusted_details(spark, root))


def explode_key_loss(spark: SparkSession, root: str) -> DataFrame:
    """Records an inner flattening would lose: no row of the id has all three lists."""
    d = trusted_details(spark, root)
    complete = F.col("production_companies").isNotNull() & F.col("production_countries").isNotNull() & \
        F.col("spoken_languages").isNotNull()
    return d.groupBy("id_tmdb").agg(F.max(complete).alias("_ok")).where(~F.col("_ok")).select("id_tmdb")


def key_loss_between(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys present before a stage and absent after it."""
    return before.select(key).distinct().join(after.select(key).distinct(), [key], "left_anti")


# ---------------------------------------------------------------- Refined model

FILM_ATTRIBUTES = ["title", "original_title", "release_year", "runtime_minutes", "genres", "rating", "votes"]
DETAIL_ATTRIBUTES = ["id_tmdb", "release_date", "budget", "revenue", "vote_average", "adult", "collection_id",
                     "collection_name", "original_language", "popularity", "overview", "poster_path",
                     "backdrop_path", "homepage", "status", "tagline", "video", "source_file",
                     "production_companies", "production_countries"]
FACT_COLUMNS = ["film_id", "id_tmdb", "title", "original_title", "release_year", "release_date",
                "runtime_minutes", "rating", "vote_average", "votes", "popularity", "adult", "focus_class",
                "budget", "revenue", "profit", "roi", "decade", "profit_per_minute", "votes_per_minute",
                "collection_id", "collection_name", "original_language"]
REQUIRED = ["rating", "votes", "release_year", "budget", "revenue"]


def film_attributes(credits: DataFrame) -> DataFrame:
    """One row per film: each attribute is its smallest non-NULL value over the film's credit rows."""
    return credits.groupBy("film_id").agg(*[F.min(c).alias(c) for c in FILM_ATTRIBUTES])


def collapse_details(details: DataFrame) -> DataFrame:
    """One row per imdb_id: each column from the first record by (source_file, id_tmdb) where it is set."""
    keyed = details.where(F.col("imdb_id").isNotNull())
    return collapse_first(keyed, "imdb_id", ["source_file", "id_tmdb"], DETAIL_ATTRIBUTES)


def build_films(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Fact rows without the surrogate key (film grain, derived measures), plus the list columns."""
    films = film_attributes(credits).join(
        collapse_details(details).withColumnRenamed("imdb_id", "film_id"), "film_id", "inner")
    for c in REQUIRED:
        films = films.where(F.col(c).isNotNull())
    return films.select(
        *[c for c in FILM_ATTRIBUTES if c != "genres"], "film_id", "genres",
        *[c for c in DETAIL_ATTRIBUTES],
        tags.classify_tags(tags.split_tags("genres"), FOCUS_GENRES).alias("focus_class"),
        finance.profit().alias("profit"),
        finance.roi().alias("roi"),
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"),
        finance.per_minute(finance.profit()).alias("profit_per_minute"),
        finance.per_minute("votes").alias("votes_per_minute"),
    )


@dataclass
class FilmModel:
    """The Refined model over Trusted credits and details.

    ``films`` (film grain, derived measures and list columns) is materialised once with a reliable
    checkpoint when the consumer reads it several times (dimensions, bridges, keys, multi-pass
    quantiles): recomputing it would repeat the credit deduplication and both per-film reductions
    each time, and range sampling for keys would run the cleaning twice.  Single-pass analyses
    pass ``materialize=False`` and read it lazily.
    """

    credits: DataFrame
    details: DataFrame
    materialize: bool = True

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str, materialize: bool = True) -> "FilmModel":
        return cls(trusted_credits(spark, root), trusted_details(spark, root), materialize)

    @classmethod
    def from_trusted(cls, spark: SparkSession, credits_path: str, details_path: str) -> "FilmModel":
        """Read the Trusted tables through the column subsets the model needs."""
        credit_cols = ["film_id", "artist_name", "artist_gender", "professions", "known_for", "birth_year",
                       "death_year"] + FILM_ATTRIBUTES
        detail_cols = ["imdb_id"] + DETAIL_ATTRIBUTES
        return cls(spark.read.parquet(credits_path).select(*credit_cols),
                   spark.read.parquet(details_path).select(*detail_cols))

    @cached_property
    def films(self) -> DataFrame:
        films = build_films(self.credits, self.details)
        if not self.materialize:
            return films
        checkpoint_root(films.sparkSession)
        return films.checkpoint(eager=True)

    @cached_property
    def keyed_films(self) -> DataFrame:
        """``films`` with film_key = 1..N in film_id order."""
        return surrogate_keys(self.films, ["film_id"], "film_key")

    # -- bridge pairs (natural keys) ------------------------------------------------------
    def with_members(self, member: str, columns=("film_id",)) -> DataFrame:
        """Fact rows repeated once per distinct member of one list ('genre', 'country_name' or
        'company_name'); exploded in place, so no join back to the fact is needed."""
        lists = {
            "genre": tags.residual_tags(tags.split_tags("genres"), FOCUS_GENRES),
            "country_name": F.filter("production_countries.name", lambda x: x.isNotNull()),
            "company_name": F.filter("production_companies.name", lambda x: x.isNotNull()),
        }
        return self.films.select(*columns, F.explode(F.array_distinct(lists[member])).alias(member))

    @cached_property
    def genre_pairs(self) -> DataFrame:
        return self.with_members("genre")

    @cached_property
    def country_pairs(self) -> DataFrame:
        return self.with_members("country_name")

    @cached_property
    def company_pairs(self) -> DataFrame:
        return self.with_members("company_name")

    @cached_property
    def artist_pairs(self) -> DataFrame:
        # distinct first: the combine step collapses a film's repeated credit rows before the join
        pairs = self.credits.where(F.col("artist_name").isNotNull()).select("film_id", "artist_name").distinct()
        return pairs.join(self.films.select("film_id"), "film_id", "left_semi")

    # -- dimensions -----------------------------------------------------------------------
    @cached_property
    def artist_dim(self) -> DataFrame:
        merged = merge_sets(self.credits.where(F.col("artist_name").isNotNull()), "artist_name",
                            {"genders": "artist_gender", "professions": "professions", "known_for": "known_for"},
                            mins={"birth_year": "birth_year"}, maxs={"death_year": "death_year"})
        return surrogate_keys(merged, ["artist_name"], "artist_key").select(
            "artist_key", "artist_name", "genders", "professions", "known_for", "birth_year", "death_year")

    @cached_property
    def franchise_dim(self) -> DataFrame:
        f = (self.films.where(F.col("collection_id").isNotNull())
             .groupBy("collection_id", "collection_name").agg(F.count_distinct("film_id").alias("films")))
        return surrogate_keys(f, ["collection_id", "collection_name"], "franchise_key")

    @cached_property
    def details_dim(self) -> DataFrame:
        d = self.films.select(*DESCRIPTIVE_COLUMNS).distinct()
        return surrogate_keys(d, DESCRIPTIVE_COLUMNS, "details_key")

    @cached_property
    def language_dim(self) -> DataFrame:
        """Each original language of the films; films without one share a row."""
        return surrogate_keys(self.films.select("original_language").distinct(), ["original_language"], "language_key")

    def _member_dim(self, pairs: DataFrame, name: str, key: str) -> DataFrame:
        return surrogate_keys(pairs.select(name).distinct(), [name], key)

    @cached_property
    def genre_dim(self) -> DataFrame:
        return self._member_dim(self.genre_pairs, "genre", "genre_key")

    @cached_property
    def country_dim(self) -> DataFrame:
        return self._member_dim(self.country_pairs, "country_name", "country_key")

    @cached_property
    def company_dim(self) -> DataFrame:
        return self._member_dim(self.company_pairs, "company_name", "company_key")

    # -- keyed fact and bridges -------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        """Fact with film_key and the foreign keys to franchise, details and language."""
        keyed = self.keyed_films.select("film_key", *FACT_COLUMNS, *DESCRIPTIVE_COLUMNS)
        fr = self.franchise_dim.select("franchise_key", F.col("collection_id").alias("_id"), F.col("collection_name").alias("_name"))
        de = self.details_dim
        la = self.language_dim
        out = keyed.join(fr, (F.col("collection_id") == F.col("_id")) & F.col("collection_name").eqNullSafe(F.col("_name")), "left")
        cond = None
        for c in DESCRIPTIVE_COLUMNS:
            t = out[c].eqNullSafe(de[c])
            cond = t if cond is None else cond & t
        out = out.join(de, cond, "left")
        out = out.select(*[out[c] for c in ["film_key", *FACT_COLUMNS, "franchise_key"]], de["details_key"])
        return out.join(la, out["original_language"].eqNullSafe(la["original_language"]), "left").drop(la["original_language"]).select(
            "film_key", *FACT_COLUMNS, "franchise_key", "details_key", "language_key")

    def _bridge(self, pairs: DataFrame, dim: DataFrame, name: str, key: str) -> DataFrame:
        return pairs.join(dim, name, "inner").select("film_id", name, key)

    @cached_property
    def genre_bridge(self) -> DataFrame:
        return self._bridge(self.genre_pairs, self.genre_dim, "genre", "genre_key")

    @cached_property
    def country_bridge(self) -> DataFrame:
        return self._bridge(self.country_pairs, self.country_dim, "country_name", "country_key")

    @cached_property
    def company_bridge(self) -> DataFrame:
        return self._bridge(self.company_pairs, self.company_dim, "company_name", "company_key")

    @cached_property
    def artist_bridge(self) -> DataFrame:
        return self._bridge(self.artist_pairs, self.artist_dim.select("artist_name", "artist_key"),
                            "artist_name", "artist_key")

    def materialized_tables(self) -> dict[str, DataFrame]:
        """The twelve tables with each one materialised once, as the model job's writes do, so
        checks that read a table several times never recompute it."""
        out = {}
        for name, df in self.tables().items():
            out[name] = df if name.startswith("dim_") else df.checkpoint(eager=True)  # dims are keyed checkpoints
        return out

    def tables(self) -> dict[str, DataFrame]:
        """The twelve Refined tables; bridges carry both the film key and the member key."""
        keys = self.keyed_films.select("film_id", "film_key")

        def keyed(bridge: DataFrame) -> DataFrame:
            return bridge.join(keys, "film_id", "inner").select("film_key", *bridge.columns)

        return {
            "fact_film": self.fact,
            "dim_artist": self.artist_dim,
            "dim_franchise": self.franchise_dim,
            "dim_details": self.details_dim,
            "dim_genre": self.genre_dim,
            "dim_language": self.language_dim,
            "dim_country": self.country_dim,
            "dim_company": self.company_dim,
            "bridge_film_artist": keyed(self.artist_bridge),
            "bridge_film_genre": keyed(self.genre_bridge),
            "bridge_film_country": keyed(self.country_bridge),
            "bridge_film_company": keyed(self.company_bridge),
        }


# ---------------------------------------------------------------- Count gate and model job

# Default expected counts of the count gate (joined credit rows and distinct films).
DEFAULT_GATE = {"expected_rows": 6279, "expected_films": 1556}


def count_gate(credits: DataFrame, details: DataFrame, expected_rows: int, expected_films: int) -> DataFrame:
    """Rows and films of credits x details joined on film_id = imdb_id with the required values set.

    The pair count is computed from per-film counts on each side, so a film holding a large share
    of the credits never materialises its joined rows.
    """
    c = (credits.where(F.col("film_id").isNotNull() & F.col("rating").isNotNull() & F.col("votes").isNotNull()
                       & F.col("release_year").isNotNull())
         .groupBy("film_id").agg(F.count(F.lit(1)).alias("_c")))
    d = (details.where(F.col("imdb_id").isNotNull() & F.col("budget").isNotNull() & F.col("revenue").isNotNull())
         .groupBy(F.col("imdb_id").alias("film_id")).agg(F.count(F.lit(1)).alias("_d")))
    j = c.join(d, "film_id", "inner")
    return j.agg(F.lit(expected_rows).cast("bigint").alias("expected_rows"),
                 F.coalesce(F.sum(F.col("_c") * F.col("_d")), F.lit(0)).cast("bigint").alias("actual_rows"),
                 F.lit(expected_films).cast("bigint").alias("expected_films"),
                 F.count(F.lit(1)).cast("bigint").alias("actual_films")).select(
        "expected_rows", "actual_rows", "expected_films", "actual_films",
        ((F.col("actual_rows") == F.col("expected_rows")) & (F.col("actual_films") == F.col("expected_films")))
        .alias("passed"))


def model_count_gate(spark: SparkSession, root: str, expected_rows: int = DEFAULT_GATE["expected_rows"],
                     expected_films: int = DEFAULT_GATE["expected_films"]) -> DataFrame:
    return count_gate(trusted_credits(spark, root), trusted_details(spark, root), expected_rows, expected_films)


def missing_films(raw_credits: DataFrame, credits: DataFrame, details: DataFrame) -> DataFrame:
    """Every film that the model lacks, with all reasons: film_id, id_tmdb, reasons.

    Raw credits, Trusted credits and details each say what they know of a film, and one aggregation
    brings it together, combined before the shuffle.  Films whose details name no imdb_id have no film_id.
    """
    facts = ["credited", "in_genre", "detailed", "rating", "votes", "release_year", "budget", "revenue"]

    def known(film_id: str, id_tmdb=F.lit(None), **found) -> list:
        return [F.col(film_id).alias("film_id"), id_tmdb.cast("bigint").alias("id_tmdb"), *[found.get(f, F.lit(False)).alias(f) for f in facts]]

    money = {c: F.col(c).isNotNull() for c in ("budget", "revenue")}
    unnamed = details.where("id_tmdb is not null").groupBy("id_tmdb").agg(
        F.max("imdb_id").alias("imdb_id"), *[F.max(found).alias(c) for c, found in money.items()]).where("imdb_id is null")
    named = (raw_credits.where("film_id <> ''").select(*known("film_id", credited=F.lit(True)))
             .union(credits.where("film_id is not null").select(*known("film_id", in_genre=F.lit(True), **{
                 c: F.col(c).isNotNull() for c in ("rating", "votes", "release_year")})))
             .union(details.where("imdb_id is not null").select(*known("imdb_id", F.col("id_tmdb"), detailed=F.lit(True), **money)))
             .groupBy("film_id").agg(F.min("id_tmdb").alias("id_tmdb"), *[F.max(f).alias(f) for f in facts]))
    films = named.union(unnamed.select(*known("imdb_id", F.col("id_tmdb"), detailed=F.lit(True), **{c: F.col(c) for c in money})))
    reasons = {
        "no_imdb_id": F.col("film_id").isNull(),
        "no_credits": ~F.col("credited"),
        "other_genre": F.col("credited") & ~F.col("in_genre"),
        "no_details": ~F.col("detailed"),
        **{f"no_{c}": F.col("in_genre") & ~F.col(c) for c in ("rating", "votes", "release_year")},
        **{f"no_{c}": F.col("detailed") & ~F.col(c) for c in money},
    }
    listed = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()]))
    return films.select("film_id", "id_tmdb", listed.alias("reasons")).where(F.size("reasons") > 0)


def model_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Why each film outside the model is missing from it."""
    return missing_films(read_raw_credits(spark, f"{root}/film_credits.parquet"), trusted_credits(spark, root), trusted_details(spark, root))


class CountGateFailed(RuntimeError):
    pass


def run_galaxy_job(spark: SparkSession, credits_path: str, details_path: str, refined_root: str,
                   expected: dict[str, int] | None = None, register: bool = True,
                   table_prefix: str = "refined_") -> dict[str, str]:
    """Trusted to Refined in one job: gate, build, write each table to a new run folder, register.

    The fact is partitioned by decade.  Every run writes below a fresh ``run=<id>`` folder so a
    failed run never leaves a half-replaced model; catalog entries point at the newest run.
    """
    import uuid
    from datetime import datetime, timezone

    model = FilmModel.from_trusted(spark, credits_path, details_path)
    if expected is not None:
        gate = count_gate(model.credits, model.details, expected["expected_rows"], expected["expected_films"])
        row = gate.first()
        if not row["passed"]:
            raise CountGateFailed(f"count gate failed: {row.asDict()}")
    run = f"{refined_root.rstrip('/')}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    paths = {}
    for name, df in model.tables().items():
        path = f"{run}/{name}"
        w = df.write.mode("errorifexists")
        if name == "fact_film":
            w = w.partitionBy("decade")
        w.parquet(path)
        paths[name] = path
    if register:  # only now, so that the catalog never mixes the keys of two runs
        from lakeforge.sources.sinks import catalog_table
        for name, path in paths.items():
            catalog_table(spark, table_prefix + name, path, "parquet")
    return paths


# ---------------------------------------------------------------- query entry points

def galaxy_model(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).keyed_films.select("film_key", *FACT_COLUMNS)


def star_model(spark: SparkSession, root: str) -> DataFrame:
    from lakeforge.plans.star import star_fact
    return star_fact(trusted_credits(spark, root), trusted_details(spark, root))


def artist_dimension(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).artist_dim


def franchise_dimension(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).franchise_dim.select("franchise_key", "collection_id",
                                                                "collection_name", "films")


def details_dimension(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).details_dim.select("details_key", *DESCRIPTIVE_COLUMNS)


def genre_bridge(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).genre_bridge


def country_bridge(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).country_bridge


def company_bridge(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).company_bridge


def artist_bridge(spark: SparkSession, root: str) -> DataFrame:
    return FilmModel.from_raw(spark, root).artist_bridge


def overview_word_count(spark: SparkSession, root: str) -> DataFrame:
    from lakeforge.operators.aggregates import word_count
    return word_count(table(spark, root, "film_details").select("overview"), "overview")


def title_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    from lakeforge.functions.hashing import sha1_hex
    d = table(spark, root, "film_details")
    return (d.groupBy("id_tmdb", "source_file").agg(F.min("title").alias("title"))
            .select("id_tmdb", "source_file", sha1_hex("title").alias("title_sha1")))


def artist_top_three_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per artist the three best film ratings; the top-3 is a bounded per-artist window limit."""
    return top_three_ratings(trusted_credits(spark, root))


def top_three_ratings(credits: DataFrame) -> DataFrame:
    """The same from Trusted credits.  A film has one rating, the smallest on any of its rows."""
    ratings = credits.groupBy(F.col("film_id").alias("_film")).agg(F.min("rating").alias("rating"))
    per_film = (credits.where("artist_name is not null and rating is not null").select("artist_name", "film_id").distinct()
                .join(ratings, F.col("film_id").eqNullSafe(F.col("_film"))))
    w = Window.partitionBy("artist_name").orderBy(F.col("rating").desc(), F.col("film_id"))
    top = per_film.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
    agg = top.groupBy("artist_name").agg(F.sort_array(F.collect_list("rating"), asc=False).alias("top_ratings"))
    return agg.select("artist_name", "top_ratings",
                      (F.aggregate("top_ratings", F.lit(0.0), lambda a, x: a + x) / F.lit(3.0)).alias("score"))
