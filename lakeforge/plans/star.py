"""The superseded star model: one fact row per film x artist x company x country x genre.

Kept to document why the galaxy model replaced it: every list multiplies the film's rows, so
money columns at this grain are not additive (see ``star_fanout_audit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions import finance, tags
from lakeforge.operators.joins import join_measured
from lakeforge.operators.keys import surrogate_keys
from lakeforge.plans.films import FOCUS_GENRES
from lakeforge.session import checkpoint_root

STAR_REQUIRED = ["film_id", "rating", "votes", "release_year", "budget", "revenue"]


LISTS = {"genre_name": "genre_names", "company_name": "company_names", "country_name": "country_names"}


def film_rows(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Credits joined to every detail record of the film, with its lists still whole."""
    d = details.select(F.col("imdb_id").alias("film_id"), "id_tmdb", "budget", "revenue", "popularity",
                       "release_date", "production_companies", "production_countries", "genre")
    j = credits.join(d, "film_id", "inner")
    for c in STAR_REQUIRED:
        j = j.where(F.col(c).isNotNull())
    return j.select("film_id", "id_tmdb", "title", "release_year", "rating", "votes", "budget", "revenue",
                    finance.profit().alias("profit"), finance.roi().alias("roi"),
                    (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"),
                    "artist_name", "artist_gender", tags.split_tags("genres").alias("genre_names"),
                    F.col("production_companies.name").alias("company_names"),
                    F.col("production_countries.name").alias("country_names"),
                    tags.classify_tags(tags.split_tags("genres"), FOCUS_GENRES).alias("focus_class"))


def star_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions of :func:`film_rows`.  Each list is exploded alone, after equal lists became one,
    so the multiplied rows of the fact are never searched for distinct values."""
    def dim(cols, key):
        if cols[0] in LISTS:
            lists = rows.select(LISTS[cols[0]]).distinct()
            return surrogate_keys(lists.select(F.explode_outer(LISTS[cols[0]]).alias(cols[0])).distinct(), cols, key)
        return surrogate_keys(rows.select(*cols).distinct(), cols, key)

    return {
        "dim_film": dim(["film_id", "title", "release_year"], "film_key"),
        "dim_artist": dim(["artist_name", "artist_gender"], "artist_key"),
        "dim_genre": dim(["genre_name"], "genre_key"),
        "dim_company": dim(["company_name"], "company_key"),
        "dim_country": dim(["country_name"], "country_key"),
        "dim_decade": dim(["decade"], "decade_key"),
        "dim_focus": dim(["focus_class"], "focus_key"),
    }


def star_schema(credits: DataFrame, details: DataFrame) -> dict[str, DataFrame]:
    """Fact at exploded grain with its seven dimensions; keys resolved null-safely.

    Keys of single values are joined before the lists multiply the rows.  Dimensions are counted and
    broadcast if they are small."""
    rows = film_rows(credits, details)
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)  # read by all seven dimensions and the fact
    dims = star_dimensions(rows)
    fact = rows
    for name, d in sorted(dims.items(), key=lambda item: item[1].columns[1] in LISTS):
        if d.columns[1] in LISTS:
            fact = fact.select("*", F.explode_outer(LISTS[d.columns[1]]).alias(d.columns[1])).drop(LISTS[d.columns[1]])
        key = [c for c in d.columns if c.endswith("_key")][0]
        natural = [c for c in d.columns if c != key]
        cond = None
        for c in natural:
            t = fact[c].eqNullSafe(d[c])
            cond = t if cond is None else cond & t
        fact = join_measured(fact, d, cond, "left").select(*[fact[c] for c in fact.columns], d[key])
    out = dict(dims)
    out["fact_star"] = fact.select("film_key", "artist_key", "genre_key", "company_key", "country_key",
                                   "decade_key", "focus_key", "id_tmdb", "rating", "votes", "budget", "revenue",
                                   "profit", "roi")
    return out


def star_fact(credits: DataFrame, details: DataFrame) -> DataFrame:
    return star_schema(credits, details)["fact_star"]
