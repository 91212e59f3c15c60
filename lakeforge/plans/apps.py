"""App-store catalog: repair shifted lines, deduplicate, parse decorated numbers, then report.

The catalog is a text export where a line may miss its category, so every later cell sits one
column to the left and the last cell is empty.  Row position is carried by ``row_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.functions.numbers import parse_number, plain_double
from lakeforge.operators.clean import repair_shifted_rows
from lakeforge.operators.ranking import dedup_keep_first, top_k
from lakeforge.sources import sinks

TEXT_COLUMNS = ["app", "category", "rating", "reviews", "size", "installs", "type", "price", "content_rating",
                "genres", "last_updated", "current_ver", "android_ver"]
CATEGORY_PATTERN = r"^[A-Z_]+$"  # categories are upper-case words joined by underscores
MATURE = "Mature 17+"


def shifted(raw: DataFrame):
    """A line lost its category: last cell empty and the category cell is not a category."""
    return (F.col("android_ver").isNull() & F.col("category").isNotNull()
            & ~F.col("category").rlike(CATEGORY_PATTERN))


def repaired_lines(raw: DataFrame) -> DataFrame:
    """The raw lines the repair step will shift (a report for review)."""
    return raw.where(shifted(raw))


def clean_catalog(raw: DataFrame) -> DataFrame:
    fixed = repair_shifted_rows(raw.select("row_no", *TEXT_COLUMNS), shifted(raw), TEXT_COLUMNS, "category")
    unique = fixed.groupBy(*TEXT_COLUMNS).agg(F.min("row_no").alias("row_no"))
    return unique.select(
        "row_no", "app", "category",
        plain_double("rating").alias("rating"),
        parse_number("reviews", "$,+", "bigint", default=0).alias("reviews"),
        "size",
        parse_number("installs", "$,+", "bigint").alias("installs"),
        "type",
        parse_number("price", "$", "double").alias("price"),
        "content_rating", "genres", "last_updated", "current_ver", "android_ver")


def app_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_catalog(table(spark, root, "app_listings"))


def run_catalog_job(spark: SparkSession, raw_path: str, out_path: str, repaired_path: str) -> None:
    raw = spark.read.parquet(raw_path)
    sinks.parquet_sink(repaired_lines(raw), repaired_path)
    sinks.parquet_sink(clean_catalog(raw), out_path)


def incomplete_app_rows(spark: SparkSession, root: str, allow=()) -> DataFrame:
    raw = table(spark, root, "app_listings")
    out = raw.where(F.col("android_ver").isNull())
    if allow:
        out = out.where(~F.col("row_no").isin(list(allow)))
    return out.select("row_no", "app", "category")


def first_per_app(catalog: DataFrame) -> DataFrame:
    return dedup_keep_first(catalog, ["app"], ["row_no"])


def app_top_installs(spark: SparkSession, root: str) -> DataFrame:
    c = app_catalog_clean(spark, root).select("row_no", "app", "installs")
    return top_k(c, [F.col("installs").desc_nulls_last(), F.col("app"), F.col("row_no")], 5)


def app_category_mix(spark: SparkSession, root: str) -> DataFrame:
    c = app_catalog_clean(spark, root).where(F.col("category").isNotNull())
    total = c.agg(F.count(F.lit(1))).scalar()
    per = c.groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
    return per.select("category", "lines", F.round(F.col("lines") * 100.0 / total, 2).alias("pct"))


def app_dearest(spark: SparkSession, root: str) -> DataFrame:
    c = app_catalog_clean(spark, root)
    return c.where(F.col("price") == c.agg(F.max("price")).scalar()).select("row_no", "app", "price")


def app_most_versions(spark: SparkSession, root: str) -> DataFrame:
    per = app_catalog_clean(spark, root).groupBy("app").agg(F.count(F.lit(1)).alias("lines"))
    return top_k(per, [F.col("lines").desc(), F.col("app")], 10)


def app_top_reviews(spark: SparkSession, root: str) -> DataFrame:
    first = first_per_app(app_catalog_clean(spark, root)).select("app", "reviews")
    return top_k(first, [F.col("reviews").desc(), F.col("app")], 10)


def app_mature_count(spark: SparkSession, root: str) -> DataFrame:
    first = first_per_app(app_catalog_clean(spark, root))
    return first.agg(F.count_if(F.col("content_rating") == MATURE).alias("apps"))


def above_average_apps(spark: SparkSession, root: str) -> DataFrame:
    first = first_per_app(app_catalog_clean(spark, root))
    return first.where(F.col("price") > first.agg(F.avg("price")).scalar()).select("app", "price")


def catalog_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The catalog analysis as one set of tables: repaired lines, the cleaned catalog and every
    report over it."""
    raw = table(spark, root, "app_listings")
    return {"repaired_lines": repaired_lines(raw), "catalog": clean_catalog(raw),
            "top_installs": app_top_installs(spark, root), "category_mix": app_category_mix(spark, root),
            "dearest": app_dearest(spark, root), "most_versions": app_most_versions(spark, root),
            "top_reviews": app_top_reviews(spark, root), "mature_count": app_mature_count(spark, root),
            "above_average": above_average_apps(spark, root)}
