"""Library questions over the denormalised books table (one row per book with its author and
publisher)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.operators.ranking import top_k
from lakeforge.sources import sinks

# The three southern states whose publishers count as local.
SOUTHERN_STATES = ["PR", "SC", "RS"]


def books_after_2014(spark: SparkSession, root: str) -> DataFrame:
    b = table(spark, root, "books")
    return b.where(F.col("published") >= F.lit(dt.date(2015, 1, 1))).select("book_id", "title", "published")


def dearest_books(spark: SparkSession, root: str) -> DataFrame:
    b = table(spark, root, "books").select("book_id", "title", "price", "author_name", "publisher_name")
    return top_k(b, [F.col("price").desc(), F.col("book_id")], 10)


def books_per_publisher_location(spark: SparkSession, root: str) -> DataFrame:
    b = table(spark, root, "books")
    return b.groupBy("publisher_id").agg(F.min("publisher_name").alias("publisher_name"),
                                         F.min("publisher_state").alias("publisher_state"),
                                         F.min("publisher_city").alias("publisher_city"),
                                         F.count(F.lit(1)).alias("books"))


def _per_author(b: DataFrame) -> DataFrame:
    return b.groupBy("author_id").agg(F.min("author_name").alias("author_name"), F.count(F.lit(1)).alias("books"))


def books_per_author(spark: SparkSession, root: str) -> DataFrame:
    return _per_author(table(spark, root, "books"))


def most_published_author(spark: SparkSession, root: str) -> DataFrame:
    per = _per_author(table(spark, root, "books"))
    return per.orderBy(F.col("books").desc(), F.col("author_id")).limit(1)


def authors_outside_states(spark: SparkSession, root: str) -> DataFrame:
    b = table(spark, root, "books")
    outside = b.where(~F.col("publisher_state").isin(SOUTHERN_STATES)).select("author_id").distinct()
    names = b.groupBy("author_id").agg(F.min("author_name").alias("author_name"))
    return names.join(outside, "author_id", "left_semi")


def largest_publishers(spark: SparkSession, root: str) -> DataFrame:
    b = table(spark, root, "books")
    per = b.groupBy("publisher_id").agg(F.min("publisher_name").alias("publisher_name"),
                                        F.count(F.lit(1)).alias("books"))
    return top_k(per, [F.col("books").desc(), F.col("publisher_id")], 5)


def export_csv(df: DataFrame, path: str) -> None:
    """Small ranked results go out as one CSV file with a header, in position order."""
    sinks.csv_sink(df.orderBy("position"), path, ",", single=True)
