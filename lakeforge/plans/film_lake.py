"""The whole film lake from its raw files: CSV credits and JSON details to Trusted, then to Refined.

Credits arrive as a pipe-separated export whose cells may hold separators, quotes and line breaks.
Details arrive as JSON arrays, one file per request batch; records leave out the fields that they lack, and the
file's name tells the genre that was asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.plans import films
from lakeforge.sources import readers, sinks

FILE_COLUMNS = ["source_file", "landed_at"]  # known from the file, not in its records
DETAIL_FILE_SCHEMA = T.StructType([f for f in films.DETAILS_RAW_SCHEMA.fields if f.name not in FILE_COLUMNS])
COMBINED_COLUMNS = [c for f in DETAIL_FILE_SCHEMA.fields
                    for c in (["collection_id", "collection_name"] if f.name == "belongs_to_collection" else [f.name])]


def read_credit_export(spark: SparkSession, path: str) -> DataFrame:
    """Credit rows of all CSV files below ``path``, every cell as text."""
    return readers.csv_scan_typed(spark, path, films.CREDITS_RAW_SCHEMA, sep="|", multiline=True)


def read_detail_files(spark: SparkSession, path: str, schema: T.StructType = DETAIL_FILE_SCHEMA) -> DataFrame:
    """Detail records of all JSON files below ``path`` with the name of their file.  Fields are matched by
    name; those that a record or a whole file lacks are NULL."""
    return readers.file_lineage(readers.json_scan_nested(spark, path, schema)).drop("source_path", "source_stem")


def refresh_film_lake(spark: SparkSession, credits_path: str, details_path: str, lake_root: str,
                      register: bool = True) -> DataFrame:
    """Rebuild both Trusted and all twelve Refined tables: zone, table_name and rows as read back.

    Refined is built from the written Trusted tables.  Tables get their names in the catalog only after
    all of them are written, so a failed run leaves the previous model in place.
    """
    root = lake_root.rstrip("/")
    trusted = {"trusted_credits": f"{root}/trusted/credits", "trusted_details": f"{root}/trusted/details"}
    films.write_trusted(films.clean_credits(read_credit_export(spark, credits_path)), trusted["trusted_credits"])
    films.write_trusted(films.clean_details(read_detail_files(spark, details_path)), trusted["trusted_details"])
    refined = films.run_galaxy_job(spark, *trusted.values(), f"{root}/refined", register=register)
    if register:
        for name, path in trusted.items():
            sinks.catalog_table(spark, name, path)
    return spark.createDataFrame(
        [(zone, name, spark.read.parquet(path).count()) for zone, paths in (("trusted", trusted), ("refined", refined))
         for name, path in paths.items()], "zone string, table_name string, rows bigint")


def combine_details(spark: SparkSession, details_path: str) -> DataFrame:
    """All landed detail records in one flat table, as landed: text is neither trimmed nor emptied."""
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "release_date" else f.dataType)
                            for f in DETAIL_FILE_SCHEMA.fields])
    rows = read_detail_files(spark, details_path, as_text)
    return rows.select("*", F.col("belongs_to_collection.id").alias("collection_id"),
                       F.col("belongs_to_collection.name").alias("collection_name"),
                       F.coalesce(films.genre_of_file(), F.lit("Unknown")).alias("genre")).select(
        *COMBINED_COLUMNS, "source_file", "genre")


def export_combined_details(combined: DataFrame, path: str) -> None:
    """The combined table as pipe-separated CSV, its lists as JSON text."""
    lists = [f.name for f in combined.schema.fields if isinstance(f.dataType, T.ArrayType)]
    sinks.csv_sink(combined.withColumns({c: F.to_json(c) for c in lists}), path, "|")
