"""Tables kept current by streaming jobs: changed rows replace stored ones, new rows are added.

Each batch writes the rows it changed to a partition of its own, and a row's newest version counts.  No
file that readers use is ever rewritten.  A batch that is run again after a crash reads what earlier
batches left and replaces only its own partition, so it ends with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.columns import null_safe_on
from lakeforge.plans import details_history, films
from lakeforge.plans.snapshots import SNAPSHOT_SCHEMA
from lakeforge.streaming.incremental import _file_stream, _read_or_empty

BATCH = "batch_id"
SALE = ["store_id", "sale_id"]
# A sale's values come from its last row in this order.
SALE_ORDER = ["snapshot_date", "landed_at", "line_no", "quantity", "unit_price", "product", "sale_date"]


@dataclass
class KeyedTable:
    """Rows stored at ``path``, one per value of ``keys``."""
    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: T.StructType

    def landed(self, before: int | None = None) -> DataFrame:
        """All stored versions, or those of batches before the given one."""
        rows = _read_or_empty(self.spark, self.path, T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())]))
        return rows if before is None else rows.where(F.col(BATCH) < before)

    def current(self, before: int | None = None) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        newest = self.landed(before).groupBy(*self.keys).agg(F.max_by(F.struct(*names), BATCH).alias("_row"))
        return newest.select("_row.*")

    def put(self, rows: DataFrame, batch_id: int) -> None:
        names = [f.name for f in self.schema.fields]
        rows.select(*names).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process all available rows, then stop; ``checkpoint`` keeps the progress."""
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# ---------------------------------------------------------------- current state of every sale

def _sales_table(spark: SparkSession, path: str) -> KeyedTable:
    fields = {f.name: f for f in SNAPSHOT_SCHEMA.fields}
    return KeyedTable(spark, path, SALE, T.StructType([
        *[fields[c] for c in SALE], T.StructField("last", T.StructType([fields[c] for c in SALE_ORDER])),
        T.StructField("days", T.ArrayType(T.DateType()))]))


def merge_sales(spark: SparkSession, inbox: str, table_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge newly landed daily files into the table of current sales.

    A sale keeps its last row and the days of its files.  Both only grow, so files may land in any order and
    more than once.
    """
    table = _sales_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(*SALE).agg(F.max(F.struct(*SALE_ORDER)).alias("last"), F.collect_set("snapshot_date").alias("days"))
        stored = table.current(batch_id)
        touched = stored.join(new, null_safe_on(stored, new, SALE), "left_semi")
        table.put(touched.unionByName(new).groupBy(*SALE).agg(
            F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")), batch_id)

    _run(_file_stream(spark, inbox, SNAPSHOT_SCHEMA, max_files), handle, checkpoint)


def read_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per sale with its latest values and the number of daily files that held it."""
    return _sales_table(spark, table_path).current().select(
        *SALE, "last.product", "last.quantity", "last.unit_price", "last.sale_date",
        (F.col("last.quantity") * F.col("last.unit_price")).alias("amount"), F.col("last.snapshot_date").alias("last_snapshot"),
        F.size("days").cast("bigint").alias("files"))


# ---------------------------------------------------------------- film model

def _fact_table(spark: SparkSession, path: str, credits: DataFrame) -> KeyedTable:
    none = films.clean_details(spark.createDataFrame([], films.DETAILS_RAW_SCHEMA))
    return KeyedTable(spark, path, ["film_id"], films.build_films(credits, none).select(*films.FACT_COLUMNS).schema)


def refresh_model(spark: SparkSession, credits: DataFrame, inbox: str, details_path: str, fact_path: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Recompute the fact rows of the films that newly landed detail files touch.

    ``credits`` are Trusted credits.  Landed details are kept at ``details_path``, since a film takes its values
    from all of them, whenever they landed.
    """
    facts = _fact_table(spark, fact_path, credits)
    none = spark.createDataFrame([], films.DETAILS_RAW_SCHEMA)
    details = KeyedTable(spark, details_path, [], films.clean_details(none).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        details.put(films.clean_details(batch), batch_id)
        landed = details.landed(batch_id + 1)
        touched = landed.where((F.col(BATCH) == batch_id) & F.col("imdb_id").isNotNull()).select(
            F.col("imdb_id").alias("film_id")).distinct()
        facts.put(films.build_films(
            credits.join(touched, "film_id", "left_semi"),
            landed.join(touched.withColumnRenamed("film_id", "imdb_id"), "imdb_id", "left_semi")), batch_id)

    _run(_file_stream(spark, inbox, films.DETAILS_RAW_SCHEMA, max_files), handle, checkpoint)


def read_fact(spark: SparkSession, credits: DataFrame, fact_path: str) -> DataFrame:
    return _fact_table(spark, fact_path, credits).current()


# ---------------------------------------------------------------- history of film details

def _history_table(spark: SparkSession, path: str) -> KeyedTable:
    none = details_history.states(spark.createDataFrame([], films.DETAILS_RAW_SCHEMA))
    return KeyedTable(spark, path, ["id_tmdb", "valid_from"], details_history.versions(none).schema)


def load_history(spark: SparkSession, inbox: str, history_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Add newly landed details to their history: close the versions they change and open new ones.

    Files land in the order of their ``landed_at``, and all records of one landing arrive together.
    """
    history = _history_table(spark, history_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        history.put(details_history.changed_versions(history.current(batch_id), batch), batch_id)

    _run(_file_stream(spark, inbox, films.DETAILS_RAW_SCHEMA, max_files), handle, checkpoint)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return _history_table(spark, history_path).current()
