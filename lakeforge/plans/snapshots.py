"""Daily sales files: one report row per store and day.

Each store lands a file per day that copies its recent sales.  A file that lands again replaces
the earlier copy: only rows with the file's latest ``landed_at`` count, exact repeats once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.columns import table
from lakeforge.operators.aggregates import snapshot_summary

FILE_KEY = ["store_id", "snapshot_date"]
PREVIEW_LINES = 9
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("sale_id", T.LongType()),
    T.StructField("product", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)), T.StructField("sale_date", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
REPORT_COLUMNS = ["store_id", "snapshot_date", "lines", "first_sale_id", "first_sale_date", "last_sale_id",
                  "last_sale_date", "distinct_products", "preview"]


def latest_landing(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest landing, exact repeats once.

    The latest landing per file is a map-side-combined ``max`` joined back on (file, landed_at),
    not a window per file, so one very large file is never sorted in a single task."""
    latest = rows.groupBy(*FILE_KEY).agg(F.max("landed_at").alias("landed_at"))
    return rows.join(latest, [*FILE_KEY, "landed_at"], "left_semi").distinct()


def summarize_files(rows: DataFrame) -> DataFrame:
    current = latest_landing(rows)
    s = snapshot_summary(current, FILE_KEY, "line_no", "sale_id", {"sale_id": "sale_id", "sale_date": "sale_date"},
                         "product", PREVIEW_LINES)
    return s.select(*REPORT_COLUMNS)


def sales_snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_files(table(spark, root, "sales_snapshots"))


def restatements(rows: DataFrame) -> DataFrame:
    """Credits and debits each file posts: a new sale credits its amount, a sale whose amount differs from
    the one in the store's last earlier file that holds it credits the new amount and debits the old.

    The windows run over one sale's files, so no partition grows with a store.
    """
    versions = rows.groupBy(*FILE_KEY, "sale_id").agg(
        F.max_by(F.col("quantity") * F.col("unit_price"), F.struct("landed_at", "line_no", "quantity", "unit_price")).alias("amount"))
    files = Window.partitionBy("store_id", "sale_id").orderBy("snapshot_date")
    posted = versions.select(*FILE_KEY, "amount", F.lag("amount").over(files).alias("earlier"),
                             (F.row_number().over(files) == 1).alias("is_new"))
    revised = ~F.col("is_new") & ~F.col("amount").eqNullSafe(F.col("earlier"))

    def total(amount: str, where) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(amount))), F.lit(0)).cast("decimal(38,2)")

    out = posted.groupBy(*FILE_KEY).agg(F.count_if("is_new").alias("new_sales"), F.count_if(revised).alias("revised_sales"),
                                        total("amount", F.col("is_new") | revised).alias("credits"), total("earlier", revised).alias("debits"))
    return out.withColumn("balance", (F.col("credits") - F.col("debits")).cast("decimal(38,2)"))


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How much revenue each daily sales file adds, and how much it corrects."""
    return restatements(table(spark, root, "sales_snapshots"))
