"""Writers.  Overwrites that must keep untouched partitions use ``partitionOverwriteMode=dynamic``
as a writer option (the session key set as an option is ignored and would wipe every partition)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import col
from lakeforge.operators.joins import join_measured
from lakeforge.session import checkpoint_root

ROWS_PER_TASK = 500_000  # of one partition value


def parquet_sink(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Replace a table (optionally partitioned)."""
    w = df.write.mode("overwrite")
    if by:
        w = w.partitionBy(*by)
    w.parquet(path)


def _dynamic(df: DataFrame, by: Sequence[str]):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)


def salted(df: DataFrame, by: Sequence[str], rows: int = ROWS_PER_TASK) -> DataFrame:
    """Cluster rows by ``by``, so that each partition value is written by as many tasks as its counted rows
    need at ``rows`` a task: a hot value never lands in a single one, and small values stay compact."""
    checkpoint_root(df.sparkSession)
    value = F.xxhash64(*[col(b) for b in by])
    hot = (df.groupBy(value.alias("_value")).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("_tasks"))
           .where("_tasks > 1").checkpoint())  # no more values than all rows fill tasks
    salt = F.pmod(F.xxhash64(*[col(c) for c in df.columns]), F.coalesce("_tasks", F.lit(1)))
    spread = join_measured(df.withColumn("_value", value), hot, "_value", "left").withColumn("_salt", salt)
    return spread.repartition(*[col(b) for b in by], "_salt").select(*[col(c) for c in df.columns])


def split_by_source_sink(df: DataFrame, path: str, column: str, rows: int = ROWS_PER_TASK) -> None:
    """One Parquet dataset per value of ``column`` in a single write; datasets of values absent
    from ``df`` stay in place."""
    _dynamic(salted(df, [column], rows), [column]).parquet(path)


def json_partitioned_sink(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """JSON lines partitioned by ``by``, replacing only the partitions present in ``df``."""
    _dynamic(df, by).json(path)


def json_batched_sink(df: DataFrame, path: str, by: Sequence[str], size: int = 100, rows: int = ROWS_PER_TASK) -> None:
    """Replace an export of JSON lines partitioned by ``by``, with at most ``size`` records per file."""
    (salted(df, by, rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
     .option("maxRecordsPerFile", size).json(path))


def csv_sink(df: DataFrame, path: str, sep: str = ",", single: bool = False) -> None:
    """Delimited export with a header, cells as they are and quotes doubled; ``single`` writes one part file
    (only for small results)."""
    out = df.coalesce(1) if single else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def text_report_sink(df: DataFrame, line: str, path: str, order: Sequence = ()) -> None:
    """Write one text line per row; the part files, read by name, hold the lines in ``order``."""
    out = df.orderBy(*order) if order else df
    out.select(col(line)).write.mode("overwrite").text(path)


def land_snapshot(df: DataFrame, root: str, entity: str, day_column: str = "ingest_date",
                  compression: str | None = None) -> str:
    """Store an input under its load date (``{root}/{entity}/ingest_date=...``), replacing only the
    days being loaded."""
    path = f"{root.rstrip('/')}/{entity}"
    w = _dynamic(df, [day_column])
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)
    return path


def catalog_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register a lake folder as a catalog table and discover its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")  # external table: the files stay
    df = spark.catalog.createTable(name, path=path, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def sql_view(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register frames as temporary views and run a query over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def with_ingest_date(df: DataFrame, timestamp: str = "landed_at", name: str = "ingest_date") -> DataFrame:
    return df.withColumn(name, F.to_date(col(timestamp)))
