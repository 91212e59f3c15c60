"""Incremental ingestion of landed files.

Both jobs read a landing folder as a Structured Streaming file source and run with
``trigger(availableNow=True)``: every run processes the files that arrived since the last
committed batch, then stops.  Progress lives in the checkpoint, so a rerun with nothing new adds
nothing and a restart after a stop resumes after the last committed batch.

* :func:`incremental_details_ingest` appends cleaned detail records to Trusted through the
  exactly-once Parquet file sink.
* :func:`incremental_sales_reports` keeps every landed sales row in a history table partitioned by
  file day and batch id (a replayed batch rewrites its own partition), then recomputes the report
  of each touched day from all of its landed rows and overwrites only those report partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.films import DETAILS_RAW_SCHEMA, clean_details
from lakeforge.plans.snapshots import SNAPSHOT_SCHEMA, summarize_files


def _file_stream(spark: SparkSession, inbox: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(inbox)


def incremental_details_ingest(spark: SparkSession, inbox: str, trusted_path: str, checkpoint: str,
                               max_files: int | None = None) -> None:
    """Clean newly landed detail files into the Trusted table; returns when all are processed."""
    stream = clean_details(_file_stream(spark, inbox, DETAILS_RAW_SCHEMA, max_files))
    q = (stream.writeStream.format("parquet").option("path", trusted_path)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _report_batch(spark: SparkSession, history_path: str, report_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", "batch_id").parquet(history_path))
        touched = batch.select("snapshot_date").distinct()
        # one row per calendar day touched by this batch: a bounded broadcast that prunes partitions
        history = spark.read.schema(SNAPSHOT_SCHEMA).parquet(history_path)
        rows = history.join(F.broadcast(touched), "snapshot_date", "left_semi").select(*SNAPSHOT_SCHEMA.names)
        (summarize_files(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(report_path))
    return handle


def incremental_sales_reports(spark: SparkSession, inbox: str, history_path: str, report_path: str,
                              checkpoint: str, max_files: int | None = None) -> None:
    """Summarise newly landed sales files into the consolidated report history."""
    stream = _file_stream(spark, inbox, SNAPSHOT_SCHEMA, max_files)
    q = (stream.writeStream.foreachBatch(_report_batch(spark, history_path, report_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table the job has not written yet (no batch had rows) reads as empty."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    from lakeforge.plans.snapshots import REPORT_COLUMNS
    schema = summarize_files(spark.createDataFrame([], SNAPSHOT_SCHEMA)).schema
    return _read_or_empty(spark, report_path, schema).select(*REPORT_COLUMNS)


def read_trusted_details(spark: SparkSession, trusted_path: str) -> DataFrame:
    schema = clean_details(spark.createDataFrame([], DETAILS_RAW_SCHEMA)).schema
    return _read_or_empty(spark, trusted_path, schema)
