"""Workplace-accident indicators: clean the reports, derive age and shares, keep the common ages
in the most frequent occupations, and summarise by sex and occupation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.functions.dates import age_years, parse_date
from lakeforge.functions.text import trim_unicode
from lakeforge.operators.aggregates import attach_share, common_values
from lakeforge.sources import sinks

# Whole-cell placeholders the export writes for a missing class.
PLACEHOLDERS = ["{ñ class}", "{ñ Class}"]
INVALID_OCCUPATIONS = ["", "0"]
TOP_OCCUPATIONS = 10
UNKNOWN_SEX = "Not informed"
DATE_COLUMNS = ["accident_date", "leave_date", "accident_date_1", "birth_date"]
TEXT_COLUMNS = ["occupation", "sex", "state", "injury"]


def clean_reports(raw: DataFrame) -> DataFrame:
    def cell(c):
        t = trim_unicode(c)
        return F.when(t.isin(PLACEHOLDERS), F.lit(None).cast("string")).otherwise(t)

    df = raw.select("report_id", *[parse_date(cell(c)).alias(c) for c in DATE_COLUMNS],
                    *[cell(c).alias(c) for c in TEXT_COLUMNS])
    df = df.withColumn("age", age_years("birth_date", "accident_date"))
    df = attach_share(df, "age", "age_share")
    return attach_share(df, "occupation", "occupation_share")


def keep_indicators(reports: DataFrame) -> DataFrame:
    valid = reports.where(F.col("occupation").isNotNull() & ~F.col("occupation").isin(INVALID_OCCUPATIONS))
    common = common_values(reports, "age", "age_share")
    kept = valid.join(F.broadcast(common), "age", "left_semi")  # one row per distinct age
    top = (kept.select("occupation", "occupation_share").distinct()
           .orderBy(F.col("occupation_share").desc(), F.col("occupation")).limit(TOP_OCCUPATIONS))
    return kept.join(F.broadcast(top.select("occupation")), "occupation", "left_semi")


def indicators(raw: DataFrame) -> DataFrame:
    return keep_indicators(clean_reports(raw)).select("report_id", "occupation", "sex", "age", "age_share",
                                                      "occupation_share")


def accident_indicators(spark: SparkSession, root: str) -> DataFrame:
    return indicators(table(spark, root, "accident_reports"))


def sex_split(kept: DataFrame) -> DataFrame:
    s = kept.select(F.coalesce("sex", F.lit(UNKNOWN_SEX)).alias("sex"))
    total = s.agg(F.count(F.lit(1))).scalar()
    per = s.groupBy("sex").agg(F.count(F.lit(1)).alias("reports"))
    return per.select("sex", "reports", F.round(F.col("reports") * 100.0 / total, 2).alias("pct"))


def age_stats(kept: DataFrame) -> DataFrame:
    s = kept.select(F.coalesce("sex", F.lit(UNKNOWN_SEX)).alias("sex"), "occupation", "age")
    return s.groupBy("sex", "occupation").agg(F.count(F.lit(1)).alias("reports"), F.max("age").alias("max_age"),
                                              F.min("age").alias("min_age"),
                                              F.round(F.avg("age"), 2).alias("mean_age"))


def accident_sex_split(spark: SparkSession, root: str) -> DataFrame:
    return sex_split(accident_indicators(spark, root))


def accident_age_stats(spark: SparkSession, root: str) -> DataFrame:
    return age_stats(accident_indicators(spark, root))


def run_accident_job(spark: SparkSession, raw_path: str, out_root: str) -> None:
    """All cleaned reports and the kept ones as ';' CSV, plus the two report tables."""
    raw = spark.read.parquet(raw_path)
    cleaned = clean_reports(raw)
    kept = keep_indicators(cleaned)
    sinks.csv_sink(cleaned, f"{out_root}/treated", ";")
    sinks.csv_sink(kept, f"{out_root}/filtered", ";")
    sinks.parquet_sink(sex_split(kept), f"{out_root}/sex_split")
    sinks.parquet_sink(age_stats(kept), f"{out_root}/age_stats")
