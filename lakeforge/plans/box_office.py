"""Box-office CSV files kept as raw lines: quote-aware parsing with a quarantine, then reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.functions.numbers import plain_double, plain_int
from lakeforge.functions.text import trim_unicode
from lakeforge.operators.keys import surrogate_keys
from lakeforge.sources import sinks

FIELDS = ["actor", "total_gross", "movies", "average", "top_movie", "top_gross"]
DOUBLE_FIELDS = {"total_gross", "average", "top_gross"}
INT_FIELDS = {"movies"}
# A comma separates cells only outside double quotes: an even number of quotes follows it.
CELL_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_cells(line: str = "line"):
    """Cells of a CSV line: split outside quotes, trimmed, surrounding quotes removed."""
    cells = F.split(F.col(line), CELL_SPLIT, -1)
    return F.transform(cells, lambda c: trim_unicode(F.regexp_replace(trim_unicode(c), r'^"(.*)"$', "$1")))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines).  Header lines (line 1 of each file) are skipped."""
    body = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line", split_cells().alias("_c"))
    good = body.where(F.size("_c") == len(FIELDS))

    def typed(i, name):
        cell = F.col("_c")[i]
        if name in DOUBLE_FIELDS:
            return plain_double(cell).alias(name)
        if name in INT_FIELDS:
            return plain_int(cell).alias(name)
        return cell.alias(name)

    rows = good.select("file_name", "line_no", *[typed(i, n) for i, n in enumerate(FIELDS)])
    bad = body.where(F.size("_c") != len(FIELDS)).select("file_name", "line_no", F.col("line").alias("text"),
                                                          F.size("_c").alias("cells"))
    return rows, bad


def actor_rows(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(table(spark, root, "actor_lines"))[0]


def actor_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return actor_rows(spark, root)


def write_parsed(spark: SparkSession, raw_path: str, rows_path: str, quarantine_path: str) -> None:
    rows, bad = parse_lines(spark.read.parquet(raw_path))
    sinks.parquet_sink(rows, rows_path)
    sinks.parquet_sink(bad, quarantine_path)


def _ties_at_max(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())


def most_prolific_actors(spark: SparkSession, root: str) -> DataFrame:
    return _ties_at_max(actor_rows(spark, root), "movies").select("file_name", "line_no", "actor", "movies")


def mean_top_gross(spark: SparkSession, root: str) -> DataFrame:
    r = actor_rows(spark, root).where(F.col("top_gross").isNotNull())
    return r.agg(F.count(F.lit(1)).alias("rows"), F.round(F.avg("top_gross"), 2).alias("mean_gross"))


def best_average_actor(spark: SparkSession, root: str) -> DataFrame:
    return _ties_at_max(actor_rows(spark, root), "average").select("file_name", "line_no", "actor", "average")


def top_film_frequency(spark: SparkSession, root: str) -> DataFrame:
    r = actor_rows(spark, root).where(F.col("top_movie").isNotNull())
    return r.groupBy("top_movie").agg(F.count(F.lit(1)).alias("appearances"))


def gross_report(rows: DataFrame) -> DataFrame:
    """Actors ranked by total gross with a formatted report line; positions are dense keys
    assigned over range partitions, not a single-partition window."""
    r = rows.where(F.col("total_gross").isNotNull()).select("actor", "total_gross", "file_name", "line_no")
    ranked = surrogate_keys(r, ["total_gross", "actor", "file_name", "line_no"], "position",
                            descending=["total_gross"])
    return ranked.select("position", "actor", "total_gross",
                         F.concat(F.col("actor"), F.lit(" - "), F.format_string("%.2f", F.col("total_gross")))
                         .alias("line"))


def actor_gross_report(spark: SparkSession, root: str) -> DataFrame:
    return gross_report(actor_rows(spark, root))


def write_gross_report(report: DataFrame, path: str) -> None:
    sinks.text_report_sink(report, "line", path, order=["position"])


def box_office_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All box-office answers over the parsed lines, plus the quarantine."""
    rows, bad = parse_lines(table(spark, root, "actor_lines"))
    return {"rows": rows, "quarantine": bad, "most_prolific": _ties_at_max(rows, "movies"),
            "mean_top_gross": mean_top_gross(spark, root), "best_average": _ties_at_max(rows, "average"),
            "top_film_frequency": top_film_frequency(spark, root), "gross_report": gross_report(rows)}
