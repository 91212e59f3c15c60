"""Scans: typed and inferred CSV, quarantining CSV parsing, nested JSON, Parquet, text, lineage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.columns import col
from lakeforge.operators.clean import dedupe_names


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multiline: bool = False) -> DataFrame:
    """CSV with a header read through a positional schema; unparsable cells become NULL.  A quote within a
    quoted cell is doubled.  With ``multiline`` such cells may hold line breaks, and a file is read by one task."""
    return spark.read.csv(path, schema=schema, sep=sep, header=True, mode="PERMISSIVE", encoding="UTF-8",
                          escape='"', multiLine=multiline)


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with inferred types; repeated header names become ``x``, ``x_1``..."""
    df = spark.read.csv(path, sep=sep, header=True, inferSchema=True, encoding="UTF-8")
    header = spark.read.text(path).first()
    if header is not None:
        names = [h.strip().strip('"') for h in header[0].split(sep)]
        if len(names) == len(df.columns):
            df = df.toDF(*dedupe_names(names))
    return df


def csv_cells(line: str = "line", sep: str = ","):
    """Split a CSV line into trimmed cells, honouring double-quoted cells that hold the separator."""
    # a separator counts only when an even number of quotes follows it up to the end of the line
    pattern = f'{sep}(?=(?:[^"]*"[^"]*")*[^"]*$)'
    cells = F.split(col(line), pattern, -1)
    return F.transform(cells, lambda c: F.regexp_replace(F.trim(c), r'^"(.*)"$', "$1"))


def csv_quarantine(lines: DataFrame, names: Sequence[str], types: Mapping[str, str], line: str = "line",
                   sep: str = ",", keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse raw CSV lines: rows of the right width are typed (bad numbers become NULL, row kept);
    other rows go to a quarantine frame with their text and cell count."""
    cells = lines.select(*[col(k) for k in keys], col(line).alias("text"), csv_cells(line, sep).alias("_cells"))
    width = F.size("_cells")
    good = cells.where(width == len(names)).select(
        *[col(k) for k in keys],
        *[(F.trim(F.col("_cells")[i]).try_cast(types[n]) if n in types else F.col("_cells")[i]).alias(n)
          for i, n in enumerate(names)])
    bad = cells.where(width != len(names)).select(*[col(k) for k in keys], "text", width.alias("cells"))
    return good, bad


def json_scan_nested(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """A folder of JSON arrays or objects, one row per object, through a declared schema."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet through an optional declared subset of columns (only those are read)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def text_scan(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    return spark.read.text(path).toDF(name)


def file_lineage(df: DataFrame, patterns: Mapping[str, str] | None = None) -> DataFrame:
    """Add the source path, the file's name and its stem, and codes captured from the stem by regex group 1."""
    out = df.select("*", F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_name").alias("source_file"),
                    F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("source_stem"))
    for name, pattern in (patterns or {}).items():
        out = out.withColumn(name, F.nullif(F.regexp_extract("source_stem", pattern, 1), F.lit("")))
    return out
