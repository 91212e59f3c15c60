"""Birth-name registry statistics and the synthetic people generated from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.functions.dates import band
from lakeforge.operators.clean import seeded_choice, seeded_int
from lakeforge.operators.ranking import rank_top_n, top_k
from lakeforge.sources import sinks
from lakeforge.sources.generate import generate_rows

# Education levels and South American countries the synthetic people are drawn from.
EDUCATION = ["Fundamental", "Médio", "Superior"]
COUNTRIES = ["Argentina", "Bolívia", "Brasil", "Chile", "Colômbia", "Equador", "Guiana", "Paraguai", "Peru",
             "Suriname", "Uruguai", "Venezuela", "Guiana Francesa"]
BIRTH_YEARS = (1945, 2010)
# Generations by inclusive birth-year range; any other year (NULL too) is the last generation.
GENERATIONS = [(1945, 1964, "Baby Boomers"), (1965, 1979, "Geracao X"), (1980, 1994, "Millennials")]
LAST_GENERATION = "Geracao Z"
DEFAULT_PEOPLE = 10_000_000
DEFAULT_SEED = 40


def registry_upper(reg: DataFrame) -> DataFrame:
    return reg.withColumn("name", F.upper("name"))


def name_registry_report(spark: SparkSession, root: str) -> DataFrame:
    reg = registry_upper(table(spark, root, "name_registry"))
    return reg.groupBy("year", "sex").agg(F.count(F.lit(1)).alias("rows"))


def export_registry(reg: DataFrame, path: str) -> int:
    """Write the upper-cased registry as JSON lines by sex and year (touched partitions replaced);
    returns the total row count."""
    up = registry_upper(reg)
    sinks.json_partitioned_sink(up, path, ["sex", "year"])
    return up.count()


def top_name_per_sex(spark: SparkSession, root: str) -> DataFrame:
    """Per sex the (name, year) with the largest summed total; ties to the smaller name, then year.

    One ``min_by`` over (-total, name, year): it combines map-side, so neither sex's rows meet in
    one task and the sums are read once."""
    reg = registry_upper(table(spark, root, "name_registry")).where(F.col("sex").isin("F", "M"))
    sums = reg.groupBy("sex", "name", "year").agg(F.sum("total").cast("bigint").alias("total"))
    best = F.min_by(F.struct("name", "year", "total"), F.struct(-F.col("total"), F.col("name"), F.col("year")))
    return sums.groupBy("sex").agg(best.alias("_p")).select("sex", "_p.name", "_p.year", "_p.total")


def first_years_totals(spark: SparkSession, root: str) -> DataFrame:
    reg = table(spark, root, "name_registry")
    per = reg.groupBy("year").agg(F.sum("total").cast("bigint").alias("total"))
    return per.orderBy("year").limit(10)


def top_names_per_decade(spark: SparkSession, root: str) -> DataFrame:
    """Top three names per decade since 1950 with ties; the rank filter becomes a per-decade group
    limit applied before the shuffle as well as after it."""
    reg = table(spark, root, "name_registry").where(F.col("year") >= 1950)
    reg = reg.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    out = rank_top_n(reg, ["decade"], ["name"], "total", 3)
    return out.select("decade", "name", F.col("total").cast("bigint"), F.col("rank").cast("int"))


def rarest_names_of_year(spark: SparkSession, root: str, year: int = 1999) -> DataFrame:
    reg = table(spark, root, "name_registry").where(F.col("year") == year).select("name", "sex", "total")
    return top_k(reg, [F.col("total"), F.col("name"), F.col("sex")], 15)


def people(spark: SparkSession, registry: DataFrame, n: int = DEFAULT_PEOPLE, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` people with a registry name and independent uniform education, country and birth year."""
    pool = registry_upper(registry).select("name")
    base = generate_rows(spark, pool, "name", n, seed, id_name="person_id")
    pid = F.col("person_id")
    return base.select("person_id", "name",
                       seeded_choice(pid, "education", seed, EDUCATION).alias("education"),
                       seeded_choice(pid, "country", seed, COUNTRIES).alias("country"),
                       seeded_int(pid, "birth_year", seed, *BIRTH_YEARS).alias("birth_year"))


def generated_people(spark: SparkSession, root: str, n: int = DEFAULT_PEOPLE, seed: int = DEFAULT_SEED) -> DataFrame:
    return people(spark, table(spark, root, "name_registry"), n, seed)


def census(people_df: DataFrame) -> DataFrame:
    g = band("birth_year", GENERATIONS, LAST_GENERATION)
    return people_df.groupBy("country", g.alias("generation")).agg(F.count(F.lit(1)).alias("people"))


def cohort_census(spark: SparkSession, root: str, n: int = DEFAULT_PEOPLE, seed: int = DEFAULT_SEED) -> DataFrame:
    return census(generated_people(spark, root, n, seed))


def census_sql(spark: SparkSession, people_df: DataFrame) -> DataFrame:
    """The same census through a temporary view and SQL, as analysts query it."""
    people_df.createOrReplaceTempView("people")
    cases = " ".join(f"WHEN birth_year BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in GENERATIONS)
    return spark.sql(f"SELECT country, CASE {cases} ELSE '{LAST_GENERATION}' END AS generation, "
                     f"count(*) AS people FROM people GROUP BY 1, 2")
