"""Car rentals: split the wide shop table into entity tables and read them back as a star of views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.operators.quality import TableRules, check_constraints
from lakeforge.session import scratch_path
from lakeforge.sources import sinks

ENTITIES = {
    "customer": ["customer_name", "customer_city", "customer_state", "customer_country"],
    "car": ["car_km", "car_class", "car_brand", "car_model", "car_year"],
    "fuel": ["fuel_type"],
    "seller": ["seller_name", "seller_sex", "seller_state"],
}
CLOCK = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
STAR_QUERY = """
SELECT f.rental_id, f.rented_at, f.returned_at, f.days, f.daily_rate,
       f.customer_id, c.customer_name, c.customer_city, c.customer_state, c.customer_country,
       f.car_id, a.car_km, a.car_class, a.car_brand, a.car_model, a.car_year,
       f.fuel_id, u.fuel_type, f.seller_id, s.seller_name, s.seller_sex, s.seller_state
FROM fact_rental f
JOIN dim_rental_customer c ON f.customer_id = c.customer_id
JOIN dim_rental_car a ON f.car_id = a.car_id
JOIN dim_rental_fuel u ON f.fuel_id = u.fuel_id
JOIN dim_rental_seller s ON f.seller_id = s.seller_id"""

# A rental holds its car from its first date on for as many dates as it has days.
FLEET_QUERY = """
WITH held AS (
  SELECT f.car_id, f.daily_rate, explode(sequence(f.rental_date, date_add(f.rental_date, f.days - 1))) AS day
  FROM fact_rental f
  WHERE f.days >= 1 AND f.customer_id IS NOT NULL AND f.fuel_id IS NOT NULL AND f.seller_id IS NOT NULL),
car_days AS (SELECT car_id, day, count(*) AS rentals, sum(daily_rate) AS revenue FROM held GROUP BY car_id, day)
SELECT CAST(trunc(d.day, 'MM') AS DATE) AS month, a.car_class, sum(d.rentals) AS rented_days, count(*) AS busy_days,
       CAST(sum(d.revenue) AS DECIMAL(38,2)) AS revenue
FROM car_days d JOIN dim_rental_car a ON d.car_id = a.car_id
GROUP BY month, a.car_class"""


class BrokenKeys(RuntimeError):
    """The written tables have repeated ids or rentals whose ids are in no entity table."""


def moment(day: str, time: str) -> Column:
    """A date and a 24-hour ``H:mm`` as one timestamp; NULL if either is missing or unreadable."""
    hour, minute = (F.regexp_extract(time, CLOCK, k).try_cast("int") for k in (1, 2))
    return F.col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute)


def split_rentals(wide: DataFrame) -> dict[str, DataFrame]:
    """Customers, cars, fuels and sellers, one row an id, and the rentals themselves.

    An entity takes all its attributes, missing ones included, from its latest rental.  The latest is
    kept per task before anything is shuffled, so a customer with many rentals stays cheap.
    """
    latest = F.struct("rental_date", "rental_id")
    out = {name: wide.groupBy(f"{name}_id").agg(F.max_by(F.struct(*columns), latest).alias("_last")).select(f"{name}_id", "_last.*")
           for name, columns in ENTITIES.items()}
    out["rental"] = wide.select("rental_id", "rental_date", moment("rental_date", "rental_time").alias("rented_at"),
                                moment("return_date", "return_time").alias("returned_at"), "days", "daily_rate",
                                *[f"{name}_id" for name in ENTITIES])
    return out


def run_rental_job(spark: SparkSession, wide: DataFrame, root: str) -> dict[str, str]:
    """Write the five tables below ``root``, check their keys and register ``fact_rental`` and four
    ``dim_rental_*`` views over them."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in [*ENTITIES, "rental"]}
    for name, df in split_rentals(wide).items():
        sinks.parquet_sink(df, paths[name])
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    rules = {name: TableRules([f"{name}_id"]) for name in ENTITIES}
    rules["rental"] = TableRules(["rental_id"], {f"{name}_id": (name, f"{name}_id") for name in ENTITIES})
    broken = check_constraints(written, rules).where("violations > 0").collect()  # at most a row a rule
    if broken:
        raise BrokenKeys(f"rental tables: {[r.asDict() for r in broken]}")
    for name, df in written.items():
        df.createOrReplaceTempView("fact_rental" if name == "rental" else f"dim_rental_{name}")
    return paths


def rental_star(spark: SparkSession, root: str) -> DataFrame:
    """Every rental with its customer, car, fuel and seller, read through the star's views."""
    run_rental_job(spark, table(spark, root, "car_rentals"), scratch_path(spark, "rentals"))
    return spark.sql(STAR_QUERY)


def fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per month and car class: days rented, days on which a car was out (their difference is double
    bookings) and what the days earned, answered from the star's views."""
    run_rental_job(spark, table(spark, root, "car_rentals"), scratch_path(spark, "rentals"))
    return spark.sql(FLEET_QUERY)
