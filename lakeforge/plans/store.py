"""Shop database questions over the wide sales table, its sellers and their dependents.

Money is summed exactly as decimals; means are rounded half-up from exact integer arithmetic so no
intermediate decimal rounding can shift the last digit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import table
from lakeforge.operators.ranking import top_k
from lakeforge.sources import sinks

COMPLETED = "completed"
CHANNELS = ["online", "store"]
MONEY = "decimal(38,2)"


def _orders(spark, root):
    return table(spark, root, "store_orders")


def sale_value() -> Column:
    return F.col("quantity") * F.col("unit_price")


def exact_mean(total: str, count: str, scale: int) -> Column:
    """round(total / count, scale) half-up for non-negative totals, using exact integral division
    of the scaled total (decimal division would round at its own scale first)."""
    units = f"CAST(`{total}` * {10 ** scale} AS DECIMAL(38,0))"
    q = F.expr(f"({units} * 2 + `{count}`) div (`{count}` * 2)")
    return (q.cast(f"decimal(38,{scale})") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def sales_per_seller(spark: SparkSession, root: str) -> DataFrame:
    counts = _orders(spark, root).groupBy("seller_id").agg(F.count(F.lit(1)).alias("sales"))
    sellers = table(spark, root, "sellers").select("seller_id", "seller_name")
    return sellers.join(counts, "seller_id", "left").select(
        "seller_id", "seller_name", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))


def sellers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    sellers = table(spark, root, "sellers").select("seller_id", "seller_name")
    return sellers.join(_orders(spark, root).select("seller_id"), "seller_id", "left_anti")


def best_selling_product_in_range(spark: SparkSession, root: str, start: dt.date = dt.date(2019, 1, 1),
                                  end: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    o = _orders(spark, root).where((F.col("status") == COMPLETED)
                                   & F.col("sale_date").between(F.lit(start), F.lit(end)))
    per = o.groupBy("product_id").agg(F.min("product_name").alias("product_name"),
                                      F.sum("quantity").cast("bigint").alias("quantity"))
    return per.orderBy(F.col("quantity").desc(), F.col("product_id")).limit(1)


def completed_totals(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("status") == COMPLETED).groupBy("seller_id")
            .agg(F.sum(sale_value()).alias("total")))


def seller_commission(spark: SparkSession, root: str) -> DataFrame:
    sellers = table(spark, root, "sellers")
    j = completed_totals(_orders(spark, root)).join(sellers, "seller_id", "inner")
    return j.select("seller_id", "seller_name", F.col("total").cast(MONEY).alias("total"),
                    F.round(F.col("total") * F.col("commission_pct") / F.lit(100), 2).cast(MONEY).alias("commission"))


def top_spending_customer(spark: SparkSession, root: str) -> DataFrame:
    per = _orders(spark, root).groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"),
                                                          F.sum(sale_value()).cast(MONEY).alias("spend"))
    return per.orderBy(F.col("spend").desc(), F.col("customer_id")).limit(1)


def lowest_seller_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate before joining the dependents, so a seller's total is never multiplied by them."""
    deps = table(spark, root, "seller_dependents")
    totals = completed_totals(_orders(spark, root)).join(deps.select("seller_id"), "seller_id", "left_semi")
    chosen = totals.orderBy(F.col("total"), F.col("seller_id")).limit(1)
    sellers = table(spark, root, "sellers").select("seller_id", "seller_name")
    return (deps.join(F.broadcast(chosen), "seller_id", "inner").join(sellers, "seller_id", "inner")  # one seller
            .select("dependent_id", "dependent_name", "birth_date", "seller_id", "seller_name",
                    F.col("total").cast(MONEY).alias("total")))


def least_sold_products_by_channel(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root).where((F.col("status") == COMPLETED) & F.col("channel").isin(CHANNELS))
    per = o.groupBy("product_id", "channel").agg(F.min("product_name").alias("product_name"),
                                                 F.sum("quantity").cast("bigint").alias("quantity"))
    return top_k(per, [F.col("quantity"), F.col("product_id"), F.col("channel")], 10).select(
        "position", "product_id", "channel", "product_name", "quantity")


def mean_spend_per_state(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root).where(F.col("status") == COMPLETED)
    per = o.groupBy("state").agg(F.sum(sale_value()).alias("_t"), F.count(F.lit(1)).alias("_n"))
    return per.select("state", exact_mean("_t", "_n", 2).alias("mean_spend"))


def soft_deleted_sales(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root).where(F.col("deleted") == 1).select("sale_id", "sale_date", "seller_id",
                                                                    "customer_id", "status")


def mean_quantity_state_product(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root).where(F.col("status") == COMPLETED)
    per = o.groupBy("state", "product_id").agg(F.min("product_name").alias("product_name"),
                                               F.sum("quantity").alias("_t"), F.count(F.lit(1)).alias("_n"))
    return per.select("state", "product_id", "product_name",
                      exact_mean("_t", "_n", 4).alias("mean_quantity"))


ENTITIES = {
    "customer": ("customer_id", ["customer_name", "state", "city"]),
    "product": ("product_id", ["product_name"]),
    "seller": ("seller_id", []),
}
SALE_COLUMNS = ["sale_id", "sale_date", "seller_id", "customer_id", "product_id", "channel", "quantity",
                "unit_price", "status", "deleted"]


def entity_conflicts(orders: DataFrame) -> DataFrame:
    """Entity keys with more than one distinct attribute tuple (NULLs equal, case matters)."""
    parts = []
    for entity, (key, attrs) in ENTITIES.items():
        if not attrs:
            continue
        per = orders.groupBy(key).agg(F.count_distinct(F.struct(*attrs)).alias("variants"))
        parts.append(per.where(F.col("variants") > 1).select(F.lit(entity).alias("entity"),
                                                             F.col(key).alias("entity_id"), "variants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_entity_split(spark: SparkSession, root: str) -> DataFrame:
    return entity_conflicts(_orders(spark, root))


def normalize_entities(orders: DataFrame) -> dict[str, DataFrame]:
    """Customer, product, seller and sale tables with one row per key; a key with conflicting
    attributes keeps its smallest tuple (see :func:`entity_conflicts`)."""
    out = {}
    for entity, (key, attrs) in ENTITIES.items():
        if attrs:
            out[entity] = orders.groupBy(key).agg(F.min(F.struct(*attrs)).alias("_a")).select(key, "_a.*")
        else:
            out[entity] = orders.select(key).distinct()
    out["sale"] = orders.select(*SALE_COLUMNS)
    return out


def write_entities(spark: SparkSession, orders: DataFrame, root: str) -> dict[str, str]:
    """Write the entity tables and register a star of views over them."""
    paths = {}
    for name, df in normalize_entities(orders).items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        sinks.parquet_sink(df, paths[name])
        spark.read.parquet(paths[name]).createOrReplaceTempView(f"dim_{name}" if name != "sale" else "fact_sale")
    return paths


def top_even_quantities(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root).where(F.col("quantity") % 2 == 0).select("quantity")
    top = o.orderBy(F.col("quantity").desc()).limit(5)
    return top.agg(F.sort_array(F.collect_list("quantity"), asc=False).alias("quantities"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total"))


def repeat_customers_two_years(spark: SparkSession, root: str, year_a: int = 2022, year_b: int = 2023) -> DataFrame:
    def within(year: int) -> Column:  # a range of dates, which the scan can skip by
        return (F.col("sale_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("sale_date") < F.lit(dt.date(year + 1, 1, 1)))

    o = _orders(spark, root).where(within(year_a) | within(year_b))
    per = o.groupBy("customer_id").agg(F.max(within(year_a)).alias("_a"), F.max(within(year_b)).alias("_b"))
    return per.where(F.col("_a") & F.col("_b")).select("customer_id")
