"""Medians, quantiles and distinct counts over the loaded star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import null_safe_join
from starmart.operators.median import exact_median
from starmart.plans.kpi_common import periods
from starmart.sources.warehouse import read_warehouse

# Sketch accuracy of the approximate reports: rank error at most 1/10,000 of
# a group's rows, well inside the 1% the reports promise.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count; results
# stay within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01


def _prices_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    return s.fact_sales.select("product_key", "unit_price_usd").join(
        s.dim_product.select("product_key", "category"), "product_key", "left")


def median_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median unit price per category (mean of the middle two for an
    even count), computed without gathering a category in one buffer."""
    rows = _prices_by_category(spark, folder)
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    med = exact_median(rows, ["category"], "unit_price_usd", out="median_price")
    return null_safe_join(counts, med, ["category"], "left").select("category", "rows", "median_price")


MEDIAN_PRICE_BY_CATEGORY_SQL = """
SELECT d.category AS category, CAST(count(*) AS BIGINT) AS rows, median(f.unit_price_usd) AS median_price
FROM wh_fact_sales f LEFT JOIN wh_dim_product d ON f.product_key = d.product_key
GROUP BY d.category
"""


def approx_median_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per category from a mergeable quantile sketch."""
    rows = _prices_by_category(spark, folder)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("unit_price_usd", 0.5, QUANTILE_ACCURACY).alias("approx_median_price"))


def approx_distinct_customers_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Orders (exact) and buying customers (HyperLogLog++) per order quarter."""
    fact = read_warehouse(spark, folder).fact_sales
    return fact.groupBy(*periods("year", "quarter")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("approx_customers"))


def approx_days_to_ship_quantiles_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipping days per plant."""
    s = read_warehouse(spark, folder)
    rows = (s.fact_sales.where(F.col("days_to_ship").isNotNull())
             .select("plant_key", "days_to_ship")
             .join(s.dim_plant.select("plant_key", "plant_code"), "plant_key", "left"))
    agg = rows.groupBy("plant_code").agg(
        F.count(F.lit(1)).alias("shipped"),
        F.percentile_approx("days_to_ship", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"))
    return agg.select("plant_code", "shipped",
                      F.col("__q")[0].cast("int").alias("p50"),
                      F.col("__q")[1].cast("int").alias("p90"),
                      F.col("__q")[2].cast("int").alias("p99"))
