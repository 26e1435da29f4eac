"""Fulfillment, shipping and vendor reports over the loaded star.

"Delivered", "Cancelled" and "Returned" are matched ignoring case but not
white space, so 'DELIVERED' counts and 'Delivered ' does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import key_to_date
from starmart.functions.status import status_is
from starmart.plans.kpi_common import (NET_SQL, QUARTER_SQL, YEAR_SQL, delivered, net, periods,
                                       rollup_by_attribute)
from starmart.sources.warehouse import read_warehouse

_DELIVERED_SQL = "lower(fulfillment_status) = 'delivered'"


def _rate(num: str, den: str = "orders"):
    """num / den, null when num is 0 (no deliveries gives no rate)."""
    return F.when(F.col(num) > 0, F.col(num) / F.col(den))


def fulfillment_rate_by(fact: DataFrame, period_names: list[str]) -> DataFrame:
    agg = fact.groupBy(*periods(*period_names)).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered()).alias("delivered"))
    return agg.select(*period_names, "orders", "delivered", _rate("delivered").alias("fulfillment_rate"))


def fulfillment_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders delivered per order year, whatever the status."""
    return fulfillment_rate_by(read_warehouse(spark, folder).fact_sales, ["year"])


FULFILLMENT_RATE_BY_YEAR_SQL = f"""
SELECT {YEAR_SQL} AS year, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE {_DELIVERED_SQL}) AS BIGINT) AS delivered,
       CASE WHEN count(*) FILTER (WHERE {_DELIVERED_SQL}) > 0
            THEN count(*) FILTER (WHERE {_DELIVERED_SQL}) / count(*) END AS fulfillment_rate
FROM wh_fact_sales GROUP BY year
"""


def fulfillment_rate_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return fulfillment_rate_by(read_warehouse(spark, folder).fact_sales, ["year", "quarter"])


FULFILLMENT_RATE_BY_QUARTER_SQL = f"""
SELECT {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE {_DELIVERED_SQL}) AS BIGINT) AS delivered,
       CASE WHEN count(*) FILTER (WHERE {_DELIVERED_SQL}) > 0
            THEN count(*) FILTER (WHERE {_DELIVERED_SQL}) / count(*) END AS fulfillment_rate
FROM wh_fact_sales GROUP BY year, quarter
"""


def fulfillment_rate_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    agg = rollup_by_attribute(s.fact_sales, s.dim_plant, "plant_key", ["plant_code"], [],
                              {"orders": F.count(F.lit(1)), "delivered": F.count_if(delivered())})
    return agg.select("plant_code", "orders", "delivered", _rate("delivered").alias("fulfillment_rate"))


FULFILLMENT_RATE_BY_PLANT_SQL = f"""
SELECT d.plant_code AS plant_code, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE {_DELIVERED_SQL}) AS BIGINT) AS delivered,
       CASE WHEN count(*) FILTER (WHERE {_DELIVERED_SQL}) > 0
            THEN count(*) FILTER (WHERE {_DELIVERED_SQL}) / count(*) END AS fulfillment_rate
FROM wh_fact_sales f LEFT JOIN wh_dim_plant d ON f.plant_key = d.plant_key
GROUP BY d.plant_code
"""


def fulfillment_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, delivered orders and fulfillment rate per customer region."""
    s = read_warehouse(spark, folder)
    agg = rollup_by_attribute(s.fact_sales, s.dim_customer, "customer_key", ["region"], [],
                              {"orders": F.count(F.lit(1)),
                               "delivered_orders": F.count_if(delivered())})
    return agg.select("region", "orders", "delivered_orders",
                      _rate("delivered_orders").alias("fulfillment_rate"))


FULFILLMENT_BY_REGION_SQL = f"""
SELECT d.region AS region, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE {_DELIVERED_SQL}) AS BIGINT) AS delivered_orders,
       CASE WHEN count(*) FILTER (WHERE {_DELIVERED_SQL}) > 0
            THEN count(*) FILTER (WHERE {_DELIVERED_SQL}) / count(*) END AS fulfillment_rate
FROM wh_fact_sales f LEFT JOIN wh_dim_customer d ON f.customer_key = d.customer_key
GROUP BY d.region
"""


def status_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """How each region's orders split across statuses (exact text, null
    being a status); a region's shares sum to 1."""
    s = read_warehouse(spark, folder)
    pre = s.fact_sales.groupBy("customer_key", "fulfillment_status").agg(
        F.count(F.lit(1)).alias("orders"))
    agg = (pre.join(s.dim_customer.select("customer_key", "region"), "customer_key", "left")
              .groupBy("region", "fulfillment_status").agg(F.sum("orders").alias("orders")))
    # One window partition per region over its few status rows.
    total = F.sum("orders").over(Window.partitionBy("region"))
    return agg.select("region", "fulfillment_status", "orders", (F.col("orders") / total).alias("share"))


STATUS_MIX_BY_REGION_SQL = """
WITH a AS (
  SELECT d.region AS region, f.fulfillment_status AS fulfillment_status, CAST(count(*) AS BIGINT) AS orders
  FROM wh_fact_sales f LEFT JOIN wh_dim_customer d ON f.customer_key = d.customer_key
  GROUP BY d.region, f.fulfillment_status)
SELECT region, fulfillment_status, orders, orders / sum(orders) OVER (PARTITION BY region) AS share
FROM a
"""


def cancellation_return_rates_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    st = F.col("fulfillment_status")
    agg = rollup_by_attribute(s.fact_sales, s.dim_product, "product_key", ["category"], [],
                              {"orders": F.count(F.lit(1)),
                               "cancelled": F.count_if(status_is(st, "Cancelled")),
                               "returned": F.count_if(status_is(st, "Returned"))})
    return agg.select("category", "orders", "cancelled", "returned",
                      (F.col("cancelled") / F.col("orders")).alias("cancellation_rate"),
                      (F.col("returned") / F.col("orders")).alias("return_rate"))


CANCELLATION_RETURN_RATES_BY_CATEGORY_SQL = """
SELECT d.category AS category, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE lower(fulfillment_status) = 'cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE lower(fulfillment_status) = 'returned') AS BIGINT) AS returned,
       count(*) FILTER (WHERE lower(fulfillment_status) = 'cancelled') / count(*) AS cancellation_rate,
       count(*) FILTER (WHERE lower(fulfillment_status) = 'returned') / count(*) AS return_rate
FROM wh_fact_sales f LEFT JOIN wh_dim_product d ON f.product_key = d.product_key
GROUP BY d.category
"""


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor key of the fact: orders, net revenue, fulfillment, return
    and cancellation rates and average shipping days."""
    s = read_warehouse(spark, folder)
    st = F.col("fulfillment_status")
    agg = s.fact_sales.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(net()).alias("net_revenue"),
        F.count_if(delivered()).alias("__delivered"),
        F.count_if(status_is(st, "Returned")).alias("__returned"),
        F.count_if(status_is(st, "Cancelled")).alias("__cancelled"),
        F.avg("days_to_ship").alias("avg_days_to_ship"))
    out = agg.join(s.dim_vendor.select("vendor_key", "vendor_id", "vendor_name"), "vendor_key", "left")
    return out.select("vendor_key", "vendor_id", "vendor_name", "orders", "net_revenue",
                      _rate("__delivered").alias("fulfillment_rate"),
                      (F.col("__returned") / F.col("orders")).alias("return_rate"),
                      (F.col("__cancelled") / F.col("orders")).alias("cancellation_rate"),
                      "avg_days_to_ship")


VENDOR_SCORECARD_SQL = f"""
WITH a AS (
  SELECT vendor_key, count(*) AS orders, sum({NET_SQL}) AS net_revenue,
         count(*) FILTER (WHERE {_DELIVERED_SQL}) AS dlv,
         count(*) FILTER (WHERE lower(fulfillment_status) = 'returned') AS ret,
         count(*) FILTER (WHERE lower(fulfillment_status) = 'cancelled') AS can,
         avg(days_to_ship) AS avg_days_to_ship
  FROM wh_fact_sales GROUP BY vendor_key)
SELECT a.vendor_key, d.vendor_id, d.vendor_name, CAST(a.orders AS BIGINT) AS orders, a.net_revenue,
       CASE WHEN dlv > 0 THEN dlv / a.orders END AS fulfillment_rate,
       ret / a.orders AS return_rate, can / a.orders AS cancellation_rate, a.avg_days_to_ship
FROM a LEFT JOIN wh_dim_vendor d ON a.vendor_key = d.vendor_key
"""


def days_to_ship_by_plant_month(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping speed per plant and order month; sentinel ship dates count
    as stored."""
    s = read_warehouse(spark, folder)
    d = F.col("days_to_ship")
    agg = rollup_by_attribute(s.fact_sales, s.dim_plant, "plant_key", ["plant_code"],
                              ["year", "month"],
                              {"orders": F.count(F.lit(1)), "shipped": F.count(d),
                               "__days": F.sum(d.cast("long")), "max_days_to_ship": F.max(d)},
                              merge={"max_days_to_ship": "max"})
    return agg.select("plant_code", "year", "month", "orders", "shipped",
                      F.when(F.col("shipped") > 0, F.col("__days") / F.col("shipped"))
                       .alias("avg_days_to_ship"),
                      "max_days_to_ship")


DAYS_TO_SHIP_BY_PLANT_MONTH_SQL = f"""
SELECT d.plant_code AS plant_code, {YEAR_SQL} AS year,
       CAST((order_date_key // 100) % 100 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(days_to_ship) AS BIGINT) AS shipped,
       avg(days_to_ship) AS avg_days_to_ship, max(days_to_ship) AS max_days_to_ship
FROM wh_fact_sales f LEFT JOIN wh_dim_plant d ON f.plant_key = d.plant_key
GROUP BY d.plant_code, year, month
"""

# Days-to-ship buckets: one per day from 0 to this value, then an open one.
HISTOGRAM_LAST_DAY = 30


def days_to_ship_bucket(days):
    return (F.when(days.isNull(), F.lit("unknown"))
             .when(days < 0, F.lit("<0"))
             .when(days > HISTOGRAM_LAST_DAY, F.lit(f"{HISTOGRAM_LAST_DAY + 1}+"))
             .otherwise(days.cast("string")))


def days_to_ship_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per days-to-ship bucket and their share of all fact rows."""
    fact = read_warehouse(spark, folder).fact_sales
    agg = fact.groupBy(days_to_ship_bucket(F.col("days_to_ship")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"))
    # The window spans at most 34 bucket rows.
    return agg.select("bucket", "orders",
                      (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share"))


DAYS_TO_SHIP_HISTOGRAM_SQL = """
WITH a AS (
  SELECT CASE WHEN days_to_ship IS NULL THEN 'unknown' WHEN days_to_ship < 0 THEN '<0'
              WHEN days_to_ship > 30 THEN '31+' ELSE CAST(days_to_ship AS VARCHAR) END AS bucket,
         CAST(count(*) AS BIGINT) AS orders
  FROM wh_fact_sales GROUP BY bucket)
SELECT bucket, orders, orders / sum(orders) OVER () AS share FROM a
"""


def shipments_by_plant_week(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped orders and their net revenue per plant and ISO week of the ship date.
    The week of early January may belong to the year before."""
    s = read_warehouse(spark, folder)
    by_day = s.fact_sales.where(F.col("ship_date_key").isNotNull()).groupBy("plant_key", "ship_date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"))
    day = key_to_date(F.col("ship_date_key"))
    return (by_day.join(s.dim_plant.select("plant_key", "plant_code"), "plant_key", "left")
                  .groupBy("plant_code", F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
                           F.weekofyear(day).alias("iso_week"))
                  .agg(F.sum("orders").alias("orders"), F.sum("net_revenue").alias("net_revenue")))


SHIPMENTS_BY_PLANT_WEEK_SQL = f"""
WITH f AS (SELECT *, CAST(try_strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
           FROM wh_fact_sales WHERE ship_date_key IS NOT NULL)
SELECT d.plant_code, CAST(isoyear(f.day) AS INTEGER) AS iso_year, CAST(week(f.day) AS INTEGER) AS iso_week,
       count(*) AS orders, sum({NET_SQL}) AS net_revenue
FROM f LEFT JOIN wh_dim_plant d ON f.plant_key = d.plant_key
GROUP BY ALL
"""
