"""Supply-chain follow-ups on the loaded star and the change extract:
open-order backlog, on-time shipping per vendor, and customer attributes
that the change extract reports differently from the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.status import status_is
from starmart.operators.dedup import keep_first
from starmart.operators.joins import null_safe_join
from starmart.plans.incremental import latest_typed
from starmart.plans.kpi_common import NET_SQL, YEAR_SQL, MONTH_SQL, net, periods
from starmart.sources.erp import read_change_extract
from starmart.sources.warehouse import read_warehouse

# Shipping days within which an order counts as shipped on time.
ON_TIME_DAYS = 7
OPEN_STATUSES = ("Pending", "In Transit")


def open_order_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders still open (Pending or In Transit, ignoring case) per order
    month: how many, their net revenue, and their share of the month's orders."""
    fact = read_warehouse(spark, folder).fact_sales
    is_open = status_is(F.col("fulfillment_status"), OPEN_STATUSES[0]) | \
        status_is(F.col("fulfillment_status"), OPEN_STATUSES[1])
    agg = fact.groupBy(*periods("year", "month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_open).alias("open_orders"),
        F.sum(F.when(is_open, net()).otherwise(F.lit(0.0))).alias("open_net_revenue"))
    return agg.select("year", "month", "orders", "open_orders", "open_net_revenue",
                      (F.col("open_orders") / F.col("orders")).alias("open_share"))


OPEN_ORDER_BACKLOG_BY_MONTH_SQL = f"""
SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE lower(fulfillment_status) IN ('pending', 'in transit')) AS BIGINT) AS open_orders,
       coalesce(sum({NET_SQL}) FILTER (WHERE lower(fulfillment_status) IN ('pending', 'in transit')), 0)
         AS open_net_revenue,
       count(*) FILTER (WHERE lower(fulfillment_status) IN ('pending', 'in transit')) / count(*) AS open_share
FROM wh_fact_sales GROUP BY year, month
"""


def on_time_shipping_by_vendor(spark: SparkSession, folder: str, days: int = ON_TIME_DAYS) -> DataFrame:
    """Per vendor key of the fact: shipped orders (known days to ship), those
    shipped within ``days`` days, the on-time rate, and the slowest shipment."""
    s = read_warehouse(spark, folder)
    d = F.col("days_to_ship")
    agg = s.fact_sales.groupBy("vendor_key").agg(
        F.count(d).alias("shipped"),
        F.count_if(d.between(0, days)).alias("on_time"),
        F.max(d).alias("max_days_to_ship"))
    out = agg.join(s.dim_vendor.select("vendor_key", "vendor_id"), "vendor_key", "left")
    return out.select("vendor_key", "vendor_id", "shipped", "on_time",
                      F.when(F.col("shipped") > 0, F.col("on_time") / F.col("shipped")).alias("on_time_rate"),
                      "max_days_to_ship")


ON_TIME_SHIPPING_BY_VENDOR_SQL = f"""
WITH a AS (SELECT vendor_key, count(days_to_ship) AS shipped,
                  count(*) FILTER (WHERE days_to_ship BETWEEN 0 AND {ON_TIME_DAYS}) AS on_time,
                  max(days_to_ship) AS max_days_to_ship
           FROM wh_fact_sales GROUP BY vendor_key)
SELECT a.vendor_key, d.vendor_id, CAST(a.shipped AS BIGINT) AS shipped, CAST(a.on_time AS BIGINT) AS on_time,
       CASE WHEN a.shipped > 0 THEN a.on_time / a.shipped END AS on_time_rate, a.max_days_to_ship
FROM a LEFT JOIN wh_dim_vendor d ON a.vendor_key = d.vendor_key
"""

_DRIFT_ATTRIBUTES = ("customer_name", "region", "country", "sales_segment")


def customer_dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the dimension whose newest version in the change extract
    (greatest extracted_at, then order id) carries a different name, region,
    country or segment (exact text, null equal to null).  An upsert keeps the
    stored values, so these are the members a history-keeping dimension
    would version."""
    dim = read_warehouse(spark, folder).dim_customer
    versions = latest_typed(read_change_extract(spark, folder))
    newest = keep_first(versions.where(F.col("customer_id").isNotNull())
                        .select("customer_id", *_DRIFT_ATTRIBUTES, "extracted_at", "order_id"),
                        ["customer_id"], [F.col("extracted_at").desc(), F.col("order_id").desc()])
    newest = newest.select("customer_id", *[F.col(a).alias(f"new_{a}") for a in _DRIFT_ATTRIBUTES])
    joined = null_safe_join(dim.select("customer_key", "customer_id", *_DRIFT_ATTRIBUTES), newest,
                            ["customer_id"], "inner")
    changed = [~F.col(a).eqNullSafe(F.col(f"new_{a}")) for a in _DRIFT_ATTRIBUTES]
    any_change = changed[0]
    for x in changed[1:]:
        any_change = any_change | x
    return joined.where(any_change).select(
        "customer_key", "customer_id",
        *[x for a, ch in zip(_DRIFT_ATTRIBUTES, changed) for x in (ch.alias(f"{a}_changed"),)],
        *[F.col(f"new_{a}") for a in _DRIFT_ATTRIBUTES])


def _drift_sql() -> str:
    from starmart.plans.incremental import LATEST_TYPED_SQL
    changed = [f"d.{a} IS DISTINCT FROM n.{a}" for a in _DRIFT_ATTRIBUTES]
    return f"""
WITH lv AS ({LATEST_TYPED_SQL}),
n AS (SELECT customer_id, {', '.join(_DRIFT_ATTRIBUTES)} FROM lv WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, order_id DESC) = 1)
SELECT d.customer_key, d.customer_id,
       {', '.join(f'{c} AS {a}_changed' for c, a in zip(changed, _DRIFT_ATTRIBUTES))},
       {', '.join(f'n.{a} AS new_{a}' for a in _DRIFT_ATTRIBUTES)}
FROM wh_dim_customer d JOIN n ON d.customer_id = n.customer_id
WHERE {' OR '.join(changed)}
"""


CUSTOMER_DIMENSION_DRIFT_SQL = _drift_sql()


def returned_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: net revenue over all orders, and the part of it from
    orders that were returned or cancelled (status ignoring case), which the
    revenue KPI counts although the sale was not kept."""
    fact = read_warehouse(spark, folder).fact_sales
    st = F.col("fulfillment_status")
    lost = status_is(st, "Returned") | status_is(st, "Cancelled")
    agg = fact.groupBy(*periods("year", "month")).agg(
        F.sum(net()).alias("net_revenue"),
        F.count_if(lost).alias("lost_orders"),
        F.sum(F.when(lost, net()).otherwise(F.lit(0.0))).alias("lost_net_revenue"))
    return agg.select("year", "month", "net_revenue", "lost_orders", "lost_net_revenue",
                      F.when(F.col("net_revenue") != 0, F.col("lost_net_revenue") / F.col("net_revenue"))
                       .alias("lost_share"))


RETURNED_REVENUE_BY_MONTH_SQL = f"""
WITH a AS (
  SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, sum({NET_SQL}) AS net_revenue,
         count(*) FILTER (WHERE lower(fulfillment_status) IN ('returned', 'cancelled')) AS lost_orders,
         coalesce(sum({NET_SQL}) FILTER (WHERE lower(fulfillment_status) IN ('returned', 'cancelled')), 0)
           AS lost_net_revenue
  FROM wh_fact_sales GROUP BY year, month)
SELECT year, month, net_revenue, CAST(lost_orders AS BIGINT) AS lost_orders, lost_net_revenue,
       CASE WHEN net_revenue <> 0 THEN lost_net_revenue / net_revenue END AS lost_share
FROM a
"""

# The currency the unit prices are meant to be stated in.
HOME_CURRENCY = "USD"


def currency_exposure_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year: orders and net revenue, and the orders and net revenue
    whose document currency is not exactly 'USD' (null included), with that
    share; amounts are never converted, so this sizes the exposure."""
    fact = read_warehouse(spark, folder).fact_sales
    foreign = ~F.coalesce(F.col("currency") == F.lit(HOME_CURRENCY), F.lit(False))
    agg = fact.groupBy(*periods("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"),
        F.count_if(foreign).alias("foreign_orders"),
        F.sum(F.when(foreign, net()).otherwise(F.lit(0.0))).alias("foreign_net_revenue"))
    return agg.select("year", "orders", "net_revenue", "foreign_orders", "foreign_net_revenue",
                      F.when(F.col("net_revenue") != 0, F.col("foreign_net_revenue") / F.col("net_revenue"))
                       .alias("foreign_share"))


CURRENCY_EXPOSURE_BY_YEAR_SQL = f"""
WITH a AS (
  SELECT {YEAR_SQL} AS year, count(*) AS orders, sum({NET_SQL}) AS net_revenue,
         count(*) FILTER (WHERE currency IS DISTINCT FROM 'USD') AS foreign_orders,
         coalesce(sum({NET_SQL}) FILTER (WHERE currency IS DISTINCT FROM 'USD'), 0) AS foreign_net_revenue
  FROM wh_fact_sales GROUP BY year)
SELECT year, CAST(orders AS BIGINT) AS orders, net_revenue, CAST(foreign_orders AS BIGINT) AS foreign_orders,
       foreign_net_revenue,
       CASE WHEN net_revenue <> 0 THEN foreign_net_revenue / net_revenue END AS foreign_share
FROM a
"""
