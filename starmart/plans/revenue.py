"""Net revenue reports and their year-over-year growth.

A row's net revenue is quantity x unit price x (1 - discount), a missing
discount counting as none, unrounded, over every status and every fact row,
including rows whose keys match no dimension member.  Currencies are summed
as stored, never converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import key_month, key_year
from starmart.operators.growth import growth, with_previous_period
from starmart.plans.kpi_common import (MONTH_SQL, NET_SQL, QUARTER_SQL, YEAR_SQL, gross, net,
                                       periods, rollup_by_attribute)
from starmart.sources.warehouse import read_warehouse

def measures() -> dict:
    """Orders and net revenue of a group of fact rows."""
    return {"orders": F.count(F.lit(1)), "net_revenue": F.sum(net())}


def net_revenue_by(fact: DataFrame, period_names: list[str], columns: list[str] = ()) -> DataFrame:
    """Orders and net revenue per fact column(s) and order period(s)."""
    return fact.groupBy(*columns, *periods(*period_names)).agg(
        *[e.alias(n) for n, e in measures().items()])


def net_revenue_by_attribute(fact: DataFrame, dim: DataFrame, key: str, attribute: str,
                             period_names: list[str]) -> DataFrame:
    return rollup_by_attribute(fact, dim, key, [attribute], period_names, measures())


def _order(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols)


# ---- jobs ------------------------------------------------------------------------

def total_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The headline measure: net revenue over all fact rows, and their count."""
    fact = read_warehouse(spark, folder).fact_sales
    return fact.agg(F.sum(net()).alias("net_revenue"), F.count(F.lit(1)).alias("orders"))


TOTAL_NET_REVENUE_SQL = f"""
SELECT sum({NET_SQL}) AS net_revenue, CAST(count(*) AS BIGINT) AS orders FROM wh_fact_sales
"""


def net_revenue_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    return _order(net_revenue_by_attribute(s.fact_sales, s.dim_customer, "customer_key",
                                           "region", ["year"]),
                  ["region", "year", "orders", "net_revenue"])


def _by_dim_sql(attr: str, dim: str, key: str, periods_sql: dict[str, str]) -> str:
    sel = ", ".join(f"{e} AS {n}" for n, e in periods_sql.items())
    grp = ", ".join(["d." + attr] + list(periods_sql))
    return f"""
SELECT d.{attr} AS {attr}, {sel}, CAST(count(*) AS BIGINT) AS orders, sum({NET_SQL}) AS net_revenue
FROM wh_fact_sales f LEFT JOIN {dim} d ON f.{key} = d.{key}
GROUP BY {grp}
"""


NET_REVENUE_BY_REGION_YEAR_SQL = _by_dim_sql("region", "wh_dim_customer", "customer_key",
                                             {"year": YEAR_SQL})


def net_revenue_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    return _order(net_revenue_by_attribute(s.fact_sales, s.dim_product, "product_key",
                                           "category", ["year"]),
                  ["category", "year", "orders", "net_revenue"])


NET_REVENUE_BY_CATEGORY_YEAR_SQL = _by_dim_sql("category", "wh_dim_product", "product_key",
                                               {"year": YEAR_SQL})


def net_revenue_by_segment_quarter(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    return _order(net_revenue_by_attribute(s.fact_sales, s.dim_customer, "customer_key",
                                           "sales_segment", ["year", "quarter"]),
                  ["sales_segment", "year", "quarter", "orders", "net_revenue"])


NET_REVENUE_BY_SEGMENT_QUARTER_SQL = _by_dim_sql("sales_segment", "wh_dim_customer",
                                                 "customer_key",
                                                 {"year": YEAR_SQL, "quarter": QUARTER_SQL})


def net_revenue_by_plant_year(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    return _order(net_revenue_by_attribute(s.fact_sales, s.dim_plant, "plant_key",
                                           "plant_code", ["year"]),
                  ["plant_code", "year", "orders", "net_revenue"])


NET_REVENUE_BY_PLANT_YEAR_SQL = _by_dim_sql("plant_code", "wh_dim_plant", "plant_key",
                                            {"year": YEAR_SQL})


def net_revenue_by_currency_year(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_warehouse(spark, folder).fact_sales
    return _order(net_revenue_by(fact, ["year"], ["currency"]),
                  ["currency", "year", "orders", "net_revenue"])


NET_REVENUE_BY_CURRENCY_YEAR_SQL = f"""
SELECT currency, {YEAR_SQL} AS year, CAST(count(*) AS BIGINT) AS orders, sum({NET_SQL}) AS net_revenue
FROM wh_fact_sales GROUP BY currency, year
"""


def net_revenue_by_profit_center_quarter(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_warehouse(spark, folder).fact_sales
    return _order(net_revenue_by(fact, ["year", "quarter"], ["profit_center"]),
                  ["profit_center", "year", "quarter", "orders", "net_revenue"])


NET_REVENUE_BY_PROFIT_CENTER_QUARTER_SQL = f"""
SELECT profit_center, {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter,
       CAST(count(*) AS BIGINT) AS orders, sum({NET_SQL}) AS net_revenue
FROM wh_fact_sales GROUP BY profit_center, year, quarter
"""


def net_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_warehouse(spark, folder).fact_sales
    return _order(net_revenue_by(fact, ["year", "month"]), ["year", "month", "orders", "net_revenue"])


NET_REVENUE_BY_MONTH_SQL = f"""
SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, CAST(count(*) AS BIGINT) AS orders,
       sum({NET_SQL}) AS net_revenue
FROM wh_fact_sales GROUP BY year, month
"""


def net_revenue_by_ship_month(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar in its shipping role: months of ``ship_date_key``; rows
    without a ship date form one group, the 9999-12-31 sentinel its own."""
    fact = read_warehouse(spark, folder).fact_sales
    k = F.col("ship_date_key")
    return fact.groupBy(key_year(k).alias("ship_year"), key_month(k).alias("ship_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"))


NET_REVENUE_BY_SHIP_MONTH_SQL = f"""
SELECT CAST(ship_date_key // 10000 AS INTEGER) AS ship_year,
       CAST((ship_date_key // 100) % 100 AS INTEGER) AS ship_month,
       CAST(count(*) AS BIGINT) AS orders, sum({NET_SQL}) AS net_revenue
FROM wh_fact_sales GROUP BY ship_year, ship_month
"""


# ---- growth ----------------------------------------------------------------------

def yoy(agg: DataFrame, keys: list[str], value: str = "net_revenue") -> DataFrame:
    """Add ``revenue_ly`` (same keys, previous year) and ``yoy_growth``."""
    out = with_previous_period(agg, keys, "year", value, "revenue_ly")
    return out.withColumn("yoy_growth", growth(value, "revenue_ly"))


def yoy_growth_by_region_quarter(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    agg = net_revenue_by_attribute(s.fact_sales, s.dim_customer, "customer_key", "region",
                                   ["year", "quarter"]).drop("orders")
    return yoy(agg, ["region", "quarter"]).select(
        "region", "year", "quarter", "net_revenue", "revenue_ly", "yoy_growth")


YOY_GROWTH_BY_REGION_QUARTER_SQL = f"""
WITH c AS (
  SELECT d.region AS region, {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter, sum({NET_SQL}) AS net_revenue
  FROM wh_fact_sales f LEFT JOIN wh_dim_customer d ON f.customer_key = d.customer_key
  GROUP BY d.region, year, quarter)
SELECT c.region, c.year, c.quarter, c.net_revenue, p.net_revenue AS revenue_ly,
       CASE WHEN p.net_revenue <> 0 THEN (c.net_revenue - p.net_revenue) / p.net_revenue END AS yoy_growth
FROM c LEFT JOIN c p ON p.region IS NOT DISTINCT FROM c.region AND p.quarter = c.quarter
                     AND p.year = c.year - 1
"""


def yoy_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    agg = net_revenue_by_attribute(s.fact_sales, s.dim_product, "product_key", "category",
                                   ["year"]).drop("orders")
    return yoy(agg, ["category"]).select("category", "year", "net_revenue", "revenue_ly",
                                         "yoy_growth")


YOY_GROWTH_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT d.category AS category, {YEAR_SQL} AS year, sum({NET_SQL}) AS net_revenue
  FROM wh_fact_sales f LEFT JOIN wh_dim_product d ON f.product_key = d.product_key
  GROUP BY d.category, year)
SELECT c.category, c.year, c.net_revenue, p.net_revenue AS revenue_ly,
       CASE WHEN p.net_revenue <> 0 THEN (c.net_revenue - p.net_revenue) / p.net_revenue END AS yoy_growth
FROM c LEFT JOIN c p ON p.category IS NOT DISTINCT FROM c.category AND p.year = c.year - 1
"""


def yoy_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_warehouse(spark, folder).fact_sales
    agg = net_revenue_by(fact, ["year"]).drop("orders")
    return yoy(agg, []).select("year", "net_revenue", "revenue_ly", "yoy_growth")


YOY_GROWTH_BY_YEAR_SQL = f"""
WITH c AS (SELECT {YEAR_SQL} AS year, sum({NET_SQL}) AS net_revenue FROM wh_fact_sales GROUP BY year)
SELECT c.year, c.net_revenue, p.net_revenue AS revenue_ly,
       CASE WHEN p.net_revenue <> 0 THEN (c.net_revenue - p.net_revenue) / p.net_revenue END AS yoy_growth
FROM c LEFT JOIN c p ON p.year = c.year - 1
"""


def revenue_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each quarter's net revenue beside the same quarter one year earlier
    (null when that quarter has no rows, never two years back)."""
    fact = read_warehouse(spark, folder).fact_sales
    agg = net_revenue_by(fact, ["year", "quarter"]).drop("orders")
    return with_previous_period(agg, ["quarter"], "year", "net_revenue", "revenue_ly").select(
        "year", "quarter", "net_revenue", "revenue_ly")


REVENUE_LAST_YEAR_SQL = f"""
WITH c AS (SELECT {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter, sum({NET_SQL}) AS net_revenue
           FROM wh_fact_sales GROUP BY year, quarter)
SELECT c.year, c.quarter, c.net_revenue, p.net_revenue AS revenue_ly
FROM c LEFT JOIN c p ON p.quarter = c.quarter AND p.year = c.year - 1
"""


def yoy_revenue_analysis(fact: DataFrame) -> DataFrame:
    """``quarterly_growth`` of the fact's net revenue."""
    return quarterly_growth(net_revenue_by(fact, ["year", "quarter"]).drop("orders"))


def quarterly_growth(quarters: DataFrame) -> DataFrame:
    """year, quarter_name, net_revenue and yoy_growth_pct: growth in percent
    against the same quarter a year earlier, rounded half away from zero to
    one decimal; null without that quarter or when it was 0."""
    out = with_previous_period(quarters, ["quarter"], "year", "net_revenue", "previous")
    pct = F.round(F.lit(100.0) * growth("net_revenue", "previous"), 1)
    return out.select("year", F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_name"),
                      "net_revenue", pct.alias("yoy_growth_pct"))


def yoy_revenue_report_from(fact: DataFrame) -> DataFrame:
    """The published quarterly report: ``yoy_revenue_analysis`` sorted by
    year, then quarter."""
    return yoy_revenue_analysis(fact).orderBy("year", "quarter_name")


def yoy_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return yoy_revenue_report_from(read_warehouse(spark, folder).fact_sales)


YOY_REVENUE_REPORT_SQL = f"""
WITH c AS (SELECT {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter, sum({NET_SQL}) AS net_revenue
           FROM wh_fact_sales GROUP BY year, quarter)
SELECT c.year, 'Q' || CAST(c.quarter AS VARCHAR) AS quarter_name, c.net_revenue,
       CASE WHEN p.net_revenue <> 0
            THEN round(100 * (c.net_revenue - p.net_revenue) / p.net_revenue, 1) END AS yoy_growth_pct
FROM c LEFT JOIN c p ON p.quarter = c.quarter AND p.year = c.year - 1
ORDER BY c.year, quarter_name
"""


def product_line_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product line's share of its year's net revenue over all fact rows."""
    s = read_warehouse(spark, folder)
    agg = rollup_by_attribute(s.fact_sales, s.dim_product, "product_key", ["product_line"],
                              ["year"], {"net_revenue": F.sum(net())})
    totals = agg.groupBy("year").agg(F.sum("net_revenue").alias("__total"))
    return (agg.join(totals, "year")
               .select("year", "product_line", "net_revenue",
                       F.when(F.col("__total") != 0, F.col("net_revenue") / F.col("__total")).alias("share")))


PRODUCT_LINE_REVENUE_SHARE_SQL = f"""
WITH a AS (
  SELECT {YEAR_SQL} AS year, d.product_line AS product_line, sum({NET_SQL}) AS net_revenue
  FROM wh_fact_sales f LEFT JOIN wh_dim_product d ON f.product_key = d.product_key
  GROUP BY year, d.product_line)
SELECT year, product_line, net_revenue,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY year) <> 0
            THEN net_revenue / sum(net_revenue) OVER (PARTITION BY year) END AS share
FROM a
"""


def gross_vs_net_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """What discounts cost per category and year."""
    s = read_warehouse(spark, folder)
    agg = rollup_by_attribute(s.fact_sales, s.dim_product, "product_key", ["category"], ["year"],
                              {"gross_revenue": F.sum(gross()), "net_revenue": F.sum(net())})
    disc = F.col("gross_revenue") - F.col("net_revenue")
    return agg.select("category", "year", "gross_revenue", "net_revenue",
                      disc.alias("discount_amount"),
                      F.when(F.col("gross_revenue") != 0, disc / F.col("gross_revenue"))
                       .alias("effective_discount"))


GROSS_VS_NET_BY_CATEGORY_SQL = f"""
WITH a AS (
  SELECT d.category AS category, {YEAR_SQL} AS year, sum(quantity * unit_price_usd) AS gross_revenue,
         sum({NET_SQL}) AS net_revenue
  FROM wh_fact_sales f LEFT JOIN wh_dim_product d ON f.product_key = d.product_key
  GROUP BY d.category, year)
SELECT category, year, gross_revenue, net_revenue, gross_revenue - net_revenue AS discount_amount,
       CASE WHEN gross_revenue <> 0 THEN (gross_revenue - net_revenue) / gross_revenue END
         AS effective_discount
FROM a
"""


def avg_order_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = read_warehouse(spark, folder)
    agg = net_revenue_by_attribute(s.fact_sales, s.dim_customer, "customer_key", "sales_segment",
                                   ["year"])
    return agg.select("sales_segment", "year", "orders", "net_revenue",
                      (F.col("net_revenue") / F.col("orders")).alias("avg_order_value"))


AVG_ORDER_VALUE_BY_SEGMENT_SQL = f"""
SELECT d.sales_segment AS sales_segment, {YEAR_SQL} AS year, CAST(count(*) AS BIGINT) AS orders,
       sum({NET_SQL}) AS net_revenue, sum({NET_SQL}) / count(*) AS avg_order_value
FROM wh_fact_sales f LEFT JOIN wh_dim_customer d ON f.customer_key = d.customer_key
GROUP BY d.sales_segment, year
"""


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ERP batch id: orders, quantity, net revenue and order-date range,
    to reconcile the warehouse against the source system's batches."""
    fact = read_warehouse(spark, folder).fact_sales
    return fact.groupBy("sap_batch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(net()).alias("net_revenue"),
        F.min("order_date_key").alias("first_order_date_key"),
        F.max("order_date_key").alias("last_order_date_key"))


BATCH_RECONCILIATION_SQL = f"""
SELECT sap_batch_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum({NET_SQL}) AS net_revenue, min(order_date_key) AS first_order_date_key,
       max(order_date_key) AS last_order_date_key
FROM wh_fact_sales GROUP BY sap_batch_id
"""
