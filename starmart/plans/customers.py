"""Customer value, rankings and cohorts.

A customer is a ``customer_key`` of the fact, whether or not the dimension
has it.  Every report first reduces the fact to one row per (customer,
period) with a map-side-combined aggregation, so the hot customer that
holds a tenth of all orders is combined before any shuffle, and the
windows that follow see only a customer's few periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import key_to_date
from starmart.operators.joins import null_safe_join
from starmart.plans.kpi_common import NET_SQL, QUARTER_SQL, YEAR_SQL, net, periods
from starmart.sources.warehouse import read_warehouse

TOP_N = 10


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value per customer key of the fact, orphans included."""
    s = read_warehouse(spark, folder)
    agg = s.fact_sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"),
        F.min("order_date_key").alias("__first"), F.max("order_date_key").alias("__last"))
    out = agg.join(s.dim_customer.select("customer_key", "customer_id", "customer_name"),
                   "customer_key", "left")
    return out.select("customer_key", "customer_id", "customer_name", "orders", "net_revenue",
                      (F.col("net_revenue") / F.col("orders")).alias("avg_order_value"),
                      key_to_date(F.col("__first")).alias("first_order_date"),
                      key_to_date(F.col("__last")).alias("last_order_date"))


CUSTOMER_LTV_SQL = f"""
WITH a AS (SELECT customer_key, count(*) AS orders, sum({NET_SQL}) AS net_revenue,
                  min(order_date_key) AS f, max(order_date_key) AS l
           FROM wh_fact_sales GROUP BY customer_key)
SELECT a.customer_key, d.customer_id, d.customer_name, CAST(a.orders AS BIGINT) AS orders,
       a.net_revenue, a.net_revenue / a.orders AS avg_order_value,
       strptime(CAST(a.f AS VARCHAR), '%Y%m%d')::DATE AS first_order_date,
       strptime(CAST(a.l AS VARCHAR), '%Y%m%d')::DATE AS last_order_date
FROM a LEFT JOIN wh_dim_customer d ON a.customer_key = d.customer_key
"""


def top_customers_by_region(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` customers by net revenue in each region (ties by key);
    fact rows of keys the dimension lacks are left out.

    ``row_number() <= n`` is planned with a partial ``WindowGroupLimit``, so
    each task forwards at most n customers per region to the shuffle.
    """
    s = read_warehouse(spark, folder)
    per_customer = s.fact_sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"))
    joined = per_customer.join(
        s.dim_customer.select("customer_key", "customer_id", "customer_name", "region"),
        "customer_key", "inner")
    w = Window.partitionBy("region").orderBy(F.col("net_revenue").desc(), F.col("customer_key"))
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("region", "rank", "customer_key", "customer_id", "customer_name",
                         "orders", "net_revenue")


TOP_CUSTOMERS_BY_REGION_SQL = f"""
WITH a AS (SELECT customer_key, count(*) AS orders, sum({NET_SQL}) AS net_revenue
           FROM wh_fact_sales GROUP BY customer_key),
r AS (SELECT d.region, CAST(row_number() OVER (PARTITION BY d.region
                                                ORDER BY a.net_revenue DESC, a.customer_key) AS INTEGER) AS rank,
             a.customer_key, d.customer_id, d.customer_name, CAST(a.orders AS BIGINT) AS orders,
             a.net_revenue
      FROM a JOIN wh_dim_customer d ON a.customer_key = d.customer_key)
SELECT * FROM r WHERE rank <= 10
"""


def customer_first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per quarter of their first order, and their orders in
    that first quarter."""
    fact = read_warehouse(spark, folder).fact_sales
    per = fact.groupBy("customer_key", *periods("year", "quarter")).agg(
        F.count(F.lit(1)).alias("orders"))
    period = F.col("year") * 10 + F.col("quarter")
    first = per.withColumn("__first", F.min(period).over(Window.partitionBy("customer_key")))
    cohort = first.where(period == F.col("__first"))
    return cohort.groupBy(F.col("year").alias("cohort_year"), F.col("quarter").alias("cohort_quarter")) \
                 .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("orders").alias("first_orders"))


CUSTOMER_FIRST_ORDER_COHORTS_SQL = f"""
WITH p AS (SELECT customer_key, {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter, count(*) AS orders
           FROM wh_fact_sales GROUP BY customer_key, year, quarter),
f AS (SELECT *, min(year * 10 + quarter) OVER (PARTITION BY customer_key) AS first FROM p)
SELECT year AS cohort_year, quarter AS cohort_quarter, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(sum(orders) AS BIGINT) AS first_orders
FROM f WHERE year * 10 + quarter = first GROUP BY year, quarter
"""


def cohort_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue retention: per first-order year, the customers buying and
    what they spend in each later year."""
    fact = read_warehouse(spark, folder).fact_sales
    per = fact.groupBy("customer_key", *periods("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"))
    tagged = per.withColumn("cohort_year", F.min("year").over(Window.partitionBy("customer_key")))
    return tagged.groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("net_revenue").alias("net_revenue"))


COHORT_REVENUE_BY_YEAR_SQL = f"""
WITH p AS (SELECT customer_key, {YEAR_SQL} AS year, count(*) AS orders, sum({NET_SQL}) AS net_revenue
           FROM wh_fact_sales GROUP BY customer_key, year),
c AS (SELECT *, min(year) OVER (PARTITION BY customer_key) AS cohort_year FROM p)
SELECT cohort_year, year, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(sum(orders) AS BIGINT) AS orders, sum(net_revenue) AS net_revenue
FROM c GROUP BY cohort_year, year
"""


def repeat_purchase_interval_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of the days between a customer's consecutive
    orders, per sales segment.

    Orders are first counted per customer and day: n orders of one day are n - 1
    intervals of 0 days.  An order without a date has no place in the sequence and is left
    out.  Intervals are whole days, so a segment's histogram has at most
    as many entries as the fact spans days, and both percentiles are read off it.
    """
    s = read_warehouse(spark, folder)
    in_order = Window.partitionBy("customer_key").orderBy("day")
    days = (s.fact_sales.groupBy("customer_key", key_to_date(F.col("order_date_key")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")).where("day is not null")
             .withColumns({"gap": F.date_diff("day", F.lag("day").over(in_order)),
                           "more": F.lead("day").over(in_order).isNotNull()}))
    returning = F.col("gap").isNull() & ((F.col("n") > 1) | F.col("more"))      # once per customer with an interval
    entries = F.array(F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).alias("n"),
                               returning.cast("long").alias("customers")),
                      F.struct(F.col("gap"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("customers")))
    histogram = (days.join(s.dim_customer.select("customer_key", "sales_segment"), "customer_key", "left")
                     .select("sales_segment", F.explode(entries).alias("e")).where(F.col("e.gap").isNotNull())
                     .groupBy("sales_segment", F.col("e.gap").alias("gap"))
                     .agg(F.sum("e.n").alias("n"), F.sum("e.customers").alias("customers")))
    totals = histogram.groupBy("sales_segment").agg(F.sum("customers").alias("customers"),
                                                    F.sum("n").alias("intervals")).where("intervals > 0")
    upto = F.sum("n").over(Window.partitionBy("sales_segment").orderBy("gap"))
    ranked = null_safe_join(histogram.select("sales_segment", "gap", upto.alias("upto")), totals, ["sales_segment"])

    def at(position):
        """The interval at a position counted from 0."""
        return F.min(F.when(F.col("upto") > position, F.col("gap")))

    def percentile(tenths: int):
        scaled = (F.col("intervals") - 1) * tenths          # position in tenths, free of rounding
        low = F.floor(scaled / 10)
        part = (scaled % 10) / 10
        return at(low) + (at(F.ceil(scaled / 10)) - at(low)) * F.max(part)

    return ranked.groupBy("sales_segment").agg(
        F.max("customers").alias("customers"), F.max("intervals").alias("intervals"),
        percentile(5).alias("median_days"), percentile(9).alias("p90_days"))


REPEAT_PURCHASE_INTERVAL_BY_SEGMENT_SQL = """
WITH o AS (SELECT customer_key, CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
           FROM wh_fact_sales WHERE order_date_key IS NOT NULL),
g AS (SELECT customer_key, day - lag(day) OVER (PARTITION BY customer_key ORDER BY day) AS gap FROM o)
SELECT d.sales_segment, count(DISTINCT g.customer_key) AS customers, count(*) AS intervals,
       quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_days, quantile_cont(CAST(gap AS DOUBLE), 0.9) AS p90_days
FROM g LEFT JOIN wh_dim_customer d ON g.customer_key = d.customer_key
WHERE gap IS NOT NULL GROUP BY d.sales_segment
"""
