"""Stock planning: which products earn the revenue, and how much will be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.running import running
from starmart.plans.kpi_common import NET_SQL, month, net, year
from starmart.sources.warehouse import read_warehouse

# Cumulative revenue shares at which classes A and B end.
A_SHARE, B_SHARE = 0.8, 0.95

# Months whose mean demand is the forecast, months tested and months forecast.
LEVEL_MONTHS, TEST_MONTHS, AHEAD_MONTHS = 12, 3, 3


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products by descending net revenue with their cumulative share: class A up to
    80% of revenue, B up to 95%, C beyond.  Shares are taken from revenue rounded to
    four decimals and summed exactly, so classes never depend on the order of addition."""
    s = read_warehouse(spark, folder)
    earned = s.fact_sales.groupBy("product_key").agg(F.round(F.sum(net()), 4).alias("net_revenue"))
    exact = F.col("net_revenue").cast("decimal(28,4)")
    ranked = running(earned, [F.desc("net_revenue"), F.asc("product_key")],
                     sums={"revenue_rank": F.lit(1), "__upto": exact})
    total = earned.agg(F.sum(exact).alias("__total"))
    share = lambda part: F.when(F.col("__total") > 0, part.cast("double") / F.col("__total").cast("double"))
    prior = share(F.col("__upto") - exact)
    return (ranked.join(F.broadcast(total))                                         # one row
                  .join(s.dim_product.select("product_key", "material_code", "category"), "product_key", "left")
                  .select("product_key", "material_code", "category", "net_revenue", "revenue_rank",
                          share(F.col("__upto")).alias("cumulative_share"),
                          F.when((F.col("revenue_rank") == 1) & (F.col("__total") > 0), "A")
                           .when(prior < A_SHARE, "A").when(prior < B_SHARE, "B")
                           .when(prior.isNotNull(), "C").alias("abc_class")))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH e AS (SELECT product_key, round(sum({NET_SQL}), 4) AS net_revenue FROM wh_fact_sales GROUP BY product_key),
r AS (SELECT *, row_number() OVER w AS revenue_rank,
             sum(CAST(net_revenue AS DECIMAL(28,4))) OVER w AS upto,
             sum(CAST(net_revenue AS DECIMAL(28,4))) OVER () AS total
      FROM e WINDOW w AS (ORDER BY net_revenue DESC, product_key ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
             CASE WHEN total > 0 THEN CAST(upto - CAST(net_revenue AS DECIMAL(28,4)) AS DOUBLE)
                                      / CAST(total AS DOUBLE) END AS prior FROM r)
SELECT s.product_key, d.material_code, d.category, s.net_revenue, s.revenue_rank, s.cumulative_share,
       CASE WHEN prior IS NULL THEN NULL WHEN revenue_rank = 1 OR prior < {A_SHARE} THEN 'A'
            WHEN prior < {B_SHARE} THEN 'B' ELSE 'C' END AS abc_class
FROM s LEFT JOIN wh_dim_product d ON s.product_key = d.product_key
"""


def demand_forecast_by_category_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantity of the last three known months and the next three, per product
    category and plant, each beside its forecast: the pair's mean monthly demand over
    the twelve months before the test (for known months) or up to the last one.  With a
    shorter history the mean is over the months there are.  Never negative."""
    s = read_warehouse(spark, folder)
    at = (year() * 12 + month() - 1).alias("__month")
    by_key = s.fact_sales.groupBy("product_key", "plant_key", at).agg(F.sum("quantity").alias("__q"))
    first, last = s.fact_sales.agg(F.min(at), F.max(at)).first()
    if last is None:
        first = last = 0
    tested = last - TEST_MONTHS + 1

    def level(end: int):
        """Mean demand of the months before ``end``."""
        start = max(first, end - LEVEL_MONTHS)
        inside = F.when(F.col("__month").between(start, end - 1), F.col("__q"))
        return F.greatest(F.lit(0.0), F.coalesce(F.sum(inside), F.lit(0)) / F.lit(float(max(1, end - start))))

    def demand(m: int):
        return F.coalesce(F.sum(F.when(F.col("__month") == m, F.col("__q"))), F.lit(0))

    pairs = (by_key.join(s.dim_product.select("product_key", "category"), "product_key", "left")
                   .join(s.dim_plant.select("plant_key", "plant_code"), "plant_key", "left")
                   .groupBy("category", "plant_code")
                   .agg(level(tested).alias("__tested"), level(last + 1).alias("__ahead"),
                        *[demand(m).alias(f"__q{m}") for m in range(tested, last + 1)]))
    months = [F.struct(F.lit(m).alias("m"), F.col(f"__q{m}").alias("actual"), F.col("__tested").alias("forecast"))
              for m in range(tested, last + 1)]
    months += [F.struct(F.lit(m).alias("m"), F.lit(None).cast("long").alias("actual"),
                        F.col("__ahead").alias("forecast")) for m in range(last + 1, last + AHEAD_MONTHS + 1)]
    return pairs.select("category", "plant_code", F.explode(F.array(*months)).alias("x")).select(
        "category", "plant_code", F.floor(F.col("x.m") / 12).cast("int").alias("year"),
        (F.col("x.m") % 12 + 1).cast("int").alias("month"),
        F.col("x.actual").alias("actual_quantity"), F.col("x.forecast").alias("forecast_quantity"))
