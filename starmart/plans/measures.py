"""Dashboard measures over the wide star, grouped by any of its columns.

``by`` is any list of columns of ``star_join`` (customer, product, vendor
and plant attributes, fact columns, ``order_year`` / ``order_quarter``);
an empty list gives the grand total.  The fixed reports in ``revenue`` and
``operations`` are faster special cases that aggregate before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.growth import growth, with_previous_period
from starmart.plans.kpi_common import delivered, net


def total_net_revenue(wide: DataFrame, by: list[str] = ()) -> DataFrame:
    """Orders and net revenue (unrounded, every status, a missing discount
    counting as none) per group of ``by``."""
    return wide.groupBy(*by).agg(F.count(F.lit(1)).alias("orders"), F.sum(net()).alias("net_revenue"))


def fulfillment_rate(wide: DataFrame, by: list[str] = ()) -> DataFrame:
    """Delivered orders (ignoring case) over all orders per group; null
    when a group has no deliveries."""
    agg = wide.groupBy(*by).agg(F.count(F.lit(1)).alias("orders"),
                                F.count_if(delivered()).alias("delivered"))
    return agg.withColumn("fulfillment_rate",
                          F.when(F.col("delivered") > 0, F.col("delivered") / F.col("orders")))


def yoy_growth(wide: DataFrame, by: list[str] = (), year: str = "order_year") -> DataFrame:
    """Net revenue per group and year, the same group's revenue one year
    earlier (``revenue_ly``, null when that year has no rows) and the growth
    as a fraction (null when last year is missing or 0)."""
    agg = wide.groupBy(*by, year).agg(F.sum(net()).alias("net_revenue"))
    out = with_previous_period(agg, list(by), year, "net_revenue", "revenue_ly")
    return out.withColumn("yoy_growth", growth("net_revenue", "revenue_ly"))
