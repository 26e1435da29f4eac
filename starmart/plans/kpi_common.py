"""Shared pieces of the KPI jobs.

Most reports group the fact by a dimension attribute (region, category,
plant) and a calendar part of the order date.  They are planned as

    fact --groupBy(foreign key, period)--> partial measures
         --left join dimension on the key--> attribute per key
         --groupBy(attribute, period)--> merged measures

The first aggregation runs map-side before any shuffle, so the join sees
one row per (key, period) instead of one per order, and a hot customer
(a tenth of all orders) is combined inside each map task.  The left join
keeps keys that match no dimension row; their attribute is null and they
fall into the null group together with members whose attribute is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import key_month, key_quarter, key_year
from starmart.functions.money import kpi_net_revenue
from starmart.functions.status import status_is

# SQL text shared by the DuckDB statements that state what the reports return.
NET_SQL = "quantity * unit_price_usd * (1 - coalesce(discount_pct, 0))"
YEAR_SQL = "CAST(order_date_key // 10000 AS INTEGER)"
MONTH_SQL = "CAST((order_date_key // 100) % 100 AS INTEGER)"
QUARTER_SQL = "CAST(((order_date_key // 100) % 100 - 1) // 3 + 1 AS INTEGER)"


def net() -> Column:
    return kpi_net_revenue(F.col("quantity"), F.col("unit_price_usd"), F.col("discount_pct"))


def gross() -> Column:
    return F.col("quantity") * F.col("unit_price_usd")


def year() -> Column:
    return key_year(F.col("order_date_key"))


def quarter() -> Column:
    return key_quarter(F.col("order_date_key"))


def month() -> Column:
    return key_month(F.col("order_date_key"))


PERIODS = {"year": year, "quarter": quarter, "month": month}


def periods(*names: str) -> list[Column]:
    return [PERIODS[n]().alias(n) for n in names]


def delivered() -> Column:
    return status_is(F.col("fulfillment_status"), "Delivered")


def rollup_by_attribute(fact: DataFrame, dim: DataFrame, key: str, attributes: list[str],
                        period_names: list[str], partial: dict[str, Column],
                        merge: dict[str, str] | None = None) -> DataFrame:
    """Measures per (attribute..., period...) through the fact's foreign
    ``key``.  ``partial`` gives aggregate expressions over fact rows;
    ``merge`` says how each combines across keys ('sum' by default, or
    'min' / 'max')."""
    merge = merge or {}
    pre = fact.groupBy(F.col(key), *periods(*period_names)).agg(
        *[expr.alias(name) for name, expr in partial.items()])
    joined = pre.join(dim.select(key, *attributes), key, "left")
    how = {"sum": F.sum, "min": F.min, "max": F.max}
    return joined.groupBy(*attributes, *period_names).agg(
        *[how[merge.get(name, "sum")](name).alias(name) for name in partial])
