"""The star joined wide, and the star exposed to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import key_quarter, key_year
from starmart.plans.revenue import yoy_revenue_analysis
from starmart.plans.staging import stage_typed
from starmart.plans.star import FACT_COLUMNS, Star, build_dim_date, order_date_span
from starmart.sources.erp import read_export
from starmart.sources.warehouse import read_warehouse

DIM_ATTRIBUTES = {
    "dim_customer": ("customer_key", ["customer_id", "customer_name", "region", "country", "sales_segment"]),
    "dim_product": ("product_key", ["material_code", "material_desc", "category", "product_line"]),
    "dim_vendor": ("vendor_key", ["vendor_id", "vendor_name"]),
    "dim_plant": ("plant_key", ["plant_code", "plant_name"]),
}


def star_join(star: Star, date_role: str = "order") -> DataFrame:
    """One wide row per fact row: the fact's columns, the attributes of its
    four dimensions (null where a key matches no member) and the calendar
    year and quarter of its order or ship date key.

    Many-to-one left joins keep the fact's row count.  No broadcast is
    forced: adaptive execution broadcasts the dimensions whose measured size
    allows it and splits skewed partitions of the others.
    """
    out = star.fact_sales.select(*FACT_COLUMNS)
    for name, (key, attrs) in DIM_ATTRIBUTES.items():
        out = out.join(getattr(star, name).select(key, *attrs), key, "left")
    date_col = F.col("order_date_key" if date_role == "order" else "ship_date_key")
    attrs = [a for _, (_, a) in DIM_ATTRIBUTES.items() for a in a]
    return out.select(*FACT_COLUMNS, *attrs,
                      key_year(date_col).alias(f"{date_role}_year"),
                      key_quarter(date_col).alias(f"{date_role}_quarter"))


def star_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    return star_join(read_warehouse(spark, folder))


STAR_SALES_WIDE_SQL = """
SELECT f.*, c.customer_id, c.customer_name, c.region, c.country, c.sales_segment,
       p.material_code, p.material_desc, p.category, p.product_line, v.vendor_id, v.vendor_name,
       l.plant_code, l.plant_name,
       CAST(f.order_date_key // 10000 AS INTEGER) AS order_year,
       CAST(((f.order_date_key // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS order_quarter
FROM wh_fact_sales f
LEFT JOIN wh_dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN wh_dim_product p ON f.product_key = p.product_key
LEFT JOIN wh_dim_vendor v ON f.vendor_key = v.vendor_key
LEFT JOIN wh_dim_plant l ON f.plant_key = l.plant_key
"""


def register_views(staging: DataFrame, star: Star, dim_date: DataFrame | None = None) -> list[str]:
    """Expose staging, the star tables, the calendar and the quarterly
    growth view ``yoy_revenue_analysis`` to SQL as temporary views, so users
    can write their own joins, aggregates and windows with ``spark.sql``."""
    views = {"stg_erp_raw": staging, "yoy_revenue_analysis": yoy_revenue_analysis(star.fact_sales)}
    views.update(star.tables())
    if dim_date is not None:
        views["dim_date"] = dim_date
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def warehouse_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views over the tables of ``folder`` and answer, in SQL,
    how many rows each view holds."""
    star = read_warehouse(spark, folder)
    span = order_date_span(star.fact_sales)
    dim_date = build_dim_date(spark, *span) if span else None
    names = register_views(stage_typed(read_export(spark, folder)), star, dim_date)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(sql)
