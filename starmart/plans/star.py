"""Star-schema build: four dimensions, the sales fact and the calendar."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.operators.dedup import keep_first
from starmart.operators.keys import dense_key_grouped
from starmart.operators.reuse import written
from starmart.operators.lookup import lookup_key
from starmart.plans.cleaning import clean_orders, deduplicate, with_default_names
from starmart.plans.staging import stage_typed
from starmart.sources.erp import read_export, read_table

FACT_COLUMNS = (
    "order_id", "order_date_key", "ship_date_key", "customer_key", "product_key",
    "vendor_key", "plant_key", "profit_center", "fulfillment_status", "currency",
    "quantity", "unit_price_usd", "discount_pct", "days_to_ship", "sap_batch_id",
)
DIM_COLUMNS = {
    "dim_customer": ("customer_key", "customer_id", "customer_name", "region", "country",
                     "sales_segment"),
    "dim_product": ("product_key", "material_code", "material_desc", "category",
                    "product_line", "is_active"),
    "dim_vendor": ("vendor_key", "vendor_id", "vendor_name"),
    "dim_plant": ("plant_key", "plant_code", "plant_name"),
}
# Label part of the member that stands for a missing natural id.
NULL_MEMBER_LABEL = "nan"


@dataclass
class Star:
    """The five tables of a star build (the calendar is built on demand)."""
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_vendor: DataFrame
    dim_plant: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Dimensions first, the order in which a load must write them."""
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product,
                "dim_vendor": self.dim_vendor, "dim_plant": self.dim_plant,
                "fact_sales": self.fact_sales}


# Natural id and attributes of each dimension's members.
MEMBER_SPECS = {
    "dim_customer": ("customer_id", ("customer_name", "region", "country", "sales_segment")),
    "dim_product": ("material_code", ("material_desc", "category")),
    "dim_vendor": ("vendor_id", ()),
    "dim_plant": ("plant_code", ()),
}
MEMBER_ATTRIBUTES = tuple(a for _, attrs in MEMBER_SPECS.values() for a in attrs)


def labelled(prefix: str, code: str):
    return F.concat(F.lit(prefix), F.coalesce(F.col(code), F.lit(NULL_MEMBER_LABEL)))


def dimension_from_members(name: str, members: DataFrame) -> DataFrame:
    """Dimension columns from keyed members (``__key``, ``__id``, attributes)."""
    natural, attrs = MEMBER_SPECS[name]
    key = DIM_COLUMNS[name][0]
    out = members.select(F.col("__key").alias(key), F.col("__id").alias(natural), *attrs)
    if name == "dim_product":
        out = out.withColumn("product_line", F.col("category")).withColumn("is_active", F.lit(1))
    elif name == "dim_vendor":
        out = out.withColumn("vendor_name", labelled("Vendor ", "vendor_id"))
    elif name == "dim_plant":
        out = out.withColumn("plant_name", labelled("Plant ", "plant_code"))
    return out.select(*DIM_COLUMNS[name])


def build_dimensions(cleaned: DataFrame, names: tuple[str, ...] = tuple(MEMBER_SPECS)) -> dict[str, DataFrame]:
    """The dimensions ``names`` from one cleaned table, in one pass.

    Each dimension has one member per natural id (null being a member of its
    own), with all attributes taken together from the member's first
    cleaned line, keyed 1..N in order of that first line.  The members of
    all dimensions are found by a single keep-first over a tagged union (one
    shuffle, reduced map-side by ``WindowGroupLimit``) and numbered by a
    single grouped dense-key pass.  Each is written and read back, so the
    planner knows its size when it joins the fact to it.
    """
    parts = []
    for tag, name in enumerate(names):
        natural, attrs = MEMBER_SPECS[name]
        parts.append(cleaned.select(
            F.lit(tag).alias("__dim"), F.col(natural).alias("__id"), F.col("line_no"),
            *[(F.col(a) if a in attrs else F.lit(None).cast("string")).alias(a) for a in MEMBER_ATTRIBUTES]))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    firsts = keep_first(tagged, ["__dim", "__id"], [F.col("line_no")])
    keyed, _ = dense_key_grouped(firsts, "__key", "__dim", [F.col("line_no")])
    dims = {}
    for tag, name in enumerate(names):
        dim = dimension_from_members(name, keyed.where(F.col("__dim") == tag))
        dims[name] = written(dim, name)
    return dims


def build_dim_customer_from(cleaned: DataFrame) -> DataFrame:
    """One member per customer_id (null included) with its first cleaned
    line's name, region, country and segment, keyed 1..N by first line."""
    return build_dimensions(cleaned, ("dim_customer",))["dim_customer"]


def build_dim_product_from(cleaned: DataFrame) -> DataFrame:
    return build_dimensions(cleaned, ("dim_product",))["dim_product"]


def build_dim_vendor_from(cleaned: DataFrame) -> DataFrame:
    return build_dimensions(cleaned, ("dim_vendor",))["dim_vendor"]


def build_dim_plant_from(cleaned: DataFrame) -> DataFrame:
    return build_dimensions(cleaned, ("dim_plant",))["dim_plant"]


def build_fact_from(cleaned: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                    dim_vendor: DataFrame, dim_plant: DataFrame) -> DataFrame:
    """One fact row per cleaned line: the four surrogate keys by exact
    natural id (null matching the null member), ``yyyyMMdd`` date keys and
    the fifteen fact columns; the revenue columns are not carried."""
    fact = lookup_key(cleaned, dim_customer, "customer_id", "customer_key")
    fact = lookup_key(fact, dim_product, "material_code", "product_key")
    fact = lookup_key(fact, dim_vendor, "vendor_id", "vendor_key")
    fact = lookup_key(fact, dim_plant, "plant_code", "plant_key")
    return (fact.withColumn("order_date_key", date_key(F.col("order_ts")))
                .withColumn("ship_date_key", date_key(F.col("ship_ts")))
                .select(*FACT_COLUMNS))


def build_star(cleaned: DataFrame) -> Star:
    """All five tables from one cleaned table, written once for all builds."""
    return star_of_written(written(cleaned, "cleaned-orders"))


def star_of_written(cleaned: DataFrame) -> Star:
    """All five tables from a cleaned table that is stored already."""
    dims = build_dimensions(cleaned)
    fact = build_fact_from(cleaned, **dims)
    return Star(fact_sales=fact, **dims)


def build_dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive:
    date_key (yyyyMMdd), full_date, year, quarter, quarter_name, month, day.
    Generated from ``range`` so the days are spread over tasks."""
    days = (end - start).days + 1
    cal = spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return cal.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("full_date").cast("string")).alias("quarter_name"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"))


def order_date_span(fact: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest day named by the fact's ``order_date_key``."""
    row = fact.agg(F.min("order_date_key").alias("lo"), F.max("order_date_key").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    as_date = lambda k: dt.date(k // 10000, (k // 100) % 100, k % 100)
    return as_date(row["lo"]), as_date(row["hi"])


# ---- jobs over a folder of tables -------------------------------------------------

def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(stage_typed(read_export(spark, folder), keep_text=False))


def member_lines(typed: DataFrame, name: str) -> DataFrame:
    """The cleaned lines that the members of dimension ``name`` are taken from, with the columns it needs."""
    natural, attributes = MEMBER_SPECS[name]
    return with_default_names(deduplicate(typed.select("line_no", "order_id", natural, *attributes)))


def _member_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return member_lines(stage_typed(read_export(spark, folder), keep_text=False), name)


def build_star_from_folder(spark: SparkSession, folder: str) -> Star:
    return build_star(_cleaned(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_customer_from(_member_lines(spark, folder, "dim_customer"))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_product_from(_member_lines(spark, folder, "dim_product"))


def build_dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_vendor_from(_member_lines(spark, folder, "dim_vendor"))


def build_dim_plant(spark: SparkSession, folder: str) -> DataFrame:
    return build_dim_plant_from(_member_lines(spark, folder, "dim_plant"))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return build_star_from_folder(spark, folder).fact_sales


def build_dim_date_over_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar over the span of the warehouse fact's order dates."""
    span = order_date_span(read_table(spark, folder, "wh_fact_sales"))
    if span is None:
        return build_dim_date(spark, dt.date(2000, 1, 1), dt.date(1999, 12, 31))
    return build_dim_date(spark, *span)



# ---- DuckDB statements of the same build, used to test this module ----------------

def _dim_sql(natural: str, key: str, attrs: str, extra: str = "") -> str:
    from starmart.plans.cleaning import CLEANED_ORDERS_SQL
    return f"""
WITH c AS ({CLEANED_ORDERS_SQL}),
f AS (SELECT {natural}{', ' + attrs if attrs else ''}, line_no FROM c
      QUALIFY row_number() OVER (PARTITION BY {natural} ORDER BY line_no) = 1)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS {key}, {natural}
       {', ' + attrs if attrs else ''}{extra}
FROM f
"""


BUILD_DIM_CUSTOMER_SQL = _dim_sql("customer_id", "customer_key",
                                  "customer_name, region, country, sales_segment")
BUILD_DIM_PRODUCT_SQL = _dim_sql("material_code", "product_key", "material_desc, category",
                                 ", category AS product_line, 1 AS is_active")
BUILD_DIM_VENDOR_SQL = _dim_sql("vendor_id", "vendor_key", "",
                                ", 'Vendor ' || coalesce(vendor_id, 'nan') AS vendor_name")
BUILD_DIM_PLANT_SQL = _dim_sql("plant_code", "plant_key", "",
                               ", 'Plant ' || coalesce(plant_code, 'nan') AS plant_name")


def _fact_sql() -> str:
    from starmart.plans.cleaning import CLEANED_ORDERS_SQL
    def dim(sql):
        return sql.strip()
    return f"""
WITH c AS ({CLEANED_ORDERS_SQL}),
dc AS ({dim(BUILD_DIM_CUSTOMER_SQL)}),
dp AS ({dim(BUILD_DIM_PRODUCT_SQL)}),
dv AS ({dim(BUILD_DIM_VENDOR_SQL)}),
dl AS ({dim(BUILD_DIM_PLANT_SQL)})
SELECT c.order_id, CAST(strftime(c.order_ts, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(c.ship_ts, '%Y%m%d') AS INTEGER) AS ship_date_key,
       dc.customer_key, dp.product_key, dv.vendor_key, dl.plant_key, c.profit_center,
       c.fulfillment_status, c.currency, c.quantity, c.unit_price_usd, c.discount_pct,
       c.days_to_ship, c.sap_batch_id
FROM c
LEFT JOIN dc ON c.customer_id IS NOT DISTINCT FROM dc.customer_id
LEFT JOIN dp ON c.material_code IS NOT DISTINCT FROM dp.material_code
LEFT JOIN dv ON c.vendor_id IS NOT DISTINCT FROM dv.vendor_id
LEFT JOIN dl ON c.plant_code IS NOT DISTINCT FROM dl.plant_code
"""


BUILD_FACT_SALES_SQL = _fact_sql()


BUILD_DIM_DATE_OVER_ORDERS_SQL = """
WITH s AS (SELECT strptime(CAST(min(order_date_key) AS VARCHAR), '%Y%m%d')::DATE AS lo,
                  strptime(CAST(max(order_date_key) AS VARCHAR), '%Y%m%d')::DATE AS hi FROM wh_fact_sales),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS full_date FROM s)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_name,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day
FROM d
"""
