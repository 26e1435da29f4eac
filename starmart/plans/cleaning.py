"""Cleaning: one row per order id, repaired and enriched.

The steps run in a fixed order because later ones see earlier results:
deduplicate, standardise status, repair ship dates, repair price signs,
impute missing prices with the median, default quantities and names, and
derive revenue and shipping days.  Deduplication is the only step that
drops rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import gross_revenue, net_revenue
from starmart.functions.status import standardize_status
from starmart.operators.dedup import keep_first
from starmart.operators.median import exact_median
from starmart.operators.reuse import written
from starmart.plans.staging import stage_typed
from starmart.sources.erp import read_export

CLEANED_COLUMNS = (
    "line_no", "order_id", "order_ts", "ship_ts", "customer_id", "customer_name",
    "region", "country", "sales_segment", "material_code", "material_desc", "category",
    "vendor_id", "plant_code", "profit_center", "fulfillment_status", "currency",
    "quantity", "unit_price_usd", "discount_pct", "sap_batch_id",
    "gross_revenue_usd", "net_revenue_usd", "days_to_ship",
)

SHIP_REPAIR_DAYS = 3
DEFAULT_QUANTITY = 1
DEFAULT_CUSTOMER_NAME = "Unknown"
DEFAULT_MATERIAL_DESC = "Unknown Material"


def repair_ship_date(start, end, days: int = SHIP_REPAIR_DAYS):
    """A ship date before the order date becomes the order date plus ``days``;
    equal or missing dates are untouched."""
    return F.when(end < start, start + F.make_dt_interval(F.lit(days))).otherwise(end)


def clean_orders(typed: DataFrame, with_flags: bool = False, ordinal: str = "line_no") -> DataFrame:
    """Clean typed export lines (see the module docstring for the order).

    * keep each ``order_id``'s line with the smallest ``line_no``; missing
      ids form one group;
    * ``delivered``/``PENDING``/``in transit`` become their standard form;
    * ship dates before the order date move to three days after it;
    * negative prices become positive, then missing prices take the exact
      median of the kept lines' prices;
    * missing quantity becomes 1, then quantity is truncated toward zero;
    * missing names become 'Unknown', missing descriptions 'Unknown Material';
    * ``gross_revenue_usd`` and ``net_revenue_usd`` are rounded to cents
      (half to even); a missing discount gives a missing net revenue;
    * ``days_to_ship`` counts whole elapsed days.

    ``with_flags`` adds ``ship_repaired``, true where the ship date moved.
    ``ordinal`` names the column that orders lines (``line_no`` for an
    export, ``extracted_at`` for change-extract versions) and leads the output.
    """
    return clean_kept(deduplicate(typed, ordinal), with_flags, ordinal)


def deduplicate(typed: DataFrame, ordinal: str = "line_no") -> DataFrame:
    """Each order id's first line by ``ordinal`` (missing ids form one group),
    kept for the several steps that read it.  Its row count is the number
    of distinct order ids."""
    return written(keep_first(typed, ["order_id"], [F.col(ordinal)]), "kept-lines")


def with_ship_repairs(lines: DataFrame) -> DataFrame:
    """Ship dates before the order date moved, and ``ship_repaired`` where one was."""
    early = F.coalesce(F.col("ship_ts") < F.col("order_ts"), F.lit(False))
    return (lines.withColumn("ship_repaired", early)
                 .withColumn("ship_ts", repair_ship_date(F.col("order_ts"), F.col("ship_ts"))))


def with_default_names(lines: DataFrame) -> DataFrame:
    """Missing customer names and material descriptions filled where ``lines`` has them, all that
    dimensions need of cleaning."""
    defaults = {"customer_name": DEFAULT_CUSTOMER_NAME, "material_desc": DEFAULT_MATERIAL_DESC}
    return lines.withColumns({c: F.coalesce(F.col(c), F.lit(text)) for c, text in defaults.items() if c in lines.columns})


def clean_kept(kept: DataFrame, with_flags: bool = False, ordinal: str = "line_no") -> DataFrame:
    """The cleaning steps after deduplication (see ``clean_orders``)."""
    step = (with_ship_repairs(kept)
            .withColumn("fulfillment_status", standardize_status(F.col("fulfillment_status")))
            .withColumn("unit_price_usd", F.abs(F.col("unit_price_usd"))))
    median = exact_median(step, [], "unit_price_usd", out="__median_price")
    step = (step.crossJoin(F.broadcast(median))
                .withColumn("unit_price_usd",
                            F.coalesce(F.col("unit_price_usd"), F.col("__median_price")))
                .drop("__median_price"))
    qty = F.coalesce(F.col("quantity"), F.lit(float(DEFAULT_QUANTITY))).try_cast("int")
    step = (with_default_names(step)
            .withColumn("quantity", qty)
            .withColumn("gross_revenue_usd", gross_revenue(F.col("quantity"), F.col("unit_price_usd")))
            .withColumn("net_revenue_usd", net_revenue(F.col("gross_revenue_usd"), F.col("discount_pct")))
            .withColumn("days_to_ship",
                        F.extract(F.lit("DAY"), F.col("ship_ts") - F.col("order_ts")).cast("int")))
    cols = [ordinal, *CLEANED_COLUMNS[1:]] + (["ship_repaired"] if with_flags else [])
    return step.select(*cols)


def cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The export of ``folder`` staged and cleaned."""
    return clean_orders(stage_typed(read_export(spark, folder), keep_text=False))


# ---- DuckDB statement of the same cleaning, used to test this module --------------

def cleaned_sql(typed_sql: str) -> str:
    """Cleaning of the rows of ``typed_sql`` written for DuckDB."""
    rest = ", ".join(c for c in CLEANED_COLUMNS[4:17] if c not in ("customer_name", "material_desc"))
    return f"""
WITH t AS ({typed_sql}),
k AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
s AS (SELECT * REPLACE (
        CASE fulfillment_status WHEN 'delivered' THEN 'Delivered' WHEN 'PENDING' THEN 'Pending'
             WHEN 'in transit' THEN 'In Transit' ELSE fulfillment_status END AS fulfillment_status,
        CASE WHEN ship_ts < order_ts THEN order_ts + INTERVAL 3 DAY ELSE ship_ts END AS ship_ts,
        abs(unit_price_usd) AS unit_price_usd),
             ship_ts < order_ts AS ship_repaired
      FROM k),
m AS (SELECT median(unit_price_usd) AS med FROM s),
q AS (SELECT s.* REPLACE (coalesce(s.unit_price_usd, m.med) AS unit_price_usd,
                          CAST(trunc(coalesce(s.quantity, 1)) AS INTEGER) AS quantity,
                          coalesce(s.customer_name, 'Unknown') AS customer_name,
                          coalesce(s.material_desc, 'Unknown Material') AS material_desc)
      FROM s, m)
SELECT line_no, order_id, order_ts, ship_ts, customer_id, customer_name, region, country, sales_segment,
       material_code, material_desc, category, vendor_id, plant_code, profit_center, fulfillment_status,
       currency, quantity, unit_price_usd, discount_pct, sap_batch_id,
       round_even(quantity * unit_price_usd * 100, 0) / 100 AS gross_revenue_usd,
       round_even(round_even(quantity * unit_price_usd * 100, 0) / 100 * (1 - discount_pct) * 100, 0) / 100
         AS net_revenue_usd,
       CAST(date_sub('day', order_ts, ship_ts) AS INTEGER) AS days_to_ship
FROM q
"""


def _typed_sql():
    from starmart.plans.staging import typed_select_sql
    return typed_select_sql("erp_export", keep_text=False)


CLEANED_ORDERS_SQL = cleaned_sql(_typed_sql())
