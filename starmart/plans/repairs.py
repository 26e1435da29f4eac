"""Repairs of a loaded warehouse from the lines it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.missing import MISSING_TOKENS, null_if_missing
from starmart.operators.reuse import written
from starmart.plans.feed import FEED
from starmart.session import scratch_path
from starmart.sources.erp import read_table
from starmart.sources.warehouse import read_warehouse
from starmart.sources.warehouse_io import publish, write_files

CODES = ("region", "country")

# NA is North America and Namibia here, not a missing value.
NO_CODE = tuple(t for t in MISSING_TOKENS if t != "NA")


def most_frequent_codes(lines: DataFrame) -> DataFrame:
    """Per ``customer_id`` the region and the country that most of its lines hold, of equals the smaller text.

    Lines are counted by customer and both codes first, so a customer with a tenth of all lines
    is a few rows after the first pass.
    """
    counted = lines.groupBy("customer_id", *CODES).agg(F.count(F.lit(1)).alias("n"))
    votes = (counted.unpivot(["customer_id", "n"], list(CODES), "code", "value")
             .withColumn("value", null_if_missing(F.col("value"), NO_CODE)).where("value is not null")
             .groupBy("customer_id", "code", "value").agg(F.sum("n").alias("n")))
    first = F.struct((-F.col("n")).alias("n"), "value")
    return votes.groupBy("customer_id").agg(
        *[F.min(F.when(F.col("code") == name, first))["value"].alias(f"{name}_found") for name in CODES])


def restore_codes(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """``customers`` with null regions and countries filled from ``lines`` where these hold any, and
    ``region_restored`` and ``country_restored``.  Values that are there stay, so a second run restores nothing."""
    lacking = customers.where("region is null or country is null").select("customer_id").distinct()
    found = most_frequent_codes(lines.select("customer_id", *CODES).join(lacking, "customer_id", "left_semi"))
    joined = customers.join(found, "customer_id", "left")
    return joined.select(
        *[F.coalesce(name, f"{name}_found").alias(name) if name in CODES else name for name in customers.columns],
        *[(F.col(name).isNull() & F.col(f"{name}_found").isNotNull()).alias(f"{name}_restored") for name in CODES])


def restore_lost_region_codes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Give customers back the region and country codes that a load lost by reading ``NA`` as missing.

    The repaired dimension is published in the warehouse ``target`` (default: a new scratch folder)."""
    target = target or scratch_path(spark, "repaired-warehouse")
    sources = [read_table(spark, folder, name).select("customer_id", *CODES) for name in ("erp_export", "erp_delta", FEED)]
    customers = read_warehouse(spark, folder).dim_customer
    repaired = written(restore_codes(customers, sources[0].unionAll(sources[1]).unionAll(sources[2])), "repaired-customers")
    publish(spark, target, {"wh_dim_customer": write_files(repaired.select(*customers.columns), target, "wh_dim_customer")})
    return repaired


# ---- DuckDB statement of the same repair, used to test this module -----------------

def _restore_sql() -> str:
    tokens = ", ".join(f"'{t}'" for t in ("", *NO_CODE))
    found = ",\n".join(f"""{name}_votes AS (
  SELECT customer_id, {name} AS found FROM lines WHERE {name} IS NOT NULL AND {name} NOT IN ({tokens})
  GROUP BY customer_id, {name} QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {name}) = 1)"""
                      for name in CODES)
    return f"""
WITH lines AS (SELECT customer_id, region, country FROM erp_export UNION ALL SELECT customer_id, region, country FROM erp_delta
               UNION ALL SELECT customer_id, region, country FROM {FEED}),
{found}
SELECT d.customer_key, d.customer_id, d.customer_name, coalesce(d.region, r.found) AS region,
       coalesce(d.country, c.found) AS country, d.sales_segment,
       d.region IS NULL AND r.found IS NOT NULL AS region_restored, d.country IS NULL AND c.found IS NOT NULL AS country_restored
FROM wh_dim_customer d LEFT JOIN region_votes r ON r.customer_id = d.customer_id
LEFT JOIN country_votes c ON c.customer_id = d.customer_id
"""


RESTORE_LOST_REGION_CODES_SQL = _restore_sql()
