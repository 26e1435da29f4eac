"""Data-quality reports: the automated checks on the raw export, the full
rule set across staging, cleaned rows and the star, and the integrity of a
loaded warehouse.

Report rows: check, severity, passed, failed, pass_rate, status, note, and
``check_id`` (the documented rule id) where the report spans several
sources.  The row rules of one source are evaluated in a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.status import VALID_STATUSES
from starmart.operators.quality import (Rule, enforce_gate, evaluate_rules, row_rule,
                                        summarize_report)
from starmart.operators.reuse import written
from starmart.plans.cleaning import clean_orders
from starmart.plans.kpi_common import net
from starmart.plans.staging import stage_typed
from starmart.plans.star import star_of_written
from starmart.sources.erp import read_export
from starmart.sources.warehouse import read_warehouse

c = F.col


def raw_rules(with_ids: bool = False, distinct_ids: int | None = None) -> list[Rule]:
    """The nine automated checks on typed export lines.

    The two NULL checks on price and quantity look at the text (present,
    numeric or not); the sign check only counts numeric prices; the
    uniqueness check counts distinct ids with all missing ids as one, or
    takes ``distinct_ids`` when a deduplication has already counted them.
    """
    def rid(x):
        return x if with_ids else None
    unique_passed = (F.count_distinct(F.struct(c("order_id"))) if distinct_ids is None
                     else F.lit(distinct_ids).cast("long"))
    return [
        row_rule("NULL order_id", "Critical", c("order_id").isNotNull(), check_id=rid("DQ-001")),
        row_rule("NULL customer_id", "Critical", c("customer_id").isNotNull(), check_id=rid("DQ-002")),
        row_rule("NULL unit_price_usd", "High", c("unit_price_text").isNotNull(), check_id=rid("DQ-003")),
        row_rule("NULL quantity", "High", c("quantity_text").isNotNull(), check_id=rid("DQ-004")),
        row_rule("NULL material_code", "High", c("material_code").isNotNull(), check_id=rid("DQ-013")),
        row_rule("Valid fulfillment_status", "High", c("fulfillment_status").isin(*VALID_STATUSES),
                 check_id=rid("DQ-007")),
        row_rule("unit_price_usd >= 0", "High", c("unit_price_usd") >= 0,
                 scope=c("unit_price_usd").isNotNull(), check_id=rid("DQ-005")),
        Rule("ORDER_ID unique", "Critical", unique_passed, F.count(F.lit(1)), rid("DQ-008"),
             note="{failed} duplicates found"),
        row_rule("Valid date formats", "High", c("order_ts").isNotNull() & c("ship_ts").isNotNull()),
    ]


def staging_extra_rules() -> list[Rule]:
    """Documented staging rules that the automated run lacks."""
    return [
        row_rule("SHIP_DATE >= ORDER_DATE", "High", c("ship_ts") >= c("order_ts"),
                 scope=c("order_ts").isNotNull() & c("ship_ts").isNotNull(), check_id="DQ-006"),
        row_rule("DISCOUNT between 0-1", "Medium", c("discount_pct").between(0, 1),
                 scope=c("discount_pct").isNotNull(), check_id="DQ-012"),
    ]


def quality_report(typed: DataFrame, distinct_ids: int | None = None) -> DataFrame:
    """The nine automated checks of a typed export, one report row each."""
    return evaluate_rules(typed, raw_rules(distinct_ids=distinct_ids))


def _collected(report: DataFrame) -> DataFrame:
    """A quality report, a few rows, worked out at once and kept in the session; nothing is written."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def raw_quality_checks(spark: SparkSession, folder: str, on_critical: str = "report") -> DataFrame:
    """The automated checks on the export of ``folder``, then the gate:
    ``on_critical='abort'`` raises when a Critical check failed; 'report'
    returns the report either way."""
    report = _collected(quality_report(stage_typed(read_export(spark, folder))))
    return enforce_gate(report, on_critical)


def quality_gate(spark: SparkSession, folder: str, on_critical: str = "report") -> DataFrame:
    """Summary of the automated checks and the decision to go on or abort.
    With ``on_critical='abort'`` an abort raises before anything is written."""
    report = _collected(quality_report(stage_typed(read_export(spark, folder))))
    enforce_gate(report, on_critical)
    return summarize_report(report)


def full_report(typed: DataFrame, cleaned: DataFrame, fact: DataFrame, dim_customer: DataFrame,
                dim_product: DataFrame) -> DataFrame:
    """All fourteen rules on the sources they judge: staging, cleaned lines
    and the built star (key resolution)."""
    staging = evaluate_rules(typed, raw_rules(with_ids=True) + staging_extra_rules(), with_check_id=True)
    cleaned_part = evaluate_rules(cleaned, [
        row_rule("NET_REVENUE >= 0", "High", c("net_revenue_usd") >= 0,
                 scope=c("net_revenue_usd").isNotNull(), check_id="DQ-011")], with_check_id=True)
    star_part = key_resolution_report(fact, dim_customer, dim_product, None, None)
    return staging.unionByName(cleaned_part).unionByName(star_part)


def full_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    typed = written(stage_typed(read_export(spark, folder)), "typed-export")   # read by the rules and the cleaning
    cleaned = written(clean_orders(typed), "cleaned-orders")                    # by the star and its own rule
    star = star_of_written(cleaned)
    return full_report(typed, cleaned, star.fact_sales, star.dim_customer, star.dim_product)


def _resolved_count(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` exists in ``dim``: the fact is first reduced
    to one row per key (map-side), so the join sees distinct keys only."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    keys = dim.select(key).distinct().withColumn("__hit", F.lit(True))
    joined = per_key.join(keys, key, "left")
    return joined.agg(F.sum(F.when(c("__hit"), c("__n")).otherwise(F.lit(0))).cast("long").alias("passed"),
                      F.sum("__n").cast("long").alias("total"))


_KEY_CHECKS = (
    ("customer_key", "DQ-009", "CUSTOMER_KEY resolves", "Critical"),
    ("product_key", "DQ-010", "PRODUCT_KEY resolves", "Critical"),
    ("vendor_key", None, "VENDOR_KEY resolves", "High"),
    ("plant_key", None, "PLANT_KEY resolves", "High"),
)


def key_resolution_report(fact: DataFrame, dim_customer, dim_product, dim_vendor, dim_plant) -> DataFrame:
    """One report row per given dimension: fact rows whose key the dimension has.
    A key of the member standing for a missing natural id counts as resolved."""
    dims = {"customer_key": dim_customer, "product_key": dim_product,
            "vendor_key": dim_vendor, "plant_key": dim_plant}
    parts = []
    for key, cid, name, severity in _KEY_CHECKS:
        if dims[key] is None:
            continue
        counts = _resolved_count(fact, dims[key], key)
        parts.append(evaluate_rules(counts, [Rule(name, severity, F.first("passed"), F.first("total"), cid)],
                                    with_check_id=True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_rules() -> list[Rule]:
    """Business rules a loaded fact must keep."""
    return [
        row_rule("NET_REVENUE >= 0", "High", net() >= 0, scope=c("discount_pct").isNotNull(),
                 check_id="DQ-011"),
        row_rule("SHIP_DATE >= ORDER_DATE", "High", c("ship_date_key") >= c("order_date_key"),
                 scope=c("ship_date_key").isNotNull(), check_id="DQ-006"),
        row_rule("DISCOUNT between 0-1", "Medium", c("discount_pct").between(0, 1),
                 scope=c("discount_pct").isNotNull(), check_id="DQ-012"),
    ]


def fact_integrity_report(star) -> DataFrame:
    keys = key_resolution_report(star.fact_sales, star.dim_customer, star.dim_product,
                                 star.dim_vendor, star.dim_plant)
    return keys.unionByName(evaluate_rules(star.fact_sales, fact_rules(), with_check_id=True))


def fact_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Referential integrity and business rules of the loaded warehouse."""
    return fact_integrity_report(read_warehouse(spark, folder))


def orphan_rows(star) -> DataFrame:
    """Fact rows with at least one surrogate key that matches no dimension
    row, with a flag per key.

    The orphan keys of all four dimensions are found first, on distinct
    fact keys, and written as one tagged set; the planner then knows the size of
    those (usually tiny) sets, so the fact's rows never shuffle against whole dimensions.
    """
    fact = star.fact_sales
    dims = (("customer_key", star.dim_customer), ("product_key", star.dim_product),
            ("vendor_key", star.dim_vendor), ("plant_key", star.dim_plant))
    parts = [fact.select(F.lit(tag).alias("__dim"), F.col(key).alias("__key")).distinct()
                 .join(dim.select(F.col(key).alias("__key")), "__key", "left_anti")
             for tag, (key, dim) in enumerate(dims)]
    orphans = parts[0]
    for p in parts[1:]:
        orphans = orphans.unionByName(p)
    orphans = written(orphans, "orphan-keys")
    out = fact.select("order_id", "customer_key", "product_key", "vendor_key", "plant_key")
    flags = []
    for tag, (key, _) in enumerate(dims):
        flag = key.replace("_key", "_missing")
        missing = orphans.where(F.col("__dim") == tag).select(
            F.col("__key").alias(key), F.lit(True).alias(flag))
        out = out.join(missing, key, "left")
        flags.append(flag)
    out = out.select("order_id", "customer_key", "product_key", "vendor_key", "plant_key",
                     *[F.coalesce(c(f), F.lit(False)).alias(f) for f in flags])
    any_missing = c(flags[0])
    for f in flags[1:]:
        any_missing = any_missing | c(f)
    return out.where(any_missing)


def orphan_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_rows(read_warehouse(spark, folder))


ORPHAN_FACT_ROWS_SQL = """
SELECT f.order_id, f.customer_key, f.product_key, f.vendor_key, f.plant_key,
       f.customer_key NOT IN (SELECT customer_key FROM wh_dim_customer) AS customer_missing,
       f.product_key NOT IN (SELECT product_key FROM wh_dim_product) AS product_missing,
       f.vendor_key NOT IN (SELECT vendor_key FROM wh_dim_vendor) AS vendor_missing,
       f.plant_key NOT IN (SELECT plant_key FROM wh_dim_plant) AS plant_missing
FROM wh_fact_sales f
WHERE f.customer_key NOT IN (SELECT customer_key FROM wh_dim_customer)
   OR f.product_key NOT IN (SELECT product_key FROM wh_dim_product)
   OR f.vendor_key NOT IN (SELECT vendor_key FROM wh_dim_vendor)
   OR f.plant_key NOT IN (SELECT plant_key FROM wh_dim_plant)
"""

FACT_INTEGRITY_CHECKS_SQL = """
WITH t AS (
  SELECT 'DQ-009' AS check_id, 'CUSTOMER_KEY resolves' AS "check", 'Critical' AS severity,
         count(*) FILTER (WHERE customer_key IN (SELECT customer_key FROM wh_dim_customer)) AS passed,
         count(*) AS total FROM wh_fact_sales
  UNION ALL
  SELECT 'DQ-010', 'PRODUCT_KEY resolves', 'Critical',
         count(*) FILTER (WHERE product_key IN (SELECT product_key FROM wh_dim_product)), count(*)
  FROM wh_fact_sales
  UNION ALL
  SELECT NULL, 'VENDOR_KEY resolves', 'High',
         count(*) FILTER (WHERE vendor_key IN (SELECT vendor_key FROM wh_dim_vendor)), count(*)
  FROM wh_fact_sales
  UNION ALL
  SELECT NULL, 'PLANT_KEY resolves', 'High',
         count(*) FILTER (WHERE plant_key IN (SELECT plant_key FROM wh_dim_plant)), count(*)
  FROM wh_fact_sales
  UNION ALL
  SELECT 'DQ-011', 'NET_REVENUE >= 0', 'High',
         count(*) FILTER (WHERE quantity * unit_price_usd * (1 - discount_pct) >= 0),
         count(discount_pct) FROM wh_fact_sales
  UNION ALL
  SELECT 'DQ-006', 'SHIP_DATE >= ORDER_DATE', 'High',
         count(*) FILTER (WHERE ship_date_key >= order_date_key), count(ship_date_key) FROM wh_fact_sales
  UNION ALL
  SELECT 'DQ-012', 'DISCOUNT between 0-1', 'Medium',
         count(*) FILTER (WHERE discount_pct BETWEEN 0 AND 1), count(discount_pct) FROM wh_fact_sales)
SELECT check_id, "check", severity, CAST(passed AS BIGINT) AS passed,
       CAST(total - passed AS BIGINT) AS failed,
       CASE WHEN total > 0 THEN round_even(100.0 * passed / total * 100, 0) / 100 ELSE 0 END AS pass_rate,
       CASE WHEN total = passed THEN 'PASS' WHEN severity = 'Medium' THEN 'WARN' ELSE 'FAIL' END AS status,
       '' AS note
FROM t
"""


def _raw_checks_sql() -> str:
    from starmart.plans.staging import STAGE_EXPORT_TYPED_SQL
    valid = ", ".join(f"'{s}'" for s in VALID_STATUSES)
    return f"""
WITH t AS ({STAGE_EXPORT_TYPED_SQL}),
r AS (
  SELECT 'NULL order_id' AS "check", 'Critical' AS severity, count(order_id) AS passed, count(*) AS total,
         '' AS note FROM t
  UNION ALL SELECT 'NULL customer_id', 'Critical', count(customer_id), count(*), '' FROM t
  UNION ALL SELECT 'NULL unit_price_usd', 'High', count(unit_price_text), count(*), '' FROM t
  UNION ALL SELECT 'NULL quantity', 'High', count(quantity_text), count(*), '' FROM t
  UNION ALL SELECT 'NULL material_code', 'High', count(material_code), count(*), '' FROM t
  UNION ALL SELECT 'Valid fulfillment_status', 'High',
                   count(*) FILTER (WHERE fulfillment_status IN ({valid})), count(*), '' FROM t
  UNION ALL SELECT 'unit_price_usd >= 0', 'High', count(*) FILTER (WHERE unit_price_usd >= 0),
                   count(unit_price_usd), '' FROM t
  UNION ALL SELECT 'ORDER_ID unique', 'Critical', count(DISTINCT coalesce(order_id, chr(0))), count(*),
                   CAST(count(*) - count(DISTINCT coalesce(order_id, chr(0))) AS VARCHAR) || ' duplicates found'
            FROM t
  UNION ALL SELECT 'Valid date formats', 'High',
                   count(*) FILTER (WHERE order_ts IS NOT NULL AND ship_ts IS NOT NULL), count(*), '' FROM t)
SELECT "check", severity, CAST(passed AS BIGINT) AS passed, CAST(total - passed AS BIGINT) AS failed,
       CASE WHEN total > 0 THEN round_even(100.0 * passed / total * 100, 0) / 100 ELSE 0 END AS pass_rate,
       CASE WHEN total = passed THEN 'PASS' WHEN severity = 'Medium' THEN 'WARN' ELSE 'FAIL' END AS status,
       note
FROM r
"""


RAW_QUALITY_CHECKS_SQL = _raw_checks_sql()


QUALITY_GATE_SQL = f"""
WITH r AS ({RAW_QUALITY_CHECKS_SQL})
SELECT CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed_checks,
       CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS warnings,
       CAST(count(*) FILTER (WHERE severity = 'Critical' AND status = 'FAIL') AS BIGINT) AS critical_failures,
       CASE WHEN count(*) FILTER (WHERE severity = 'Critical' AND status = 'FAIL') > 0
            THEN 'abort' ELSE 'continue' END AS decision
FROM r
"""


def _full_report_sql() -> str:
    from starmart.plans.cleaning import CLEANED_ORDERS_SQL
    from starmart.plans.staging import STAGE_EXPORT_TYPED_SQL
    from starmart.plans.star import BUILD_FACT_SALES_SQL
    ids = {"NULL order_id": "'DQ-001'", "NULL customer_id": "'DQ-002'", "NULL unit_price_usd": "'DQ-003'",
           "NULL quantity": "'DQ-004'", "unit_price_usd >= 0": "'DQ-005'",
           "Valid fulfillment_status": "'DQ-007'", "ORDER_ID unique": "'DQ-008'",
           "NULL material_code": "'DQ-013'", "Valid date formats": "NULL"}
    case = " ".join(f"WHEN '{k}' THEN {v}" for k, v in ids.items())
    return f"""
WITH raw AS ({RAW_QUALITY_CHECKS_SQL}),
t AS ({STAGE_EXPORT_TYPED_SQL}),
c AS ({CLEANED_ORDERS_SQL}),
f AS ({BUILD_FACT_SALES_SQL}),
x AS (
  SELECT 'DQ-006' AS check_id, 'SHIP_DATE >= ORDER_DATE' AS "check", 'High' AS severity,
         count(*) FILTER (WHERE ship_ts >= order_ts) AS passed,
         count(*) FILTER (WHERE order_ts IS NOT NULL AND ship_ts IS NOT NULL) AS total FROM t
  UNION ALL SELECT 'DQ-012', 'DISCOUNT between 0-1', 'Medium',
         count(*) FILTER (WHERE discount_pct BETWEEN 0 AND 1), count(discount_pct) FROM t
  UNION ALL SELECT 'DQ-011', 'NET_REVENUE >= 0', 'High',
         count(*) FILTER (WHERE net_revenue_usd >= 0), count(net_revenue_usd) FROM c
  UNION ALL SELECT 'DQ-009', 'CUSTOMER_KEY resolves', 'Critical', count(customer_key), count(*) FROM f
  UNION ALL SELECT 'DQ-010', 'PRODUCT_KEY resolves', 'Critical', count(product_key), count(*) FROM f)
SELECT CASE "check" {case} END AS check_id, * FROM raw
UNION ALL
SELECT check_id, "check", severity, CAST(passed AS BIGINT), CAST(total - passed AS BIGINT),
       CASE WHEN total > 0 THEN round_even(100.0 * passed / total * 100, 0) / 100 ELSE 0 END,
       CASE WHEN total = passed THEN 'PASS' WHEN severity = 'Medium' THEN 'WARN' ELSE 'FAIL' END, ''
FROM x
"""


FULL_QUALITY_REPORT_SQL = _full_report_sql()
