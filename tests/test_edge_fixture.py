"""The six-line edge export: duplicates, empty and token fields, negative
and missing prices, a ship date before its order, an unknown status."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import QualityGateError
from starmart.plans.cleaning import clean_orders
from starmart.plans.quality_reports import quality_report
from starmart.plans.refresh import run_daily_refresh
from starmart.plans.revenue import yoy_revenue_report_from
from starmart.plans.staging import stage_typed
from starmart.plans.star import build_star
from starmart.sources.erp import read_export_csv

HEADER = ("order_id,document_date,ship_date,customer_id,customer_name,region,country,sales_segment,"
          "material_code,material_desc,category,vendor_id,plant_code,profit_center,fulfillment_status,"
          "currency,quantity,unit_price_usd,discount_pct,sap_batch_id")
# Six export lines made up for the test: customers, products and amounts are invented.
LINES = [
    "O1,2023-01-10,2023-01-12,C2,,EMEA,DE,Retail,M1,Bolt,Parts,V1,P1,PC1,delivered,USD,2,10.00,0.1,B1",
    "O2,2023-02-01,2023-01-20,C1,Acme,APAC,JP,Trade,M2,,Parts,V2,P1,PC1,PENDING,USD,,-30.00,0,B1",
    "O1,2023-03-01,2023-03-02,C3,Dupe,EMEA,FR,Retail,M3,Gear,Parts,V3,P3,PC1,Delivered,USD,5,1000.00,0,B1",
    "O3,2024-01-15,2024-01-15,C2,Bravo,EMEA,DE,Retail,M1,Bolt,Parts,,P2,PC2,N/A,EUR,2.9,,0.5,B2",
    "O4,2024-02-28,2024-02-27,C1,Acme,APAC,JP,Trade,,Nut,Tools,V1,P2,PC2,Lost,USD,1,0.125,,B2",
    "O5,2024-04-01,2024-04-05,C1,Acme,APAC,JP,Trade,M2,Cog,Parts,V2,P1,PC2,Cancelled,USD,3,20.00,1.5,B2",
]


def write_csv(folder, lines, header=HEADER):
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")
    return path


@pytest.fixture()
def edge(spark, scratch):
    return read_export_csv(spark, write_csv(scratch, LINES))


def test_cleaned_rows(edge):
    cleaned = clean_orders(stage_typed(edge)).orderBy("order_id").collect()
    got = [(r.order_id, str(r.ship_ts.date()), r.fulfillment_status, r.quantity, r.unit_price_usd,
            r.gross_revenue_usd, r.net_revenue_usd, r.days_to_ship) for r in cleaned]
    assert got == [
        ("O1", "2023-01-12", "Delivered", 2, 10.0, 20.0, 18.0, 2),
        ("O2", "2023-02-04", "Pending", 1, 30.0, 30.0, 30.0, 3),
        ("O3", "2024-01-15", None, 2, 15.0, 30.0, 15.0, 0),
        ("O4", "2024-03-02", "Lost", 1, 0.125, 0.12, None, 3),
        ("O5", "2024-04-05", "Cancelled", 3, 20.0, 60.0, -30.0, 4),
    ]


def test_star_keys_and_members(edge):
    star = build_star(clean_orders(stage_typed(edge)))
    keys = {r.order_id: (r.customer_key, r.product_key, r.vendor_key, r.plant_key)
            for r in star.fact_sales.collect()}
    assert keys == {"O1": (1, 1, 1, 1), "O2": (2, 2, 2, 1), "O3": (1, 1, 3, 2),
                    "O4": (2, 3, 1, 2), "O5": (2, 2, 2, 1)}
    names = {r.customer_id: r.customer_name for r in star.dim_customer.collect()}
    assert names == {"C2": "Unknown", "C1": "Acme"}
    products = {r.material_code: r.material_desc for r in star.dim_product.collect()}
    assert products == {"M1": "Bolt", "M2": "Unknown Material", None: "Nut"}
    vendors = {r.vendor_key: r.vendor_name for r in star.dim_vendor.collect()}
    assert vendors == {1: "Vendor V1", 2: "Vendor V2", 3: "Vendor nan"}
    assert star.dim_plant.count() == 2


def test_quality_counts(edge):
    report = {r.check: (r.passed, r.failed, r.status, r.note)
              for r in quality_report(stage_typed(edge)).collect()}
    assert report["NULL order_id"][:2] == (6, 0)
    assert report["NULL unit_price_usd"][:2] == (5, 1)
    assert report["NULL quantity"][:2] == (5, 1)
    assert report["NULL material_code"][:2] == (5, 1)
    assert report["Valid fulfillment_status"][:2] == (4, 2)
    assert report["unit_price_usd >= 0"][:2] == (4, 1)
    assert report["ORDER_ID unique"] == (5, 1, "FAIL", "1 duplicates found")
    assert report["Valid date formats"][:3] == (6, 0, "PASS")


def test_total_and_growth(edge):
    fact = build_star(clean_orders(stage_typed(edge))).fact_sales
    rows = yoy_revenue_report_from(fact).collect()
    total = sum(r.net_revenue for r in rows)
    assert total == pytest.approx(33.125)
    q1 = {r.year: r for r in rows if r.quarter_name == "Q1"}
    assert q1[2023].net_revenue == pytest.approx(48.0)
    assert q1[2024].net_revenue == pytest.approx(15.125)
    assert q1[2024].yoy_growth_pct == pytest.approx(-68.5)


def test_gap_year_gives_no_growth(spark, scratch):
    moved = [line.replace("2023-", "2022-") for line in LINES]
    fact = build_star(clean_orders(stage_typed(read_export_csv(spark, write_csv(scratch, moved))))).fact_sales
    q1 = {r.year: r for r in yoy_revenue_report_from(fact).collect() if r.quarter_name == "Q1"}
    assert q1[2024].yoy_growth_pct is None


def test_gate_aborts_before_writing(spark, scratch, edge):
    target = os.path.join(scratch, "wh")
    with pytest.raises(QualityGateError, match="1 critical rule"):
        run_daily_refresh(spark, edge, target, on_critical="abort", strict=False)
    assert not os.path.exists(target)


def test_gate_passes_without_the_duplicate(spark, scratch):
    raw = read_export_csv(spark, write_csv(scratch, [LINES[i] for i in (0, 1, 3, 4, 5)]))
    result = run_daily_refresh(spark, raw, os.path.join(scratch, "wh"), on_critical="report",
                               strict=True)
    assert result.star.fact_sales.count() == 5


def test_missing_column_is_named(spark, scratch):
    header = HEADER.replace(",quantity,", ",qty,")
    raw = read_export_csv(spark, write_csv(scratch, LINES, header))
    with pytest.raises(ValueError, match="quantity"):
        run_daily_refresh(spark, raw, os.path.join(scratch, "wh"), on_critical="report")


def test_header_only_is_rejected(spark, scratch):
    raw = read_export_csv(spark, write_csv(scratch, []))
    with pytest.raises(ValueError, match="empty"):
        run_daily_refresh(spark, raw, os.path.join(scratch, "wh"), on_critical="report")


def test_strict_mode_names_bad_fields(spark, scratch):
    lines = [LINES[0].replace("2023-01-12", "not-a-date")] + LINES[1:]
    raw = read_export_csv(spark, write_csv(scratch, lines))
    with pytest.raises(ValueError, match="not-a-date"):
        run_daily_refresh(spark, raw, os.path.join(scratch, "wh"), on_critical="report", strict=True)
    lenient = clean_orders(stage_typed(raw)).where(F.col("order_id") == "O1").first()
    assert lenient.ship_ts is None and lenient.days_to_ship is None


def test_times_count_whole_days(spark, scratch):
    line = "O9,2024-05-01 23:00:00,2024-05-02 01:00:00,C1,Acme,APAC,JP,Trade,M1,Bolt,Parts,V1,P1,PC1,Delivered,USD,1,1.00,0,B1"
    row = clean_orders(stage_typed(read_export_csv(spark, write_csv(scratch, [line])))).first()
    assert row.days_to_ship == 0


def test_gate_summary(edge):
    from starmart.operators.quality import summarize_report
    row = summarize_report(quality_report(stage_typed(edge))).first()
    assert (row.passed_checks, row.warnings, row.critical_failures, row.decision) == (3, 0, 1, "abort")
