"""Sinks keep values and never double rows; merges are idempotent."""

import os
import shutil

import pytest
from starmart.plans.refresh import (TABLE_SCHEMAS, RowCountError, load_full_refresh_from_csv,
                                    validate_counts, write_star_csv)
from starmart.plans.star import build_star_from_folder
from starmart.sources.csv_io import read_csv_columns, write_csv
from starmart.sources.warehouse import read_warehouse


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Invented names for the test, with a comma, quotes, a line break and non-Latin text.
    rows = [(1, "C1", 'Acme, "North"', "NA", None, ""), (2, None, "line\nbreak", None, "JP", "サクラ")]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["dim_customer"])
    path = os.path.join(scratch, "dim_customer")
    assert write_csv(df, path) == 2
    back = read_csv_columns(spark, path, TABLE_SCHEMAS["dim_customer"])
    got = sorted(back.collect(), key=lambda r: r.customer_key)
    assert got[0].customer_name == 'Acme, "North"' and got[1].customer_name == "line\nbreak"
    assert got[1].customer_id is None and got[0].country is None
    assert got[1].sales_segment == "サクラ"


def test_reload_twice_keeps_the_same_rows(spark, small_dir, scratch):
    star = build_star_from_folder(spark, small_dir)
    csv_dir, target = os.path.join(scratch, "csv"), os.path.join(scratch, "wh")
    written = {r.table_name: r.rows_written for r in write_star_csv(star, csv_dir).collect()}
    first = {r.table_name: r.rows_loaded for r in load_full_refresh_from_csv(spark, csv_dir, target).collect()}
    second = {r.table_name: r.rows_loaded for r in load_full_refresh_from_csv(spark, csv_dir, target).collect()}
    assert first == second
    assert first["total"] == sum(written.values())
    loaded = read_warehouse(spark, target, prefix="")
    assert loaded.fact_sales.count() == written["fact_sales"]
    assert _same(loaded.fact_sales, star.fact_sales)


def test_row_count_bounds_are_inclusive(spark, small_dir):
    star = read_warehouse(spark, small_dir)
    n = star.fact_sales.count()
    exact = {"fact_sales": (n, n)}
    assert validate_counts(star, exact).first().ok
    with pytest.raises(RowCountError, match="fact_sales"):
        validate_counts(star, {"fact_sales": (n + 1, n + 5), "dim_plant": (0, 1)})


def test_refresh_twice_leaves_the_same_tables(spark, small_dir, scratch):
    from starmart.plans.refresh import run_daily_refresh
    from starmart.sources.erp import read_export
    target = os.path.join(scratch, "wh")
    first = run_daily_refresh(spark, read_export(spark, small_dir), target, on_critical="report", strict=False)
    snapshot = {name: df.collect() for name, df in first.star.tables().items()}
    second = run_daily_refresh(spark, read_export(spark, small_dir), target, on_critical="report", strict=False)
    for name, df in second.star.tables().items():
        assert sorted(df.collect(), key=str) == sorted(snapshot[name], key=str), name
    metrics = {r.metric: r.value for r in second.metrics.collect()}
    assert metrics["fact_rows"] == len(snapshot["fact_sales"])
    assert metrics["raw_rows"] - metrics["duplicates_removed"] == metrics["fact_rows"]


def _copy_tables(source, folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))


def test_a_load_that_stops_early_leaves_the_old_tables(spark, small_dir, scratch):
    from starmart.sources.warehouse_io import write_files
    _copy_tables(small_dir, scratch, ["wh_fact_sales", "wh_dim_customer", "wh_dim_product", "wh_dim_vendor",
                                      "wh_dim_plant"])
    before = read_warehouse(spark, scratch).fact_sales.count()
    write_files(spark.range(3).withColumnRenamed("id", "order_id"), scratch, "wh_fact_sales")
    assert read_warehouse(spark, scratch).fact_sales.count() == before


def test_lines_of_several_csv_files_keep_their_order(spark, scratch):
    from starmart.sources.erp import read_export_csv
    sizes = {"a.csv": 3, "b.csv": 20_000}   # the scan takes the larger file first
    for name, n in sizes.items():
        with open(os.path.join(scratch, name), "w") as out:
            out.write("order_id,who\n" + "".join(f"{i},{name}\n" for i in range(n)))
    rows = read_export_csv(spark, scratch).orderBy("line_no").collect()
    assert [(r.who, int(r.order_id)) for r in rows] == [(name, i) for name, n in sizes.items() for i in range(n)]
