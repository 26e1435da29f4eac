"""Exports of several CSV files, and exports whose dates are not ISO."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from starmart.functions.parsing import day_sql
from starmart.plans.staging import stage_text, stage_typed
from starmart.plans.star import member_lines
from starmart.sources import erp
from starmart.sources.erp import EXPORT_COLUMNS, read_export_csv

# Made-up fields that are hard to store: quotes, commas, backslashes, line breaks, outer spaces, other scripts.
AWKWARD = ['say "hi"', "a,b", "back\\slash", "\\", 'end\\"', "two\nlines", "two\r\nlines", " outer ", "007", "サクラ", "N/A", ""]


def deliver(folder, rows, cuts, orders=None):
    """Write the rows, cut into files at ``cuts``, with the columns of each file in the order given."""
    os.makedirs(folder)
    columns = list(rows[0])
    for number, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        names = orders[number % len(orders)] if orders else columns
        with open(os.path.join(folder, f"part-{number}.csv"), "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow(names)
            writer.writerows([row[c] for c in names] for row in rows[start:end])
    return folder


def awkward_rows(n=300):
    return [{c: AWKWARD[(i * 7 + k) % len(AWKWARD)] if k else f"{i:010d}" for k, c in enumerate(EXPORT_COLUMNS)} for i in range(n)]


def test_where_files_are_cut_changes_nothing(spark, scratch):
    rows = awkward_rows()
    want = [(i + 1, *[None if row[c] in ("", "N/A") else row[c] for c in EXPORT_COLUMNS]) for i, row in enumerate(rows)]
    backwards = tuple(reversed(EXPORT_COLUMNS))
    for name, cuts, orders in (("one", [], None), ("many", [1, 2, 250], None), ("empty", [0, 20, 20], None),
                               ("orders", [100, 200], [EXPORT_COLUMNS, backwards])):
        path = deliver(os.path.join(scratch, name), rows, cuts, orders)
        got = stage_text(read_export_csv(spark, path, multi_line=True)).orderBy("line_no").collect()
        assert [tuple(r) for r in got] == want, name


def test_lines_are_counted_over_blocks_of_split_files(spark, scratch):
    rows = [{"order_id": str(i), "who": "x" * (i % 50)} for i in range(30_000)]
    path = deliver(os.path.join(scratch, "split"), rows, [10, 20_000])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        read = read_export_csv(spark, path)
        assert read.rdd.getNumPartitions() > 3
        assert read.where(F.col("line_no") != F.col("order_id").cast("long") + 1).isEmpty() and read.count() == len(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_file_without_a_column_stops_the_read(spark, scratch):
    rows = awkward_rows(9)
    without = tuple(c for c in EXPORT_COLUMNS if c != "region")
    with pytest.raises(ValueError, match="part-1.csv lacks columns: region"):
        read_export_csv(spark, deliver(os.path.join(scratch, "less"), rows, [3, 6], [EXPORT_COLUMNS, without, EXPORT_COLUMNS]), True)
    with pytest.raises(ValueError, match="part-[01].csv (lacks columns: region|has more columns)"):
        read_export_csv(spark, deliver(os.path.join(scratch, "more"), rows, [3], [without, EXPORT_COLUMNS]), True)


@pytest.mark.parametrize("date_format, good, bad", [
    ("dd.MM.yyyy", "05.03.2024", ["5.3.2024", "05/03/2024", "30.02.2024", " 05.03.2024", "05.03.2024\n", "05.13.2024", None]),
    ("MM/dd/yyyy", "03/05/2024", ["13/05/2024", "03/05/24", "03-05-2024", "03/05/2024 00:00:00"]),
    ("yyyyMMdd", "20240305", ["00000000", "2024035", "2024-03-05"]),
])
def test_days_in_a_declared_format(spark, date_format, good, bad):
    table = spark.createDataFrame([(t,) for t in [good, *bad]], "t string")
    found = [r[0] for r in table.select(F.expr(day_sql("t", date_format)).cast("string")).collect()]
    assert found == ["2024-03-05"] + [None] * len(bad)


def test_rows_of_a_large_row_group_are_dealt_out(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "one-group")
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id")).coalesce(1).write.parquet(path)
    monkeypatch.setattr(erp, "TASK_BYTES", 50_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() > 50  # all but one of them without rows
        tasks = erp.spread(stored).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(t["count"] for t in tasks) == 20_000
    assert max(t["count"] for t in tasks) < 5_000


def test_columns_that_are_not_read_are_not_dealt_out(spark, scratch, monkeypatch, capsys):
    path = os.path.join(scratch, "wide")
    spark.range(1_000).selectExpr("id AS line_no", "'x' AS order_id", "'y' AS region").coalesce(1).write.parquet(path)
    monkeypatch.setattr(erp, "TASK_BYTES", 1_000)
    erp.spread(spark.read.parquet(path)).groupBy("order_id").count().explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan
    assert "region" not in plan


def test_dimension_members_are_taken_from_the_columns_they_need(spark):
    # Made-up lines: an order id that occurs twice, and members without a name.
    given = [(1, "a", "c1", None, "V2"), (2, "a", "c2", "Two", "V1"), (3, "b", "c3", "Three", None)]
    raw = spark.createDataFrame(given, "line_no long, order_id string, customer_id string, customer_name string, vendor_id string")
    raw = raw.selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in EXPORT_COLUMNS if c not in raw.columns])
    typed = stage_typed(raw, keep_text=False)
    vendors, customers = member_lines(typed, "dim_vendor"), member_lines(typed, "dim_customer")
    assert vendors.columns == ["line_no", "order_id", "vendor_id"]
    assert sorted(map(tuple, vendors.collect())) == [(1, "a", "V2"), (3, "b", None)]
    assert sorted(r.customer_name for r in customers.collect()) == ["Three", "Unknown"]
