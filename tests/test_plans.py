"""Plan shape: no Python in the hot path, map-side aggregation before
joins, early row reduction, and scans that read only what they need."""

import os

import pytest

from starmart.operators.dedup import keep_first
from starmart.plans import customers, operations, quality_reports, revenue
from starmart.plans.cleaning import cleaned_orders
from starmart.plans.star import build_fact_sales
from starmart.sources import erp


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaned_orders, revenue.net_revenue_by_region_year,
                                 customers.top_customers_by_region, operations.vendor_scorecard,
                                 quality_reports.raw_quality_checks])
def test_no_python_udf(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_dimension_reports_aggregate_before_the_join(spark, small_dir):
    text = plan(revenue.net_revenue_by_region_year(spark, small_dir))
    assert "partial_sum" in text and "partial_count" in text


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    df = customers.top_customers_by_region(spark, small_dir)
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_keep_first_limits_each_group_early(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "pos int, k string")
    assert "WindowGroupLimit" in keep_first(df, ["k"], ["pos"])._jdf.queryExecution().optimizedPlan().toString()


def test_total_reads_only_three_columns(spark, small_dir):
    text = plan(revenue.total_net_revenue(spark, small_dir))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "order_id" not in schema and "quantity" in schema and "discount_pct" in schema


def test_fact_build_plans_no_cartesian_product(spark, small_dir):
    text = plan(build_fact_sales(spark, small_dir))
    assert "CartesianProduct" not in text


def test_tasks_of_an_export_stay_of_bounded_size(spark, small_dir, monkeypatch):
    few = erp.read_export(spark, small_dir)
    monkeypatch.setattr(erp, "TASK_BYTES", 4_000)
    many = erp.read_export(spark, small_dir)
    size = os.path.getsize(os.path.join(small_dir, "erp_export.parquet"))
    assert few.rdd.getNumPartitions() == 8 and many.rdd.getNumPartitions() == -(-size // 4_000)
    assert max(many.rdd.glom().map(len).collect()) < few.count() / 4
    assert many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()
