"""Generic operators against brute-force Python versions, on small rows
built here, including nulls, ties, duplicates and a hot group."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first, latest_by
from starmart.operators.keys import dense_key
from starmart.operators.quality import evaluate_rules, row_rule


def test_dense_key_follows_order_across_partitions(spark):
    rng = random.Random(7)
    values = rng.sample(range(100_000), 5_000)
    df = spark.createDataFrame([(v, f"m{v}") for v in values], "pos long, name string").repartition(13)
    keyed = dense_key(df, "k", [F.col("pos")], start=1).collect()
    by_pos = sorted(keyed, key=lambda r: r.pos)
    assert [r.k for r in by_pos] == list(range(1, len(values) + 1))


def test_dense_key_offset(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "pos long, name string")
    got = {r.name: r.k for r in dense_key(df, "k", ["pos"], start=101).collect()}
    assert got == {"a": 101, "b": 102, "c": 103}


def test_keep_first_treats_null_as_one_key(spark):
    df = spark.createDataFrame([(None, 5, "x"), (None, 2, "y"), ("a", 9, "z"), ("a", 3, "w")],
                               "k string, pos int, v string")
    got = {r.k: r.v for r in keep_first(df, ["k"], [F.col("pos")]).collect()}
    assert got == {None: "y", "a": "w"}


def test_latest_by_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3_000):
        key = f"o{rng.randint(0, 300)}"
        rows.append((key, rng.randint(0, 5), rng.choice([None, "A", "B", "b", "É"]), rng.choice([None, "x", "y"])))
    rows += rows[:200]   # exact re-sends
    df = spark.createDataFrame(rows, "k string, t int, a string, b string").repartition(5)
    got = {r.k: (r.t, r.a, r.b) for r in latest_by(df, "k", ["t", "a", "b"]).collect()}

    def rank(row):   # null lowest, then code point order
        return tuple((0, "") if v is None else (1, v) for v in row[1:])
    want = {}
    for r in rows:
        if r[0] not in want or rank(r) > rank((r[0],) + want[r[0]]):
            want[r[0]] = r[1:]
    assert got == want


def test_empty_scope_passes_with_rate_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "p double")
    rule = row_rule("p >= 0", "High", F.col("p") >= 0, scope=F.col("p").isNotNull())
    r = evaluate_rules(df, [rule]).first()
    assert (r.passed, r.failed, r.pass_rate, r.status) == (0, 0, 0.0, "PASS")


def test_medium_failure_warns(spark):
    df = spark.createDataFrame([(0.5,), (1.5,)], "d double")
    rule = row_rule("DISCOUNT between 0-1", "Medium", F.col("d").between(0, 1))
    r = evaluate_rules(df, [rule]).first()
    assert (r.passed, r.failed, r.pass_rate, r.status) == (1, 1, 50.0, "WARN")


def test_grouped_dense_key_restarts_per_group(spark):
    from starmart.operators.keys import dense_key_grouped
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), pos) for pos in rng.sample(range(50_000), 4_000)]
    df = spark.createDataFrame(rows, "g int, pos long").repartition(9)
    keyed, counts = dense_key_grouped(df, "k", "g", [F.col("pos")])
    got = {(r.g, r.pos): r.k for r in keyed.collect()}
    for g in range(4):
        ordered = sorted(p for gg, p in rows if gg == g)
        assert [got[(g, p)] for p in ordered] == list(range(1, len(ordered) + 1))
        assert counts[g] == len(ordered)


def test_generic_measures_agree_with_fixed_reports(spark, small_dir):
    from starmart.plans import measures, operations, revenue
    from starmart.plans.star_views import star_sales_wide
    wide = star_sales_wide(spark, small_dir)
    by_region = {(r.region, r.order_year): (r.orders, r.net_revenue)
                 for r in measures.total_net_revenue(wide, ["region", "order_year"]).collect()}
    fixed = {(r.region, r.year): (r.orders, r.net_revenue)
             for r in revenue.net_revenue_by_region_year(spark, small_dir).collect()}
    assert by_region.keys() == fixed.keys()
    for k in fixed:
        assert by_region[k][0] == fixed[k][0] and by_region[k][1] == pytest.approx(fixed[k][1], rel=1e-9)
    rate = {r.order_year: r.fulfillment_rate for r in measures.fulfillment_rate(wide, ["order_year"]).collect()}
    fixed_rate = {r.year: r.fulfillment_rate for r in operations.fulfillment_rate_by_year(spark, small_dir).collect()}
    assert rate == pytest.approx(fixed_rate)
    growth = {(r.category, r.order_year): r.yoy_growth for r in measures.yoy_growth(wide, ["category"]).collect()}
    fixed_growth = {(r.category, r.year): r.yoy_growth
                    for r in revenue.yoy_growth_by_category(spark, small_dir).collect()}
    assert growth.keys() == fixed_growth.keys()
    for k, v in fixed_growth.items():
        assert (growth[k] is None) == (v is None) and (v is None or growth[k] == pytest.approx(v, rel=1e-9))
    total = measures.total_net_revenue(wide).first()
    assert total.net_revenue == pytest.approx(revenue.total_net_revenue(spark, small_dir).first().net_revenue)


def test_parsers_reject_a_trailing_line_break(spark):
    from starmart.functions.parsing import parse_iso_timestamp, parse_plain_decimal
    df = spark.createDataFrame([("12\n", "2021-05-01\n"), ("12", "2021-05-01")], "n string, d string")
    got = df.select(parse_plain_decimal(F.col("n")).isNull(), parse_iso_timestamp(F.col("d")).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
