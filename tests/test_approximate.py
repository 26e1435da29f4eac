"""Approximate reports stay within their promised error of the exact values."""

import duckdb
import pytest

from starmart.plans.distributions import (approx_days_to_ship_quantiles_by_plant,
                                          approx_distinct_customers_by_quarter,
                                          approx_median_price_by_category)


def _con(folder):
    con = duckdb.connect()
    for t in ("wh_fact_sales", "wh_dim_product", "wh_dim_plant"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rank_ok(values, got, q):
    """The value's rank range in the sorted group covers a rank within 1% of q*n."""
    n = len(values)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    target, slack = q * n, 0.01 * n
    return hi >= lo and lo - slack <= target + 1 and hi + slack >= target


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_approx_median_price(spark, request, which):
    folder = request.getfixturevalue(which)
    con = _con(folder)
    groups = {}
    for cat, price in con.execute("SELECT d.category, f.unit_price_usd FROM wh_fact_sales f "
                                  "LEFT JOIN wh_dim_product d USING (product_key)").fetchall():
        groups.setdefault(cat, []).append(price)
    got = approx_median_price_by_category(spark, folder).collect()
    assert {r.category for r in got} == set(groups)
    for r in got:
        assert r.rows == len(groups[r.category])
        assert _rank_ok(groups[r.category], r.approx_median_price, 0.5)


def test_approx_quantiles_by_plant(spark, mid_dir):
    con = _con(mid_dir)
    groups = {}
    for code, d in con.execute("SELECT p.plant_code, f.days_to_ship FROM wh_fact_sales f LEFT JOIN "
                               "wh_dim_plant p USING (plant_key) WHERE days_to_ship IS NOT NULL").fetchall():
        groups.setdefault(code, []).append(d)
    for r in approx_days_to_ship_quantiles_by_plant(spark, mid_dir).collect():
        vals = groups[r.plant_code]
        assert r.shipped == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.plant_code, q, v)


def test_approx_distinct_customers(spark, mid_dir):
    con = _con(mid_dir)
    exact = {(y, q): (n, c) for y, q, n, c in con.execute(
        "SELECT order_date_key // 10000, ((order_date_key // 100) % 100 - 1) // 3 + 1, count(*), "
        "count(DISTINCT customer_key) FROM wh_fact_sales GROUP BY ALL").fetchall()}
    got = approx_distinct_customers_by_quarter(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.year, r.quarter)]
        assert r.orders == n
        assert abs(r.approx_customers - c) <= 0.05 * c
