"""Results do not depend on how the input is partitioned."""

import pytest

from starmart.plans.cleaning import clean_orders
from starmart.plans.staging import stage_typed
from starmart.plans.star import build_star
from starmart.sources.erp import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("parts", [3, 17])
def test_star_is_the_same_under_repartition(spark, odd_dir, parts):
    raw = read_table(spark, odd_dir, "erp_export")
    base = build_star(clean_orders(stage_typed(raw.coalesce(1))))
    other = build_star(clean_orders(stage_typed(raw.repartition(parts))))
    for name in ("dim_customer", "dim_product", "dim_vendor", "dim_plant", "fact_sales"):
        assert _same(getattr(base, name), getattr(other, name)), name


def test_keys_are_dense_and_every_fact_key_resolves(spark, odd_dir):
    star = build_star(clean_orders(stage_typed(read_table(spark, odd_dir, "erp_export"))))
    for dim, key in (("dim_customer", "customer_key"), ("dim_product", "product_key"),
                     ("dim_vendor", "vendor_key"), ("dim_plant", "plant_key")):
        keys = sorted(r[0] for r in getattr(star, dim).select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), dim
        assert star.fact_sales.join(getattr(star, dim), key, "left_anti").isEmpty(), dim
    ids = star.fact_sales.select("order_id")
    assert ids.count() == ids.distinct().count()


def test_star_join_keeps_rows_and_takes_the_ship_role(spark, odd_dir):
    from pyspark.sql import functions as F
    from starmart.plans.star_views import star_join
    from starmart.sources.warehouse import read_warehouse
    star = read_warehouse(spark, odd_dir)
    by_ship = star_join(star, date_role="ship")
    assert by_ship.count() == star.fact_sales.count()
    bad = by_ship.where(~F.col("ship_year").eqNullSafe((F.col("ship_date_key") / 10000).cast("int")))
    assert bad.isEmpty()
