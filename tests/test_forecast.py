"""The demand forecast errs no more than last year's demand of the same month would."""

import os

from starmart.plans.products import demand_forecast_by_category_plant
from tests.conftest import data_root
from tests.oracle import duck_rows

DEMAND_SQL = """
SELECT d.category, p.plant_code, CAST(order_date_key // 10000 * 12 + order_date_key // 100 % 100 - 1 AS INTEGER) AS m,
       CAST(sum(quantity) AS BIGINT) AS q
FROM wh_fact_sales f LEFT JOIN wh_dim_product d ON f.product_key = d.product_key
LEFT JOIN wh_dim_plant p ON f.plant_key = p.plant_key GROUP BY ALL
"""


def test_forecast_beats_last_year(spark):
    folder = os.path.join(data_root(), "sf0.1")
    demand = {(c, p, m): q for c, p, m, q in duck_rows(folder, DEMAND_SQL)[1]}
    last = max(m for _, _, m in demand)
    rows = demand_forecast_by_category_plant(spark, folder).collect()
    pairs = {(c, p) for c, p, _ in demand}
    assert len(rows) == 6 * len(pairs)
    own = naive = 0.0
    for r in rows:
        m = r.year * 12 + r.month - 1
        assert last - 2 <= m <= last + 3 and r.forecast_quantity >= 0
        if m > last:
            assert r.actual_quantity is None
            continue
        actual = demand.get((r.category, r.plant_code, m), 0)
        assert r.actual_quantity == actual
        own += abs(r.forecast_quantity - actual)
        naive += abs(demand.get((r.category, r.plant_code, m - 12), 0) - actual)
    print("error", own, "last year's", naive)
    assert own <= naive
