"""Repairs of a loaded warehouse, and what loads restate."""

import pytest

from starmart.plans import repairs
from starmart.sources.erp import read_table
from starmart.sources.warehouse_io import read_published
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lost_codes_are_restored_once(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    repaired = repairs.restore_lost_region_codes(spark, folder, scratch)
    assert_same(repaired, folder, repairs.RESTORE_LOST_REGION_CODES_SQL)
    again = repairs.restore_codes(read_published(spark, scratch, "wh_dim_customer"), read_table(spark, folder, "erp_export"))
    assert again.where("region_restored or country_restored").isEmpty()


def test_frequent_codes_and_ties(spark):
    lines = [("a", "NA", "US"), ("a", "NA", "CA"), ("a", "N/A", "N/A"), ("a", "", None), ("b", None, "nan"), ("c", "EMEA", "NA"),
             (None, "EMEA", "DE")]
    found = repairs.most_frequent_codes(spark.createDataFrame(lines, "customer_id string, region string, country string")).collect()
    assert {tuple(r) for r in found} == {("a", "NA", "CA"), ("c", "EMEA", "NA"), (None, "EMEA", "DE")}
