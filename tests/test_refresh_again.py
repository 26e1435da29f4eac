"""Refreshes after the first: usual row counts, and going on after a stop."""

import os

import pytest

from starmart.operators import reuse
from starmart.plans import refresh
from starmart.sources.erp import EXPORT_COLUMNS, read_export_csv
from starmart.sources.warehouse_io import current_files


def write_export(folder, orders):
    """Made-up lines, one per order, that pass every check."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(EXPORT_COLUMNS) + "\n")
        for i in range(orders):
            out.write(f"O{i},2024-01-{i % 28 + 1:02d},2024-02-01,C{i % 9},Acme {i % 9},EMEA,DE,Trade,M{i % 7},Bolt,Parts,V1,P1,PC1,Delivered,EUR,"
                      f"{i % 5 + 1},12.50,0.1,B1\n")
    return folder


def test_a_half_empty_export_is_stopped_by_usual_counts(spark, scratch):
    target = os.path.join(scratch, "warehouse")
    for day, orders in enumerate((100, 110)):
        refresh.run_daily_refresh(spark, read_export_csv(spark, write_export(f"{scratch}/{day}", orders)), target, bounds="usual")
    assert refresh.usual_bounds(spark, target)["fact_sales"] == (70, 143)
    before = current_files(spark, target)
    with pytest.raises(refresh.RowCountError, match="fact_sales=50 "):
        refresh.run_daily_refresh(spark, read_export_csv(spark, write_export(f"{scratch}/half", 50)), target, bounds="usual")
    assert current_files(spark, target) == before


def test_a_stopped_refresh_goes_on_with_its_finished_tables(spark, scratch, monkeypatch):
    folder, progress, target = write_export(f"{scratch}/in", 60), f"{scratch}/progress", f"{scratch}/warehouse"
    real = refresh.load_tables

    def stops(*args):
        raise OSError("stopped before the load")

    monkeypatch.setattr(refresh, "load_tables", stops)
    with pytest.raises(OSError):
        refresh.run_daily_refresh(spark, read_export_csv(spark, folder), target, bounds={}, progress=progress)
    monkeypatch.setattr(refresh, "load_tables", real)

    def tables():
        return {os.path.join(at, name) for at, names, _ in os.walk(progress) for name in names}

    finished = tables()
    result = refresh.run_daily_refresh(spark, read_export_csv(spark, folder), target, bounds={}, progress=progress)
    assert result.star.fact_sales.count() == 60 and tables() == finished
    # Other files under the same name start anew.
    write_export(folder, 61)
    result = refresh.run_daily_refresh(spark, read_export_csv(spark, folder), target, bounds={}, progress=progress)
    assert result.star.fact_sales.count() == 61 and tables() > finished


def test_tables_without_files_are_never_taken_for_another(spark, scratch):
    for n in (3, 4):
        source = spark.range(n)
        assert reuse.resumable(source, scratch)(source, "step").count() == n
