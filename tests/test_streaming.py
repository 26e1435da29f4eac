"""Streaming jobs give the batch answer however the extract arrives:
in one go, in several files, or across a stop and a restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starmart.sources.erp import read_change_extract
from starmart.streaming.delta_ingest import  stream_delta_ingest
from starmart.streaming.delta_quality import day_counts, day_orders, stream_delta_quality, stream_quality
from starmart.plans.staging import stage_typed


def _land(src_file, folder, parts, upto):
    table = pq.read_table(src_file)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def landing(mid_dir, scratch):
    return os.path.join(mid_dir, "erp_delta.parquet"), os.path.join(scratch, "landing")


def test_quality_counts_every_row_once(spark, mid_dir, scratch, landing):
    src, folder = landing
    root = os.path.join(scratch, "quality")
    _land(src, folder, parts=5, upto=3)
    stream_quality(spark, folder, root, max_files_per_trigger=2)
    _land(src, folder, parts=5, upto=5)
    got = stream_quality(spark, folder, root)
    typed = stage_typed(read_change_extract(spark, mid_dir), keep_text=False)
    want = day_counts(typed).join(
        day_orders(typed).groupBy("run_date").agg(F.count(F.lit(1)).alias("distinct_orders")),
        "run_date").select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.agg(F.sum("rows")).first()[0] == pq.read_metadata(src).num_rows


def test_an_extract_of_several_files_is_streamed_like_one_file(spark, small_dir, scratch):
    _land(os.path.join(small_dir, "erp_delta.parquet"), os.path.join(scratch, "erp_delta.parquet"), parts=3, upto=3)
    for job in (stream_delta_quality, stream_delta_ingest):
        got, want = job(spark, scratch), job(spark, small_dir)
        assert want.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
