"""Latest version of every order from the streamed change extract.

Per micro-batch the newest version of each order in the batch is written
to ``updates/batch=<id>``; the latest-version table is then the newest
version per order over all batches.  "Newest" is a maximum over
(extracted_at, the twenty text columns), which is associative and
idempotent: a row that arrives late with an older ``extracted_at`` never
wins, and re-sent copies change nothing, however the rows are split into
batches or the stream is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.incremental import VERSION_ORDER, latest_versions
from starmart.operators.dedup import latest_by
from starmart.plans.staging import stage_typed
from starmart.session import scratch_path
from starmart.streaming.change_feed import batch_folder, read_change_stream, run_to_end, table_files
from starmart.sources.erp import EXPORT_COLUMNS
from starmart.sources.warehouse_io import is_complete, list_folders

LATEST_COLUMNS = (
    "order_id", "extracted_at", "order_ts", "ship_ts", "customer_id", "customer_name", "region",
    "country", "sales_segment", "material_code", "material_desc", "category", "vendor_id",
    "plant_code", "profit_center", "fulfillment_status", "currency", "quantity",
    "unit_price_usd", "discount_pct", "sap_batch_id",
)


def _update_sink(updates: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        latest_versions(batch).write.mode("overwrite").parquet(batch_folder(updates, batch_id))
    return sink


def compact_latest(spark: SparkSession, updates: str, previous: DataFrame | None = None,
                   after_batch: int = -1) -> DataFrame:
    """Newest raw version per order over ``previous`` (an earlier compacted
    state, raw columns) and the batches written after ``after_batch``; the
    batch filter prunes the older batch folders unread."""
    raw = (spark.read.parquet(updates).where(F.col("batch") > after_batch)
                .select("extracted_at", *EXPORT_COLUMNS))
    if previous is not None:
        raw = raw.unionByName(previous.select("extracted_at", *EXPORT_COLUMNS))
    return latest_by(raw, "order_id", list(VERSION_ORDER))


def typed_latest(raw_latest: DataFrame) -> DataFrame:
    return stage_typed(raw_latest, keep_text=False).select(*LATEST_COLUMNS)


def ingest_changes(spark: SparkSession, source_dir: str, table: str, file_pattern: str = "*",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the change extract stream up to now and return the
    latest-version table, written once per state of the stream to
    ``{table}/latest/upto_batch=<last batch id>`` so that readers of an
    earlier state keep their files.  Each new state merges the previous one
    (kept in raw form under ``latest_raw``) with only the batches since.  Progress is kept in
    ``{table}/_checkpoint``: calling again after a stop (or with more files
    landed) resumes where the last committed batch ended."""
    stream = read_change_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    updates = f"{table}/updates"
    run_to_end(stream, _update_sink(updates), f"{table}/_checkpoint")
    if not list_folders(spark, updates):   # no file has landed yet
        return typed_latest(spark.createDataFrame([], stream.schema))
    last = spark.read.parquet(updates).agg(F.max("batch")).first()[0]
    snapshot = f"{table}/latest/upto_batch={last}"
    if not is_complete(spark, snapshot):
        # Start from the newest complete earlier snapshot, if any, so each
        # compaction reads one table plus the batches since.
        done = sorted(int(n.split("=", 1)[1]) for n in list_folders(spark, f"{table}/latest")
                      if n.startswith("upto_batch=")
                      and is_complete(spark, f"{table}/latest/{n}") and int(n.split("=", 1)[1]) < last)
        raw_dir = f"{table}/latest_raw"
        previous = spark.read.parquet(f"{raw_dir}/upto_batch={done[-1]}") if done else None
        merged = compact_latest(spark, updates, previous, done[-1] if done else -1)
        merged.write.mode("overwrite").parquet(f"{raw_dir}/upto_batch={last}")
        raw_state = spark.read.parquet(f"{raw_dir}/upto_batch={last}")
        typed_latest(raw_state).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def stream_delta_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stream ``erp_delta`` of ``folder`` into a latest-version table."""
    table = table or scratch_path(spark, "latest-orders")
    directory, files = table_files(spark, folder, "erp_delta")
    return ingest_changes(spark, directory, table, file_pattern=files)


def _sql() -> str:
    from starmart.plans.incremental import LATEST_TYPED_SQL
    return f"SELECT {', '.join(LATEST_COLUMNS)} FROM ({LATEST_TYPED_SQL})"


STREAM_DELTA_INGEST_SQL = _sql()
