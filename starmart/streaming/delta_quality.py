"""Quality counts of the change extract per extract day, as it streams in.

Every row counts, re-sent copies included.  Each micro-batch writes its
per-day counts and its distinct (day, order id) pairs under its batch id;
the report sums the counts and counts distinct pairs across batches, so it
is exact however the stream was split, stopped or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.status import VALID_STATUSES
from starmart.plans.staging import stage_typed
from starmart.session import scratch_path
from starmart.streaming.change_feed import batch_folder, read_change_stream, run_to_end, table_files

c = F.col


def day_counts(typed: DataFrame) -> DataFrame:
    """Per run date (calendar day of ``extracted_at``) in one batch of typed rows."""
    return typed.groupBy(F.to_date("extracted_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("order_id").isNull()).alias("missing_order_id"),
        F.count_if(~F.coalesce(c("fulfillment_status").isin(*VALID_STATUSES), F.lit(False)))
         .alias("invalid_status"),
        F.count_if(c("order_ts").isNull() | c("ship_ts").isNull()).alias("unparsable_dates"),
        F.count_if(c("unit_price_usd") < 0).alias("negative_price"))


def day_orders(typed: DataFrame) -> DataFrame:
    return (typed.where(c("order_id").isNotNull())
                 .select(F.to_date("extracted_at").alias("run_date"), "order_id").distinct())


def _quality_sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = stage_typed(batch, keep_text=False)
        day_counts(typed).write.mode("overwrite").parquet(batch_folder(f"{root}/counts", batch_id))
        day_orders(typed).write.mode("overwrite").parquet(batch_folder(f"{root}/orders", batch_id))
    return sink


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    counts = spark.read.parquet(f"{root}/counts").groupBy("run_date").agg(
        *[F.sum(x).cast("long").alias(x)
          for x in ("rows", "missing_order_id", "invalid_status", "unparsable_dates", "negative_price")])
    orders = (spark.read.parquet(f"{root}/orders").select("run_date", "order_id").distinct()
                   .groupBy("run_date").agg(F.count(F.lit(1)).alias("distinct_orders")))
    return (counts.join(orders, "run_date", "left")
                  .select("run_date", "rows", F.coalesce("distinct_orders", F.lit(0)).alias("distinct_orders"),
                          "missing_order_id", "invalid_status", "unparsable_dates", "negative_price"))


def stream_quality(spark: SparkSession, source_dir: str, root: str, file_pattern: str = "*",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the change stream up to now and return the per-day counts;
    progress is kept in ``{root}/_checkpoint``."""
    stream = read_change_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    run_to_end(stream, _quality_sink(root), f"{root}/_checkpoint")
    return quality_report(spark, root)


def stream_delta_quality(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "delta-quality")
    directory, files = table_files(spark, folder, "erp_delta")
    return stream_quality(spark, directory, root, file_pattern=files)


def _sql() -> str:
    from starmart.plans.staging import typed_select_sql
    valid = ", ".join(f"'{s}'" for s in VALID_STATUSES)
    return f"""
WITH t AS ({typed_select_sql('erp_delta', keep_text=False, carry='extracted_at')})
SELECT CAST(extracted_at AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_order_id,
       CAST(count(*) FILTER (WHERE NOT coalesce(fulfillment_status IN ({valid}), false)) AS BIGINT)
         AS invalid_status,
       CAST(count(*) FILTER (WHERE order_ts IS NULL OR ship_ts IS NULL) AS BIGINT) AS unparsable_dates,
       CAST(count(*) FILTER (WHERE unit_price_usd < 0) AS BIGINT) AS negative_price
FROM t GROUP BY run_date
"""


STREAM_DELTA_QUALITY_SQL = _sql()
