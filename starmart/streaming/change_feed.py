"""Reading the change extract as a stream, and the batch-keyed sink both
streaming jobs use.

Each micro-batch writes its result under ``batch=<id>`` with overwrite.
Spark replays a batch that did not commit with the same id and the same
input files, so a replay overwrites the same folder with the same rows:
a stop or a lost executor at any point neither loses nor repeats rows.
Progress lives in the query's checkpoint folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starmart.sources.erp import EXPORT_COLUMNS
from starmart.sources.warehouse_io import list_folders

CHANGE_SCHEMA = StructType(
    [StructField("extracted_at", TimestampNTZType(), True)]
    + [StructField(c, StringType(), True) for c in EXPORT_COLUMNS])


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The directory that holds the files of table ``name`` and the pattern of their names.  The
    table is one file in ``folder`` or a folder of part files."""
    table = f"{name}.parquet"
    if table in list_folders(spark, folder):
        return f"{folder.rstrip('/')}/{table}", "*"
    return folder, table


def read_change_stream(spark: SparkSession, directory: str, file_pattern: str = "*",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of the change extract landing in ``directory`` (those
    matching ``file_pattern``), read in arrival order with a fixed schema."""
    reader = (spark.readStream.schema(CHANGE_SCHEMA)
              .option("pathGlobFilter", file_pattern)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def run_to_end(stream: DataFrame, sink, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start ``stream`` with ``foreachBatch(sink)`` and the given checkpoint;
    with ``once`` process everything available now and wait for the end."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.start()
    return query
