"""Headed CSV folders for the transformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC-4180 quoting; white space is data (Spark's writer trims it by default,
# which would turn 'Delivered ' into 'Delivered' and merge order ids).
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> int:
    """Replace ``path`` with ``df`` as headed CSV (fields holding commas,
    quotes or line breaks are quoted, quotes doubled; null is an empty
    field) and return the rows written, observed during the write itself."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder, keeping only the columns of ``schema`` (by
    header name, so column order in the file does not matter) and casting
    them to its types.  A column the file lacks fails the read."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    absent = [f.name for f in schema.fields if f.name not in raw.columns]
    if absent:
        raise ValueError(f"{path} lacks columns: {', '.join(absent)}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
