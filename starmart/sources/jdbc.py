"""Relational warehouse target over JDBC.

The Parquet warehouse folders are the default sink.  Where the warehouse is
a relational database, the same full refresh runs through Spark's JDBC
writer: each table is truncated and reloaded in order (dimensions before
the fact) in batches of ``batch_size`` rows, keeping the table definition;
``cascade`` also empties tables whose foreign keys point at it, for
databases that need that to truncate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH_ROWS = 500


def load_tables_jdbc(tables: dict[str, DataFrame], url: str, schema: str,
                     properties: dict[str, str] | None = None, batch_size: int = INSERT_BATCH_ROWS,
                     cascade: bool = True) -> dict[str, int]:
    """Replace ``{schema}.{name}`` for each table, in the given order, and
    return the rows loaded per table (counted during the writes)."""
    loaded = {}
    for name, df in tables.items():
        obs = Observation()
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("jdbc")
           .options(**(properties or {}))
           .option("url", url)
           .option("dbtable", f"{schema}.{name}")
           .option("truncate", "true")
           .option("cascadeTruncate", "true" if cascade else "false")
           .option("batchsize", str(batch_size))
           .mode("overwrite").save())
        loaded[name] = int(obs.get["rows"])
    return loaded


def read_table_jdbc(spark: SparkSession, url: str, schema: str, name: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a loaded table back, for row-count validation and reporting."""
    return (spark.read.format("jdbc").options(**(properties or {}))
                 .option("url", url).option("dbtable", f"{schema}.{name}").load())
