"""The warehouse: a folder of Parquet tables, one per star table.

Loaded warehouses name their tables ``wh_fact_sales``, ``wh_dim_customer``
and so on; tables written by this package's loads carry no prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import Star
from starmart.sources.erp import read_table
from starmart.sources.warehouse_io import current_files, read_files, read_published

STAR_TABLES = ("dim_customer", "dim_product", "dim_vendor", "dim_plant", "fact_sales")


def read_warehouse(spark: SparkSession, folder: str, prefix: str = "wh_") -> Star:
    """The five star tables of ``folder``: those last published, else ``{prefix}{name}.parquet``."""
    files = current_files(spark, folder)
    tables = {name: read_files(spark, files[prefix + name]) if prefix + name in files
              else read_table(spark, folder, prefix + name) for name in STAR_TABLES}
    return Star(**tables)


def read_fact(spark: SparkSession, folder: str, prefix: str = "wh_") -> DataFrame:
    return read_published(spark, folder, f"{prefix}fact_sales")
