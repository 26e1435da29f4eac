"""Keeping an intermediate table for several consumers."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.session import scratch_path
from starmart.sources.warehouse_io import file_states, is_complete, list_folders


def written(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` as written to a new folder of the shared scratch space and read back.

    Unlike a cached table it survives the loss of executors, cuts the lineage,
    tells the planner its size, and is never mistaken for the table another run
    computes from the same paths after their files were replaced.

    ``rows_per_file`` (0: any number) is for rows of many megabytes: tasks that write or
    read a file hold about as many of its rows at once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resumable(source: DataFrame, folder: str, *settings: object) -> Callable[[DataFrame, str], DataFrame]:
    """Like ``written``, for the steps of a job over the files of ``source``: a table that an earlier
    run of the job has finished in ``folder`` is read again instead of being worked out.

    A table counts for the same files (path, size and time of change) and ``settings`` only.  Each
    attempt writes to a folder of its own, so what a stopped run left behind does no harm.
    """
    spark = source.sparkSession
    files = file_states(spark, source.inputFiles())
    # A table made in the session has no files to know it by, and is never taken for another.
    known = repr((files, settings)) if files else uuid.uuid4().hex
    root = f"{folder.rstrip('/')}/{hashlib.sha256(known.encode()).hexdigest()[:16]}"

    def kept(df: DataFrame, label: str) -> DataFrame:
        attempts = [f"{root}/{label}/{name}" for name in list_folders(spark, f"{root}/{label}")]
        path = next((p for p in attempts if is_complete(spark, p)), None)
        if path is None:
            path = f"{root}/{label}/{uuid.uuid4().hex[:12]}"
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return kept
