"""The ERP order-line export and its daily change extract.

The export is text as received: every business column is a string and
``line_no`` gives the position of the line in the file.  The change extract
has the same twenty text columns behind an ``extracted_at`` timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.sources.warehouse_io import file_states

# The twenty business columns of an export line, in file order.
EXPORT_COLUMNS = (
    "order_id", "document_date", "ship_date", "customer_id", "customer_name",
    "region", "country", "sales_segment", "material_code", "material_desc",
    "category", "vendor_id", "plant_code", "profit_center", "fulfillment_status",
    "currency", "quantity", "unit_price_usd", "discount_pct", "sap_batch_id",
)

# Columns a run cannot do without; a missing one stops it before any work.
REQUIRED_COLUMNS = (
    "order_id", "document_date", "ship_date", "customer_id",
    "material_code", "quantity", "unit_price_usd", "fulfillment_status",
)

ORDINAL = "line_no"

# Parquet bytes for one task: about half a million export lines, 250 MB when sorted.
TASK_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of stored files out to more tasks when the scan yields few or large ones.

    Parquet splits only at row-group boundaries, so an export written as one
    large row group scans in a single task and every per-line step after it
    (typing, checks, the first half of deduplication) would run serially.
    There is a task for each core and for each ``TASK_BYTES`` of files, so the
    memory of one task does not grow with the export.  A file above that size is always
    dealt out: however many tasks its scan has, one of them may read all its rows.
    Rows are dealt by hash, which needs no sort of what a scan task reads: by the line number where
    there is one, so that columns which later steps don't read are not moved, else by the whole row.
    The check plans the scan but runs no job.
    """
    spark = df.sparkSession
    sizes = [length for _, length, _ in file_states(spark, df.inputFiles())]
    tasks = max(spark.sparkContext.defaultParallelism, -(-sum(sizes) // TASK_BYTES))
    if max(sizes, default=0) > TASK_BYTES or df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, *([ORDINAL] if ORDINAL in df.columns else df.columns))
    return df


def read_export(spark: SparkSession, folder: str, name: str = "erp_export") -> DataFrame:
    return spread(read_table(spark, folder, name))


def read_change_extract(spark: SparkSession, folder: str, name: str = "erp_delta") -> DataFrame:
    return spread(read_table(spark, folder, name))


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read an export of one or more headed CSV files as text, keeping every field as stored.

    ``line_no`` counts the lines 1, 2, 3 ... over all files: files in the order of their paths,
    lines as they stand in each.  So where an export is cut into files changes nothing.
    Fields are taken by the header of their own file, whose columns may be in any order;
    files that don't have the same columns stop the read.  Nothing is converted (missing
    tokens are handled by staging) and quotes are doubled RFC-4180 style.  ``multi_line``
    allows line breaks inside quoted fields, at the price of reading each file in one task.

    A first pass counts the lines of each block of a file.  Its result, one row per block, is what
    the second pass needs to number the lines without sorting or moving them.
    """
    reader = (spark.read.option("header", False).option("escape", '"').option("multiLine", multi_line)
              .option("emptyValue", "").option("columnNameOfCorruptRecord", "__ragged"))
    fields = reader.csv(path).columns
    raw = reader.schema(", ".join(f"{f} string" for f in [*fields, "__ragged"])).csv(path)
    # The low 33 bits of the increasing id are a line's position in its task, which reads whole blocks.
    lines = raw.select("*", F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.file_block_start").alias("__start"),
                       F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__line"))
    head = F.when(F.col("__start") == 0, F.struct(F.array(*fields).alias("names"), "__ragged"))
    blocks = sorted(lines.groupBy("__file", "__start").agg(
        F.count(F.lit(1)), F.min("__line"), F.min_by(head, "__line")).collect(), key=lambda b: (b[0], b[1]))

    headers = _headers({file: found for file, start, _, _, found in blocks if start == 0})
    orders, places, before = list(dict.fromkeys(headers.values())), [], 0
    for file, start, count, first, _ in blocks:
        if start == 0:
            count, first = count - 1, first + 1
        places.append((file, start, first, before, orders.index(headers[file])))
        before += count
    if not orders:
        raise ValueError(f"{path} holds no header")
    numbers = spark.createDataFrame(places, "__file string, __start long, __first long, __before long, __order int")
    numbered = lines.join(F.broadcast(numbers), ["__file", "__start"]).where("__line >= __first")
    return numbered.select((F.col("__before") + F.col("__line") - F.col("__first") + 1).alias(ORDINAL),
                           *[_field(name, fields, orders).alias(name) for name in orders[0]])


def _headers(first_lines: dict[str, Row]) -> dict[str, tuple[str, ...]]:
    """The column names of each file, all of which must have the same ones."""
    headers = {file: tuple((n or "").removeprefix("\ufeff") for n in found["names"]) for file, found in first_lines.items()}
    every = {n for names in headers.values() for n in names if n}
    # A line of more fields than were expected is cut short, one of fewer is filled up with nulls.
    cut = [file for file, found in first_lines.items() if found["__ragged"] is not None and None not in found["names"]]
    for file, names in headers.items():
        if file not in cut and not every <= set(names):
            raise ValueError(f"{file} lacks columns: {', '.join(sorted(every.difference(names)))}")
        if len(set(names)) < len(names):
            raise ValueError(f"{file} names a column twice: {', '.join(names)}")
    if cut:
        raise ValueError(f"{cut[0]} has more columns than the other files")
    return headers


def _field(name: str, fields: list[str], orders: list[tuple[str, ...]]) -> Column:
    """The field ``name`` of a line, wherever the line's file has it."""
    at = [fields[order.index(name)] for order in orders]
    value = F.col(at[0])
    for number, field in enumerate(at):
        if field != at[0]:
            value = F.when(F.col("__order") == number, F.col(field)).otherwise(value)
    return value
