"""The daily full refresh and its parts: write the transformed tables as
CSV, reload the warehouse, verify row counts and report run metrics.

Order of a run: check structure, (strict mode: check parsing), quality
report and Critical gate before any write, clean, build the star, replace
the four dimensions and then the fact, check loaded row counts.  Every
table is replaced whole, so a rerun, or a run restarted after stopping at
any step, ends with the same tables and never with doubled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from starmart.operators.quality import enforce_gate
from starmart.operators.reuse import resumable, written
from starmart.plans.cleaning import clean_kept, deduplicate
from starmart.plans.profiling import enforce_strict, require_columns
from starmart.plans.quality_reports import quality_report
from starmart.plans.staging import settled_date_formats, stage_typed
from starmart.plans.star import Star, star_of_written
from starmart.session import scratch_path
from starmart.sources.csv_io import read_csv_columns, write_csv
from starmart.sources.erp import EXPORT_COLUMNS, read_export
from starmart.sources.warehouse import STAR_TABLES, read_warehouse
from starmart.sources.warehouse_io import current_files, publish, read_files, write_files

S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
TABLE_SCHEMAS = {
    "dim_customer": StructType([StructField(n, t) for n, t in (
        ("customer_key", L), ("customer_id", S), ("customer_name", S), ("region", S),
        ("country", S), ("sales_segment", S))]),
    "dim_product": StructType([StructField(n, t) for n, t in (
        ("product_key", L), ("material_code", S), ("material_desc", S), ("category", S),
        ("product_line", S), ("is_active", I))]),
    "dim_vendor": StructType([StructField(n, t) for n, t in (
        ("vendor_key", L), ("vendor_id", S), ("vendor_name", S))]),
    "dim_plant": StructType([StructField(n, t) for n, t in (
        ("plant_key", L), ("plant_code", S), ("plant_name", S))]),
    "fact_sales": StructType([StructField(n, t) for n, t in (
        ("order_id", S), ("order_date_key", I), ("ship_date_key", I), ("customer_key", L),
        ("product_key", L), ("vendor_key", L), ("plant_key", L), ("profit_center", S),
        ("fulfillment_status", S), ("currency", S), ("quantity", I), ("unit_price_usd", D),
        ("discount_pct", D), ("days_to_ship", I), ("sap_batch_id", S))]),
}

# Inclusive row-count bounds per loaded table, sized for a 2,000-line export.
DEFAULT_BOUNDS = {
    "fact_sales": (1800, 2100),
    "dim_customer": (250, 350),
    "dim_product": (150, 250),
    "dim_vendor": (40, 60),
    "dim_plant": (8, 15),
}


# Rows loaded per table and load, kept in the warehouse, and how far a load may differ from the last ones.
ROW_COUNTS = "row_counts"
USUAL_LOADS, USUAL_SLACK = 10, 0.3


class RowCountError(RuntimeError):
    pass


def write_star_csv(star: Star, directory: str) -> DataFrame:
    """One headed CSV folder per table under ``directory``, replacing what
    was there; returns table_name and rows_written."""
    spark = star.fact_sales.sparkSession
    rows = [(name, write_csv(df, f"{directory.rstrip('/')}/{name}"))
            for name, df in star.tables().items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def load_tables(tables: dict[str, DataFrame], target: str, prefix: str = "",
                check: Callable[[dict[str, int]], object] | None = None) -> dict[str, int]:
    """Replace the tables of the warehouse ``target``, all at once after the last
    is written, and return the rows loaded per table, counted during the writes.
    ``check`` sees these counts first and may stop the load.  They are kept in the warehouse."""
    loaded, files = {}, {}
    for name, df in tables.items():
        obs = Observation()
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        files[prefix + name] = write_files(counted, target, prefix + name)
        loaded[name] = int(obs.get["rows"])
    if check:
        check(loaded)
    spark, log = df.sparkSession, prefix + ROW_COUNTS
    earlier = current_files(spark, target).get(log)
    number = 1 + (read_files(spark, earlier).agg(F.max("load")).first()[0] if earlier else 0)
    lines = spark.createDataFrame([(number, name, rows) for name, rows in loaded.items()], "load int, table_name string, rows long")
    if earlier:
        lines = read_files(spark, earlier).unionByName(lines)
    files[log] = write_files(lines.coalesce(1), target, log)    # five rows per load
    publish(spark, target, files)
    return loaded


def usual_bounds(spark: SparkSession, target: str, prefix: str = "", loads: int = USUAL_LOADS,
                 slack: float = USUAL_SLACK) -> dict[str, tuple[int, int]]:
    """Row-count bounds per table from the last ``loads`` loads of the warehouse ``target``: their smallest
    and largest count, less and more the share ``slack``.  Empty before the first load."""
    log = current_files(spark, target).get(prefix + ROW_COUNTS)
    if log is None:
        return {}
    counts = read_files(spark, log)
    recent = counts.where(F.col("load") > counts.agg(F.max("load")).first()[0] - loads)
    return {r.table_name: (int(r.low * (1 - slack)), int(-(-r.high * (1 + slack) // 1)))
            for r in recent.groupBy("table_name").agg(F.min("rows").alias("low"), F.max("rows").alias("high")).collect()}


def load_full_refresh_from_csv(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Reload the warehouse ``target`` from the CSV folders in ``csv_dir``,
    reading only each table's own columns; rows loaded per table and in total."""
    tables = {name: read_csv_columns(spark, f"{csv_dir.rstrip('/')}/{name}", TABLE_SCHEMAS[name])
              for name in STAR_TABLES}
    loaded = load_tables(tables, target)
    rows = list(loaded.items()) + [("total", sum(loaded.values()))]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def count_check(spark: SparkSession, counts: dict[str, int],
                bounds: dict[str, tuple[int, int]] = DEFAULT_BOUNDS) -> DataFrame:
    rows = [(name, int(counts[name]), int(lo), int(hi), bool(lo <= counts[name] <= hi))
            for name, (lo, hi) in bounds.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, min_rows bigint, "
                                       "max_rows bigint, ok boolean")


def raise_on_bad_counts(check: DataFrame) -> None:
    bad = check.where(~F.col("ok")).collect()
    if bad:
        listed = ", ".join(f"{r['table_name']}={r['row_count']} (expected {r['min_rows']}-{r['max_rows']})"
                           for r in bad)
        raise RowCountError(f"row counts out of bounds: {listed}")


def table_counts(star: Star) -> dict[str, int]:
    """Row counts of the five tables in one job: each table contributes a
    one-row aggregate, and the union is collected (five numbers)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in star.tables().items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: int(r["n"]) for r in union.collect()}


def validate_counts(star: Star, bounds=DEFAULT_BOUNDS, on_failure: str = "raise") -> DataFrame:
    """Test each table's count against inclusive bounds; with
    ``on_failure='raise'`` fail once after testing all, naming every table
    outside its bounds."""
    check = count_check(star.fact_sales.sparkSession, table_counts(star), bounds)
    if on_failure == "raise":
        raise_on_bad_counts(check)
    return check


@dataclass
class RefreshResult:
    star: Star            # the tables as loaded
    report: DataFrame     # quality report of the export
    counts: DataFrame     # loaded row counts against bounds
    metrics: DataFrame    # (metric, value) of the run


def run_daily_refresh(spark: SparkSession, raw: DataFrame, target: str, on_critical: str = "abort",
                      strict: bool = True, bounds=DEFAULT_BOUNDS, prefix: str = "",
                      declared_dates: Sequence[str] | None = None, progress: str | None = None) -> RefreshResult:
    """The whole daily job on export ``raw``, loading warehouse ``target``.

    ``on_critical='abort'`` stops before any write when a Critical check
    failed; ``strict`` stops when a present date or number does not parse.
    With ``on_critical='report'`` the run goes on and row counts outside
    ``bounds`` are reported instead of raised.  ``declared_dates`` names the formats
    the export's dates may have; each column is read in the one that suits it (default: ISO).

    ``bounds='usual'`` takes the bounds from the counts of earlier loads and, when aborting is on,
    stops before the warehouse changes.  ``progress`` names a folder for the tables of the steps in between:
    a run that stopped goes on with those it had finished, as long as the export's files are the same.
    """
    keep = resumable(raw, progress, declared_dates) if progress else written
    if bounds == "usual":
        bounds = usual_bounds(raw.sparkSession, target, prefix)
    require_columns(raw)                   # the eight required ones, named together
    require_columns(raw, EXPORT_COLUMNS)   # the rest, before any work
    date_formats = settled_date_formats(raw, declared_dates) if declared_dates else None
    if strict:
        enforce_strict(raw, date_formats=date_formats)
    # Staging is read by the checks, the deduplication and the median:
    # keep it once rather than re-typing the export for each.
    typed = keep(stage_typed(raw, date_formats=date_formats), "typed-export")
    # Deduplication reads nothing but staging and writes nothing; its row
    # count is the uniqueness check's distinct id count, which saves the
    # report a shuffle of every order id.
    kept = deduplicate(typed)
    evaluated = quality_report(typed, distinct_ids=kept.count())
    report_rows = evaluated.collect()      # nine rows
    raw_rows = next(int(r["passed"] + r["failed"]) for r in report_rows if r["check"] == "NULL order_id")
    if raw_rows == 0:                      # the report's row count doubles as the emptiness check
        raise ValueError("Source file is empty")
    report = spark.createDataFrame(report_rows, evaluated.schema)
    enforce_gate(report, on_critical)

    cleaned = keep(clean_kept(kept, with_flags=True), "cleaned-orders")
    cleaned_stats = cleaned.agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("ship_repaired")).alias("repaired")).first()
    star = star_of_written(cleaned)

    def stop_unusual(counts: dict[str, int]) -> None:
        if on_critical == "abort":
            raise_on_bad_counts(count_check(spark, counts, bounds))

    loaded = load_tables(star.tables(), target, prefix, stop_unusual)
    star = read_warehouse(spark, target, prefix)
    counts = count_check(spark, loaded, bounds)
    metrics = [("raw_rows", raw_rows),
               ("duplicates_removed", raw_rows - int(cleaned_stats["rows"])),
               ("ship_dates_repaired", int(cleaned_stats["repaired"])),
               ("fact_rows", loaded["fact_sales"])]
    metrics += [(f"rows_loaded_{name}", loaded[name]) for name in STAR_TABLES]
    metrics.append(("total_loaded", sum(loaded.values())))
    return RefreshResult(star, report, counts,
                         spark.createDataFrame(metrics, "metric string, value bigint"))


# ---- jobs ------------------------------------------------------------------------

def _refresh(spark: SparkSession, folder: str, target: str | None) -> RefreshResult:
    target = target or scratch_path(spark, "warehouse")
    # The export holds duplicate and missing ids and unparsable dates by
    # nature, so these jobs run in report mode with lenient parsing.
    return run_daily_refresh(spark, read_export(spark, folder), target, on_critical="report",
                             strict=False)


def daily_star_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the daily job on the export of ``folder``; the fact as loaded."""
    return _refresh(spark, folder, target).star.fact_sales


def run_metrics(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The counts a daily run reports."""
    return _refresh(spark, folder, target).metrics


def write_transformed_csv(spark: SparkSession, folder: str, directory: str | None = None) -> DataFrame:
    """Build the star from the export of ``folder`` and write it as CSV."""
    from starmart.plans.star import build_star_from_folder
    directory = directory or scratch_path(spark, "transformed-csv")
    return write_star_csv(build_star_from_folder(spark, folder), directory)


def load_full_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the transformed CSV folders, then reload the warehouse from them."""
    from starmart.plans.star import build_star_from_folder
    csv_dir = scratch_path(spark, "transformed-csv")
    write_star_csv(build_star_from_folder(spark, folder), csv_dir)
    return load_full_refresh_from_csv(spark, csv_dir, target or scratch_path(spark, "warehouse"))


def validate_load_counts(spark: SparkSession, folder: str, bounds=DEFAULT_BOUNDS,
                         on_failure: str = "report") -> DataFrame:
    """Row counts of the loaded warehouse in ``folder`` against ``bounds``;
    ``on_failure='raise'`` fails once naming every table outside them."""
    return validate_counts(read_warehouse(spark, folder), bounds, on_failure)


# ---- DuckDB statements, used to test this module -----------------------------------

def _daily_sql() -> str:
    from starmart.plans.star import BUILD_FACT_SALES_SQL
    return BUILD_FACT_SALES_SQL


DAILY_STAR_REFRESH_SQL = _daily_sql()


def _bounds_sql() -> str:
    parts = [f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
             f"CAST({lo} AS BIGINT) AS min_rows, CAST({hi} AS BIGINT) AS max_rows, "
             f"count(*) BETWEEN {lo} AND {hi} AS ok FROM wh_{n}" for n, (lo, hi) in DEFAULT_BOUNDS.items()]
    return "\nUNION ALL\n".join(parts)


VALIDATE_LOAD_COUNTS_SQL = _bounds_sql()
