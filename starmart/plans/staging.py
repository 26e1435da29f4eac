"""Staging: type the raw export without losing or failing on any line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starmart.functions.missing import null_if_missing_sql
from starmart.functions.parsing import DATE_FORMATS, day_sql, iso_timestamp_sql, plain_decimal_sql
from starmart.sources.erp import EXPORT_COLUMNS, ORDINAL, read_export

TEXT_COLUMNS = (
    "order_id", "customer_id", "customer_name", "region", "country", "sales_segment",
    "material_code", "material_desc", "category", "vendor_id", "plant_code",
    "profit_center", "fulfillment_status", "currency",
)
DATE_COLUMNS = ("document_date", "ship_date")
NUMBER_COLUMNS = ("quantity", "unit_price_usd", "discount_pct")

TYPED_COLUMNS = (
    "order_id", "order_ts", "ship_ts", *TEXT_COLUMNS[1:],
    "quantity", "unit_price_usd", "discount_pct", "sap_batch_id",
)


def _numeric(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}


def _text_sql(numeric: set[str], name: str) -> str:
    if name in numeric:
        return f"CAST(`{name}` AS STRING)"
    return null_if_missing_sql(name)


def _number_sql(numeric: set[str], name: str) -> str:
    """Numbers that already arrive numeric are kept; text is parsed leniently."""
    if name in numeric:
        return f"CAST(`{name}` AS DOUBLE)"
    return plain_decimal_sql(null_if_missing_sql(name))


def _date_sql(name: str, date_formats: Mapping[str, str] | None) -> str:
    if date_formats is None:
        return iso_timestamp_sql(null_if_missing_sql(name))
    return f"CAST({day_sql(name, date_formats[name])} AS TIMESTAMP_NTZ)"


def typed_expressions(df: DataFrame, keep_text: bool = True, date_formats: Mapping[str, str] | None = None) -> list[str]:
    """Spark SQL expressions of every typed column, in output order."""
    numeric = _numeric(df)
    exprs = [f"`{x}`" for x in (ORDINAL, "extracted_at") if x in df.columns]
    exprs.append(f"{_text_sql(numeric, 'order_id')} AS order_id")
    exprs.append(f"{_date_sql('document_date', date_formats)} AS order_ts")
    exprs.append(f"{_date_sql('ship_date', date_formats)} AS ship_ts")
    exprs += [f"{_text_sql(numeric, n)} AS {n}" for n in TEXT_COLUMNS[1:]]
    exprs += [f"{_number_sql(numeric, n)} AS {n}" for n in NUMBER_COLUMNS]
    exprs.append(f"{_text_sql(numeric, 'sap_batch_id')} AS sap_batch_id")
    if keep_text:
        exprs += [f"{_text_sql(numeric, 'quantity')} AS quantity_text",
                  f"{_text_sql(numeric, 'unit_price_usd')} AS unit_price_text"]
    return exprs


def stage_typed(raw: DataFrame, keep_text: bool = True, date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Type an export: missing tokens become null in every column, dates and
    numbers are parsed leniently (unparsable values become null), other text
    is kept exactly as stored; ``line_no`` and ``extracted_at`` are carried
    when present.  ``quantity_text`` and ``unit_price_text`` keep the two
    texts after the missing conversion only, so that checks can tell
    "absent" from "present but not a number".

    Dates are ISO days or times.  With ``date_formats`` (see ``settled_date_formats``) they are
    days in the format given for their column.

    One narrow projection (no shuffle), written as Spark SQL expressions so
    that the twenty-odd columns cost one call each to build; Catalyst prunes
    what later steps do not read.
    """
    return raw.selectExpr(*typed_expressions(raw, keep_text, date_formats))


def settled_date_formats(raw: DataFrame, declared: Sequence[str] = DATE_FORMATS,
                         columns: Sequence[str] = DATE_COLUMNS) -> dict[str, str]:
    """Which of the ``declared`` formats each date column is in: the one in which most of its
    lines name a real day, of equals the one declared first.

    ``03/04/2024`` fits a day-first and a month-first format, so single lines can't tell; the whole column can,
    and all its lines are then read alike.  One pass counts every format of every column.
    """
    counts = raw.agg(*[F.count(F.expr(day_sql(name, f))) for name in columns for f in declared]).first()
    fits = iter(counts)
    return {name: declared[max(range(len(declared)), key=[next(fits) for _ in declared].__getitem__)] for name in columns}


def stage_text(raw: DataFrame) -> DataFrame:
    """The export as text: missing tokens become null, everything else stays as stored."""
    return raw.selectExpr(ORDINAL, *[f"{null_if_missing_sql(name)} AS {name}" for name in EXPORT_COLUMNS])


def stage_export_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export of ``folder`` typed with the fixed staging schema."""
    return stage_typed(read_export(spark, folder))


# ---- DuckDB statement of the same typing, used to test this module ----------------

def _missing_sql(col: str) -> str:
    from starmart.functions.missing import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _ts_sql(col: str) -> str:
    from starmart.functions.parsing import ISO_TIMESTAMP_PATTERN
    v = _missing_sql(col)
    return (f"CASE WHEN regexp_full_match({v}, '{ISO_TIMESTAMP_PATTERN[1:-2]}') "
            f"THEN TRY_CAST({v} AS TIMESTAMP) END")


def _num_sql(col: str) -> str:
    from starmart.functions.parsing import PLAIN_DECIMAL_PATTERN
    v = f"trim({_missing_sql(col)})"
    return (f"CASE WHEN regexp_full_match({v}, '{PLAIN_DECIMAL_PATTERN[1:-2]}') "
            f"THEN TRY_CAST({v} AS DOUBLE) END")


def typed_select_sql(source: str, keep_text: bool = True, carry: str = "line_no") -> str:
    cols = [carry, f"{_missing_sql('order_id')} AS order_id",
            f"{_ts_sql('document_date')} AS order_ts", f"{_ts_sql('ship_date')} AS ship_ts"]
    cols += [f"{_missing_sql(n)} AS {n}" for n in TEXT_COLUMNS[1:]]
    cols += [f"{_num_sql(n)} AS {n}" for n in NUMBER_COLUMNS]
    cols.append(f"{_missing_sql('sap_batch_id')} AS sap_batch_id")
    if keep_text:
        cols += [f"{_missing_sql('quantity')} AS quantity_text",
                 f"{_missing_sql('unit_price_usd')} AS unit_price_text"]
    return "SELECT " + ",\n       ".join(cols) + f"\nFROM {source}"


STAGE_EXPORT_TYPED_SQL = typed_select_sql("erp_export")
