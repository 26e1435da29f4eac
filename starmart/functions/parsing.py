"""Lenient parsing of date and number text.

Both parsers accept one documented shape and return null for anything else,
so a malformed field never fails a job; strict runs compare the parsed value
with the text to find violations instead (see ``plans.profiling``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space and HH:mm:ss.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Optional sign, digits, optionally a point followed by digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """``timestamp_ntz`` of text that is exactly ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss`` and names a real calendar time, else null.

    The shape check comes first because the cast alone would also accept
    trimmed text, single-digit months and ``T`` separators; the ``try_cast``
    then rejects impossible days such as 2023-02-30.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_plain_decimal(text: Column) -> Column:
    """Double of text that, with surrounding spaces removed, is a plain
    decimal number; null for decimal commas, currency signs, exponents or words."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL_PATTERN), trimmed.try_cast("double"))


# The same parsers as Spark SQL text over an SQL expression, for building
# wide projections with one ``selectExpr`` call per column.

def iso_timestamp_sql(text_sql: str) -> str:
    return (f"CASE WHEN ({text_sql}) RLIKE r'{ISO_TIMESTAMP_PATTERN}' "
            f"THEN try_cast(({text_sql}) AS TIMESTAMP_NTZ) END")


def plain_decimal_sql(text_sql: str) -> str:
    t = f"trim({text_sql})"
    return f"CASE WHEN {t} RLIKE r'{PLAIN_DECIMAL_PATTERN}' THEN try_cast({t} AS DOUBLE) END"


# Date formats an export may declare, the likeliest first.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyyMMdd")


def day_sql(text_sql: str, date_format: str) -> str:
    """Spark SQL for the date of a text that has exactly the digits and separators of
    ``date_format`` (``yyyy``, ``MM`` and ``dd`` in any order) and names a real day, else null."""
    parts = re.findall("yyyy|MM|dd|.", date_format)
    pattern = "^" + "".join(f"([0-9]{{{len(p)}}})" if p in ("yyyy", "MM", "dd") else f"[{p}]" for p in parts) + r"\z"
    digits = [p for p in parts if p in ("yyyy", "MM", "dd")]
    if sorted(digits) != ["MM", "dd", "yyyy"]:
        raise ValueError(f"a date format needs yyyy, MM and dd once each: {date_format!r}")
    iso = "-".join(f"${digits.index(p) + 1}" for p in ("yyyy", "MM", "dd"))
    return (f"CASE WHEN ({text_sql}) RLIKE r'{pattern}' "
            f"THEN try_cast(regexp_replace({text_sql}, r'{pattern}', '{iso}') AS DATE) END")
