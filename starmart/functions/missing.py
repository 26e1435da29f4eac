"""Missing-value tokens of spreadsheet and database exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that an export writes for "no value" (the default NA tokens of common
# CSV readers).  Matching is exact: case and spaces count.  The empty string
# is missing too.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def _sql_list(tokens: tuple[str, ...]) -> str:
    return ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in ("", *tokens))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_missing_sql(name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """Spark SQL text of ``null_if_missing`` over the column ``name``."""
    q = _quoted(name)
    return f"CASE WHEN {q} IN ({_sql_list(tokens)}) THEN NULL ELSE {q} END"


def is_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the text is null, empty or exactly one of ``tokens``.

    Given a column name, the predicate is built from SQL text in one call,
    which keeps wide typing projections cheap to construct.
    """
    if isinstance(col, str):
        q = _quoted(col)
        return F.expr(f"({q} IS NULL OR {q} IN ({_sql_list(tokens)}))")
    return col.isNull() | col.isin("", *tokens)


def null_if_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is missing."""
    if isinstance(col, str):
        q = _quoted(col)
        return F.expr(f"CASE WHEN {q} IN ({_sql_list(tokens)}) THEN NULL ELSE {q} END")
    return F.when(~is_missing(col, tokens), col)
