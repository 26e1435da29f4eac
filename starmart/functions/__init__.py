"""Column-level helpers.  Every function returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from starmart.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from starmart.functions.parsing import parse_iso_timestamp, parse_plain_decimal
from starmart.functions.money import gross_revenue, net_revenue, rint2, kpi_net_revenue
from starmart.functions.calendar import (date_key, key_year, key_month, key_quarter,
                                         key_to_date, quarter_name)
from starmart.functions.status import (VALID_STATUSES, STATUS_FIXES, standardize_status,
                                       status_is)

__all__ = [
    "MISSING_TOKENS", "is_missing", "null_if_missing",
    "parse_iso_timestamp", "parse_plain_decimal",
    "gross_revenue", "net_revenue", "rint2", "kpi_net_revenue",
    "date_key", "key_year", "key_month", "key_quarter", "key_to_date", "quarter_name",
    "VALID_STATUSES", "STATUS_FIXES", "standardize_status", "status_is",
]
