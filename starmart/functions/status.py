"""Fulfillment status values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status spellings the quality check accepts: the five standard values
# and the three case variants that cleaning maps onto them.
VALID_STATUSES = (
    "Delivered", "Pending", "In Transit", "Cancelled", "Returned",
    "delivered", "PENDING", "in transit",
)

# Cleaning's exact-text status fixes; other values pass through unchanged.
STATUS_FIXES = {
    "delivered": "Delivered",
    "PENDING": "Pending",
    "in transit": "In Transit",
}


def standardize_status(status: Column, fixes: dict[str, str] = STATUS_FIXES) -> Column:
    """Map the known variants onto their standard spelling, exact match only."""
    out = status
    for raw, fixed in reversed(list(fixes.items())):
        out = F.when(status == F.lit(raw), F.lit(fixed)).otherwise(out)
    return out


def status_is(status: Column, value: str) -> Column:
    """Case-insensitive status test that still counts white space
    ('Delivered ' with a trailing space is not 'Delivered'); null is false."""
    return F.coalesce(F.lower(status) == F.lit(value.lower()), F.lit(False))
