"""Calendar parts of ``yyyyMMdd`` integer date keys.

Reports group by year, quarter or month of the fact's date keys.  Integer
arithmetic on the key gives those parts without parsing a date per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` integer of a timestamp or date; null stays null."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def key_year(key: Column) -> Column:
    return (key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return ((key / 100).cast("int") % 100).cast("int")


def key_quarter(key: Column) -> Column:
    return (((key_month(key) - 1) / 3).cast("int") + 1).cast("int")


def quarter_name(quarter: Column) -> Column:
    return F.concat(F.lit("Q"), quarter.cast("string"))


def key_to_date(key: Column) -> Column:
    """The date a ``yyyyMMdd`` key names, or null when it names none."""
    return F.try_make_timestamp_ntz(key_year(key), key_month(key), (key % 100).cast("int"),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")
