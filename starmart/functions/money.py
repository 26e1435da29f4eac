"""Revenue expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rint2(x: Column) -> Column:
    """Round to cents the way NumPy does: scale by 100, round half to even, unscale."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def gross_revenue(quantity: Column, price: Column) -> Column:
    """Per-line gross revenue of the cleaned export, rounded to cents."""
    return rint2(quantity * price)


def net_revenue(gross: Column, discount: Column) -> Column:
    """Per-line net revenue of the cleaned export: the rounded gross less the
    discount fraction, rounded again; a null discount gives null."""
    return rint2(gross * (F.lit(1.0) - discount))


def kpi_net_revenue(quantity: Column, price: Column, discount: Column) -> Column:
    """The dashboard's net revenue of one fact row: quantity x price x
    (1 - discount), unrounded, with a missing discount counting as none."""
    return quantity * price * (F.lit(1.0) - F.coalesce(discount, F.lit(0.0)))
