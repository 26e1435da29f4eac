"""Running totals over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.reuse import written


def running(df: DataFrame, order_by: list[Column | str], sums: dict[str, Column] | None = None,
            maxima: dict[str, Column] | None = None) -> DataFrame:
    """Add the sum or maximum of each value over all rows up to and including this one.

    ``order_by`` must be a total order of the rows.  They are range-partitioned and
    sorted, so each task runs over its own stretch; what came before a stretch is taken
    from one total per stretch.  Nulls add nothing.
    """
    sums, maxima = sums or {}, maxima or {}
    values = sums | maxima
    rows = written(df.orderBy(*order_by).select(
        "*", *[v.alias(f"__v_{n}") for n, v in values.items()],
        F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__at")), "running-totals")
    how = {n: F.sum if n in sums else F.max for n in values}
    totals = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"),
                                        *[how[n](f"__v_{n}").alias(f"__t_{n}") for n in values])
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)   # one row per stretch
    before = totals.select("__part", *[how[n](f"__t_{n}").over(earlier).alias(f"__b_{n}") for n in values])
    here = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
    out = {}
    for n in values:
        inside, base = how[n](f"__v_{n}").over(here), F.col(f"__b_{n}")
        out[n] = F.coalesce(inside + base, inside, base) if n in sums else F.greatest(inside, base)
    return rows.join(F.broadcast(before), "__part").select(*df.columns, *[c.alias(n) for n, c in out.items()])
