"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """The first row of each key group by ``order_by``; null keys form one group.

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so each map task already keeps a single row per key
    and a hot key (or the null group) never reaches one task whole.
    ``dropDuplicates`` would keep an arbitrary row.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .drop("__rn"))


def latest_by(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order_cols`` compared left to
    right, nulls lowest.  Exact copies collapse into one row.

    Written as ``max(struct(...))``: a mergeable aggregate with map-side
    partial aggregation, so re-sent copies and hot keys shrink before the
    shuffle.  The struct ordering is Spark's own: field by field, strings
    by UTF-8 bytes (code point order), null first.
    """
    others = [c for c in df.columns if c not in order_cols and c != key]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(key, *[F.col("__best")[c].alias(c) for c in order_cols + others]) \
               .select(*df.columns)
