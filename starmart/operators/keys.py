"""Dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_key_counted(df: DataFrame, name: str, order_by: list[Column | str],
                      start: int = 1) -> tuple[DataFrame, int]:
    """``dense_key`` and the number of rows it numbered."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    indexed = (df.orderBy(*order_by)
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    # One row per non-empty partition: a bounded result for the driver.
    sizes = sorted((r[0], r[1]) for r in
                   indexed.groupBy(part.alias("p")).agg(F.count(F.lit(1))).collect())
    total, offsets = 0, {}
    for pid, n in sizes:
        offsets[pid] = total
        total += n
    if not offsets:
        return indexed.select(F.lit(None).cast("long").alias(name), *df.columns).limit(0), 0
    first = F.broadcast(spark.createDataFrame(list(offsets.items()), "__part long, __first long"))
    pos = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    key = (F.col("__first") + pos + F.lit(start)).cast("long")
    return indexed.join(first, part == F.col("__part")).select(key.alias(name), *df.columns), total


def dense_key(df: DataFrame, name: str, order_by: list[Column | str], start: int = 1) -> DataFrame:
    """Prepend ``name`` = start, start+1, ... in ``order_by`` order (which must
    be a total order of the rows) without moving all rows to one task.

    The rows are range-partitioned and sorted (a global sort), each row gets
    its (partition, position) id, and the result is checkpointed so that
    the ids are fixed before they are counted.  The per-partition row counts
    (one number per partition, a bounded list) give each partition its
    starting offset through a broadcast join: no extra shuffle.
    """
    return dense_key_counted(df, name, order_by, start)[0]


def dense_key_grouped(df: DataFrame, name: str, group: str, order_by: list[Column | str],
                      start: int | dict[int, int] = 1) -> tuple[DataFrame, dict]:
    """Like ``dense_key`` but numbering restarts in every value of the small
    integer column ``group``, at ``start`` (or ``start[group]``); one sort
    and one checkpoint serve all groups.  Returns the keyed rows and the row
    count per group.

    Rows are sorted by (group, order), so within a partition the rows of one
    group are contiguous; a group's key is its rows in earlier partitions
    plus its position inside the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    indexed = (df.orderBy(F.col(group), *order_by)
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    # One row per (partition, group): bounded by partitions x groups.
    sizes = sorted((r[0], r[1], r[2]) for r in
                   indexed.groupBy(part.alias("p"), F.col(group).alias("g"))
                          .agg(F.count(F.lit(1))).collect())
    before = {}          # rows of each group in earlier partitions
    within = {}          # rows of smaller groups earlier in the same partition
    bases = {}
    first = start if isinstance(start, dict) else {}
    for pid, g, n in sizes:
        skip = within.get(pid, 0)
        bases[(pid, g)] = before.get(g, 0) - skip + first.get(g, 0 if first else start)
        within[pid] = skip + n
        before[g] = before.get(g, 0) + n
    if not bases:
        return indexed.select(F.lit(None).cast("long").alias(name), *df.columns).limit(0), {}
    table = F.broadcast(spark.createDataFrame([(pid, g, b) for (pid, g), b in bases.items()],
                                              "__part long, __group long, __base long"))
    pos = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = indexed.join(table, (part == F.col("__part")) & (F.col(group) == F.col("__group")))
    return joined.select((F.col("__base") + pos).cast("long").alias(name), *df.columns), before
