"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    the smallest.  Each round at least halves long paths, keeps the graph no
    larger than its node count, and finds minima with partial aggregation, so
    that a node with many neighbours is no burden.  Edges with a null end and
    loops say nothing and are left out.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (edges.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(lowest, "u")
        links = (moved.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(lowest.select("u", F.col("m").alias("v")))
                      .distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
