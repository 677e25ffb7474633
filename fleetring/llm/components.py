"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetring.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    A component is named by its smallest node.  In turn, each node hands its
    larger neighbours to the smallest of all, and then its smaller ones, until
    every node is linked with its component's smallest alone.  Each turn starts
    from a written table.  Nulls and links of a node with itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    state = F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))
    smaller = Window.partitionBy("a").orderBy("b")
    seen = None
    while True:
        links = written(links, "links")
        now = tuple(links.agg(*state).first())
        if now == seen:
            break
        seen = now
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        lowest = ends.groupBy(F.col("l.a").alias("node")).agg(F.min("l.b").alias("low"))
        links = links.join(lowest, F.col("b") == F.col("node")).select("a", F.least("b", "low").alias("b"))
        # A node has few smaller neighbours left, however many larger ones it has.
        least = links.select("a", "b", F.first("b").over(smaller).alias("low"))
        links = least.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
    return links.distinct().select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
