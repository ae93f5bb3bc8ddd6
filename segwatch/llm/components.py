"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.llm.shared import settled


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): each node with a link to another one, and the smallest node of its component, as (node, root).

    Links are moved towards smaller nodes until every one leads to a root. The
    number of rounds grows with the logarithm of the longest path. A node with
    very many links is aggregated before the shuffle and split in the join.
    """
    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Every larger neighbour of a node is linked to the node's smallest neighbour ...
        outer = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... and then every smaller one, with the node itself.
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settled(inner.unionByName(least.withColumnRenamed("least", "b")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
