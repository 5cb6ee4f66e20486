"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node reachable, of every node in links `a`-`b` (long).

    Every round links each node's larger neighbours, then its smaller ones, to the smallest
    node around it, so the number of rounds grows with the logarithm of the longest chain. No
    group of links is ever held together; each round's links are a table of their own.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        # Larger neighbours and the node itself: all go to its smallest neighbour.
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = stored(large.where("node <> root").distinct(), "links")
        # Smaller neighbours, likewise.
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(small.union(smallest.select("node", "least")).where("node <> root").distinct(), "links")
