"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsift.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round first ties every larger neighbour of an id to the smallest id
    around, then does the same for smaller neighbours. Both keep components
    whole and leave at most as many links as there were. After a number of
    rounds that grows with the logarithm of the ids, only stars are left. Each
    round is stored, so a lost executor costs one round at most.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "component-links")
    before = None
    while True:
        either = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = either.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (either.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
