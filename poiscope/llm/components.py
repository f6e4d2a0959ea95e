"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from poiscope.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns, a and
    b), the component being the smallest node that can be reached.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Both keep what is connected, the links turn into stars around the smallest
    nodes in about log(n) rounds, and no component ever meets in one task.
    """
    def kept(found: DataFrame) -> tuple[DataFrame, Row]:
        found = saved(found.where("a <> b").distinct(), "components")
        return found, found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges, state = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges, after = kept(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(small.select("a", F.col("m").alias("b"))))
        if after == state:
            break
        state = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
