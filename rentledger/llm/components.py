"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.llm.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it can reach.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest one it knows, then its smaller ones. Components of
    any size shrink to stars around their smallest id in a number of steps that
    grows with the logarithm of the graph. Each step is one aggregate and one join,
    both over links only, and is written to shared storage. Ids without a link to
    another id have no row.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = stage(links.where("a <> b").select(high.alias("u"), low.alias("v")).distinct(), "links")
    seen = None
    while True:
        ends = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ends.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest.select("u", F.col("m").alias("v"))).distinct())
        links = stage(small, "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
