"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, a and b. Returns (node, root) for every
    node of a link. Alternates large-star and small-star steps, which hang
    nodes under ever smaller neighbours until only stars are left; the links
    never outgrow the first ones and no step holds a component in one place: what is
    joined to the links is stored first, so that Spark can split a node with very many.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("low"))
                   .where("up > low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("up", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("up").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
        before = state
        both = edges.union(edges.select("low", "up")).toDF("node", "near")
        least = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "links")
        large = stored(both.where("near > node").join(least, "node").select(F.col("near").alias("up"), F.col("root").alias("low")).distinct(), "links")
        lowest = stored(large.groupBy("up").agg(F.min("low").alias("root")), "links")
        joined = large.join(lowest, "up")
        edges = stored(joined.select(F.explode(F.array(F.struct("up", F.col("root").alias("low")), F.struct(
            F.col("low").alias("up"), F.col("root").alias("low")))).alias("e")).select("e.*").where("up > low").distinct(), "links")
