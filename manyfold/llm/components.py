"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.session import checkpoint_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), where component is the smallest node reachable.

    Each round points all neighbours of a node at the smallest one, first the larger, then the smaller neighbours, until
    every component is a star around its smallest node. Rounds grow with the logarithm of a component's width. Only an edge
    count and checksum reach the driver. Each round is checkpointed, so a lost executor costs no more than one round.
    """
    checkpoint_dir(spark)
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.where("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(least, "a")
        stars = (near.select("a", F.col("low").alias("b")).union(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .where("a != b").distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
