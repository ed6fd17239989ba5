"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.llm.scratch import ScratchDir
from hiremart.llm.spreading import broadcast_or_salted_join


def connected_components(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given edges between nodes `a` and `b`, return each `node` with its smallest reachable node as `component`.

    The smallest node of each component is omitted. No step adds edges and long paths halve on each
    iteration, so the algorithm converges quickly.
    """
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = scratch.store(edges)
        nodes = scratch.store(_aggregate_lower_neighbours(edges))
        if nodes.where("has_several OR count > 0").isEmpty():
            return nodes.selectExpr("node", "lowest AS component")
        inner_nodes = nodes.where("count > 0").withColumnRenamed("node", "low")
        joined_df = broadcast_or_salted_join(
            edges,
            inner_nodes.select("low", "lowest"),
            ["low"],
            "left",
            counts=inner_nodes,
        )
        edges = joined_df.select("high", F.coalesce("lowest", "low").alias("low"))
        # Run a salted pass first to limit skew: it leaves even a fully connected node with one edge per salt bucket.
        edges = _small_star(_small_star(edges, shares=num_partitions), shares=1)


def _aggregate_lower_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with a lower neighbour, return the `lowest`, a `has_several` flag and its `count` of higher ones."""
    endpoints = edges.select(F.col("high").alias("node"), "low").union(
        edges.select("low", F.lit(None))
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"),
        (F.min("low") < F.max("low")).alias("has_several"),
        F.count_if(F.isnull("low")).alias("count"),
    )
    return nodes.where(F.isnotnull("lowest"))


def _small_star(edges: DataFrame, shares: int) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them, within each of `shares` salt buckets."""
    salted_df = edges.withColumn(
        "share", F.pmod(F.xxhash64("low"), F.lit(shares))
    ).repartition("high", "share")
    neighbours_df = salted_df.distinct().withColumn(
        "lowest", F.min("low").over(Window.partitionBy("high", "share"))
    )
    return neighbours_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
