"""Connected components of a graph given as an edge table.

Each round turns the graph into one with the same components and fewer steps to
the smallest node: every node first hands its larger neighbours to its smallest
neighbour, then its smaller ones. It ends when all components are stars, after
a number of rounds that grows with the logarithm of the longest path. Every round
is checkpointed, so a lost executor repeats one round at most, and minima are
taken before the shuffle, so a node with many neighbours is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """What tells two edge tables apart: their size and the sum of their rows' hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of nodes. Returns (node, component): each node that has an edge
    to another node, with the smallest node of its component."""
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    state = None
    while state != (state := _state(links)):
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.where("other > node").join(smallest, "node")
                  .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        links = (larger.join(lowest, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge"))
            .select("edge.*").where("high != low").distinct().checkpoint())
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
