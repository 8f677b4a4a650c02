"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.session import checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """(u, low): each node's smallest neighbour, or itself if that is smaller."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def _contracted(edges: DataFrame) -> DataFrame:
    """(u, v): every node of ``edges`` (u > v) but the smallest of each component, with that smallest node.

    Alternates two steps: every node first hands its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Edges only ever move towards
    smaller nodes and end as stars around each component's smallest node, after
    a number of rounds that grows with the logarithm of the graph.  Minima are
    combined before each shuffle, and every round is checkpointed.
    """
    stars, state = edges, None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars
        state = now
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = _smallest(large)
        stars = (large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low).distinct().checkpoint())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is the smallest node reachable.

    Every node is first hung from its smallest neighbour, if that is smaller.  Only
    nodes that this leaves apart from others of their component are compared in
    rounds: those that share a larger neighbour, and those between a smaller and a
    larger one.  So the many components that are stars from the start, such as
    single pairs, are shuffled once.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).checkpoint())
    hung = (pairs.select(F.col("u").alias("node"), F.col("v").alias("low"), F.lit(False).alias("inner"))
            .union(pairs.select("v", "v", F.lit(True)))
            .groupBy("node").agg(F.min("low").alias("low"), F.max("inner").alias("inner")).checkpoint())
    below = hung.where("low < node")
    apart = (pairs.join(below.select(F.col("node").alias("u"), "low"), "u").where("v > low").select("v", "low")
             .union(below.where("inner").select("node", "low")).toDF("u", "v").distinct().checkpoint())
    smallest = _contracted(apart).select(F.col("u").alias("low"), F.col("v").alias("component"))
    return hung.join(smallest, "low", "left").select("node", F.coalesce("component", "low").alias("component"))
