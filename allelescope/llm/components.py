"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelescope.llm.saved import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the least of them and itself: the larger
    neighbours, or the smaller ones and the node."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = edges.where("b > a") if larger else edges
    out = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def contracted(edges: DataFrame) -> DataFrame:
    """Edges a, b (a > b) that connect the same nodes over fewer steps, saved: one round of a
    large and a small star. `edges`: a, b, in any direction; repeats and loops do no harm."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return saved(_star(_star(edges, larger=True), larger=False), "components")


def rough_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, a node that it is connected with, for the nodes a of `contracted`
    edges. Parts of one component may still have different names."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the least node that it is connected with, for all nodes but
    those least ones. `edges`: a, b, in any direction; repeats and loops do no harm.

    Rounds of stars go on until nothing changes, which takes about log n of them."""
    state = None
    while True:
        edges = contracted(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
