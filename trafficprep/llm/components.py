"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.session import stage


def _least(edges: DataFrame) -> DataFrame:
    """For each node u of (u, v) edges, the least of itself and its neighbours.

    It is written first, so that the join with it can split a node with very many edges.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return stage(low, "component-minima")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where("v > u").join(_least(both), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    low = _least(edges)
    return (
        edges.join(low, "u")
        .where("v <> low")
        .select(F.col("v").alias("u"), F.col("low").alias("v"))
        .unionByName(low.select("u", F.col("low").alias("v")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge table with its component's least node.

    ``edges`` has two columns of one orderable type; direction, repeats, self-loops and
    nulls don't matter. Returns ``node, component`` for nodes with a link to another node;
    the others are components of their own. Every round writes its edges to the shared
    scratch folder, so a lost executor costs one round's work at most. A node with very many
    neighbours is handled by partial minima and joins, never in one task. The number of
    rounds grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    now = stage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "component-edges",
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        now = stage(_small_star(_large_star(now).distinct()).distinct(), "component-edges")
