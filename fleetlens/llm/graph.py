"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node, then the smaller
    ones, on the smallest neighbour. The number of rounds grows with the
    logarithm of the longest path. A round ends in a checkpoint, so a lost
    executor costs one round at most. Nodes that are roots themselves are
    listed too.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("mix")
        ).first()
        if state == before or not state.n:
            break
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return leaves.union(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node, linked to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least_other"))
    smallest = smallest.select("node", F.least("node", "least_other").alias("root"))
    return both.where("other > node").join(smallest, "node").select(
        F.col("other").alias("high"), F.col("root").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    kept = smallest.select("high", F.col("root").alias("low"))
    return moved.union(kept).where("high <> low").distinct()
