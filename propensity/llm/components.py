"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.storage import checkpoint


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs the neighbours of every node on the smallest node known near it."""
    near = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    least = near.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    moved = near.join(least, "high")
    if both_ways:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Large-star and small-star steps alternate until nothing moves, which takes
    a number of rounds that grows with the logarithm of the longest path. Every
    round is checkpointed in the shared folder. Links from a node to itself or
    with a null end count for nothing; an empty table gives an empty result.
    """
    links = checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = checkpoint(_stars(_stars(links, True), False))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
