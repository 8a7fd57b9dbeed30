"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    it sees.  Chains shorten by a factor each round, so long ones need few rounds.  The links
    of a round are checkpointed to shared storage, which keeps plans short.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
    leaves = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return leaves.union(leaves.select("root", "root")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64(F.least("a", "b"), F.greatest("a", "b")))).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger, or the smaller, neighbours of every node to the smallest node near it."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    seen = down.union(down.select("other", "node")) if larger else down
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    met = seen.join(least.select("node", F.least("node", "least").alias("least")), "node")
    if larger:
        moved = met.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()
