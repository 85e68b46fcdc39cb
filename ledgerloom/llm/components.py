"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import store


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with ``low``, the smallest of ``u`` and its neighbours."""
    lows = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(lows, "u")


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges: equal before and after a round that changes nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``(node, root)``.

    ``links`` has two columns of nodes; direction and repeats don't matter, links of a
    node to itself are ignored. Each round hangs nodes on the smallest node next to
    them (alternating large-star and small-star steps), which turns any component into
    a star in a number of rounds that grows with the logarithm of its size. Minima are
    combined before the shuffle, so a node with very many links is no hot spot. The
    links of each round are stored, which keeps the plan short and survives the loss of
    an executor.
    """
    a, b = links.columns
    edges = store(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        large = _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = large.where("u <> v").distinct()
        small = _lowest_neighbour(down)
        edges = store(
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(small.select("u", "low")).where("u <> v").distinct()
        )
        state = _state(edges)
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
