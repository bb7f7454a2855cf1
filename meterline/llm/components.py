"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.store import materialize, shuffled_join


def _min_of_neighbours(links: DataFrame, own: DataFrame) -> DataFrame:
    """(u, v, low): low is the least node among u and its v in ``own``."""
    lows = own.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return shuffled_join(links, lows, "u")


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of distinct edges; equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of any ordered
    type); root is the least node of the component.

    Alternates two steps: every node hands its larger neighbours to its least
    neighbour, then its smaller ones.  Both keep the components and turn each
    into a star in a few rounds.  Every round is written out, so lineage stays
    short; joins on a node with very many neighbours can be split.
    """
    a, b = links.columns[:2]
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "edges")
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_min_of_neighbours(both, both).where("v > u and v <> low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        # A node keeps its link to a smaller neighbour only through the step above.
        large = materialize(large, "large-star")
        small = _min_of_neighbours(large, large)
        small = (small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(small.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        after = materialize(small, "small-star")
        now = _fingerprint(after)
        edges = after
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
