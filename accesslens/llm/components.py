"""Connected components of a graph that is held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from accesslens.llm.common import spread_join, staged


def _to_least(edges: DataFrame) -> DataFrame:
    """Add the least neighbour of ``a`` (itself included) to every edge, as ``m``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("rows"))
    return spread_join(edges, least.withColumn("m", F.least("a", "m")), "a", "rows")


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` (long). Returns ``node, component``, a
    row for each node that has a link to another one. Every round hangs the
    larger neighbours of a node on its least neighbour, then the smaller ones,
    until all trees are stars; the rounds needed grow with the logarithm of the
    longest path. The edges are stored after each round.
    """
    edges, before = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                           "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        hung = _to_least(large)
        edges = staged(hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(hung.select("a", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
