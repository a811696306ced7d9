"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookguard.sources.io import stage_result


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), "least")
    moved = links.join(least, F.col("a") == F.col("node")).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (a, b), named by its least node: columns node, component.

    Two kinds of step alternate until nothing changes: larger neighbours, then
    smaller ones, are linked to the least node in reach, so every component ends
    as a star.  Chains shorten by a factor each time.  Null ends and self links
    give no edge.  Every step is written to the shared state folder, which keeps
    plans short and survives lost executors.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    links = stage_result(down.where("real").select("a", "b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        links, before = stage_result(_smaller_to_least(_larger_to_least(links).distinct()).distinct(), "links"), now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
