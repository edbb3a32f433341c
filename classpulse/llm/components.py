"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.common import written


def _minima(edges: DataFrame) -> DataFrame:
    """Join each row (u, v) with the least node next to u, itself included."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a long, b long) to the least node it is connected with.

    Large-star and small-star steps alternate until the edges stay the same;
    every step is a grouped minimum and a join, so that no node's neighbours
    are gathered in one place.  Each round is written out.  Nodes without an
    edge to another node are not returned.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = written(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _minima(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _minima(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))
        )
        edges = written(small.where("u != v").distinct(), "components")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
