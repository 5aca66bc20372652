"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on each node's least neighbour: the larger ones, or the others and the node itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = both.join(least, "a")
    if larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return (hung.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (long columns a and b) with ``root``, the least node it is linked to.

    Large-star and small-star steps alternate until nothing changes, which takes
    a number of rounds logarithmic in the size of a component.  A node's least
    neighbour is aggregated before it is joined back, and a node with very many
    neighbours is spread by skew handling of the join.  Links of a node to itself,
    repeated ones and those with a null end change nothing.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if tuple(now) == mark or not now[0]:
            break
        mark = tuple(now)
        edges = (_stars(_stars(edges, larger=True).where("a <> b").distinct(), larger=False)
                 .where("a <> b").distinct().checkpoint())
    return (edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
