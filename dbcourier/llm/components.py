"""Connected components of a graph given as an edge table, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbcourier.llm.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's least node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its least neighbour, then every node's smaller neighbours are. Each step is an aggregate
    and a join, so a hub with very many neighbours is never gathered in one place, and the
    number of steps grows with the logarithm of the graph, not with its diameter. Every step
    is a written table, so a lost executor repeats one step at most. It ends when every node
    is either a root or linked to one root only.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select("b", "a")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = stored(small.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether no node of ``links`` (a, b) has two smaller neighbours, or both a smaller and a larger one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")) \
        .union(links.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return ends.agg(F.max(F.col("smaller") + F.col("larger") * F.col("smaller"))).first()[0] in (None, 0, 1)
