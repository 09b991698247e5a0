"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.sources.tables import checkpoint_root


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Each node of the undirected edges (a, b) with its component's smallest node, as (node, root).

    Every round links all larger neighbours of a node to its smallest one and
    then all smaller ones, which shortens paths until every component is a star. A
    node's smallest neighbour is found by partial aggregation, so a node with
    very many edges needs no large task. Nulls and loops don't count.

    The edges are stored first. Tasks may choose other edges for the same components each
    time they run, and rounds that saw different choices would lose nodes.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    for _ in range(most_rounds):
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        seen = found
    raise RuntimeError(f"components are still growing after {most_rounds} rounds")
