"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seaclim.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges(a, b)``, as ``(node, component)``.

    Large-star and small-star steps alternate until nothing changes: each step
    hangs a node's neighbours below the smallest of them, so that every component
    becomes a star around its smallest node in a logarithmic number of rounds.
    A step is a minimum per node and a join; no component is gathered anywhere.
    Nodes whose only edge leads to themselves are left out.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        seen = Observation()
        edges = stored(small.observe(seen, F.count("*").alias("n"),
                                     F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("of")), "components")
        if seen.get == before:
            break
        before = seen.get
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
