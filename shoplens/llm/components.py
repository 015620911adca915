"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.checkpoints import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For each end of a link (a, b): node and the smallest node it can reach, `root`.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then the smaller neighbours too.  Links
    turn into stars around the smallest node in a number of rounds that grows
    with the logarithm of the component's size.  No node's neighbours are ever
    collected: minima are aggregated and joined back.
    """
    stars, before = materialize(links.select("a", "b").where("a != b")), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            return _with_roots(stars)
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (
            both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        stars = materialize(small.union(lowest.select("a", "low")).distinct())


def _with_roots(stars: DataFrame) -> DataFrame:
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(stars.select("b", "b")).distinct()
