"""Connected components of a graph of links, on Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of its component, which is the component's name.

    ``links`` holds pairs of ids in its first two columns.  Each round hangs all
    neighbours of a node on the smallest of them, first the larger ones, then
    the smaller ones; the number of rounds grows with the logarithm of the
    longest chain.  Nothing but one row of counts reaches the driver.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = pinned(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _summary(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        edges = pinned(
            hung.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least).distinct())
        before, state = state, _summary(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
