"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.sources.store import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes. First each node links its larger neighbours to the smallest node in
    reach, then its smaller ones, which turns every component into a star in a number of rounds that grows with the
    logarithm of its size. Neighbours are never gathered: each step is one minimum per node and one join, so a node
    with very many links is spread over tasks. Every round is written to the shared folder, which keeps the plan
    short and survives lost executors. Links with a null end are left out; a node linked only to itself is its own
    component.
    """
    ends = links.select(F.col(f"`{a}`").alias("a"), F.col(f"`{b}`").alias("b")).dropna()
    high_low = lambda df: df.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    now = materialize(high_low(ends).distinct(), "links")
    nodes = now.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    state = None
    while (after := _state(now)) != state:
        state = after
        both = now.where("high != low").select("high", "low").union(now.where("high != low").select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("least").alias("low"))
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x")
        )
        now = materialize(small.select("x.*").where("high != low").distinct(), "links")
    named = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links that join two nodes."""
    real = links.where("high != low")
    return tuple(real.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).collect()[0])
