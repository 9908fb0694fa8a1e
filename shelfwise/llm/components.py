"""Connected components of a distributed edge list by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node of its component.

    Each pass hangs a node's neighbours on its smallest neighbour, first over
    larger and then over smaller neighbours, so the edge list shrinks towards
    stars and paths halve in length.  Grouping keeps one minimum per node, so
    a hub with many edges is combined before the shuffle.  Edges from a node
    to itself and edges with a NULL end are ignored.  Returns ``node`` and
    ``component`` for all nodes other than the smallest of each component.
    """
    edges = store(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges",
    )
    seen = _state(edges)
    while seen[0]:
        edges = store(_small_star(_large_star(edges)), "component-edges")
        state = _state(edges)
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (
        both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()
