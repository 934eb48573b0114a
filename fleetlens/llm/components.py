"""Connected components of an undirected graph by alternating stars.

Each round replaces the neighbours of a node by edges to the smallest of them:
first for the larger neighbours, then for the smaller ones. The edges shrink
towards one star per component. Every step is a grouped minimum and a join, so
no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step. ``hi`` is above ``lo`` in every edge."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("hi"), F.least("least", "node").alias("lo"))
        .distinct()
    )
    root = large.groupBy("hi").agg(F.min("lo").alias("root"))
    small = large.join(root, "hi").where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return small.unionByName(root.select("hi", F.col("root").alias("lo"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that an edge joins to another one;
    ``component`` is the smallest node that it reaches. Edges with a null end
    and edges from a node to itself join nothing."""
    current = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct(),
        "edges",
    )
    state = _state(current)
    while state[0]:
        current = stored(_round(current), "edges")
        before, state = state, _state(current)
        if state == before:
            break
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return members.unionByName(roots)
