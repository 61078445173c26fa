"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import Scratch


def _towards_minimum(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id among them and the node."""
    if not smaller_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(scratch: Scratch, edges: DataFrame, label: str = "links") -> DataFrame:
    """(node, component) of every node that has an edge to another; component is the smallest id.

    ``edges`` has two long columns ``a`` and ``b`` in any order and with any
    repeats. Every round links the neighbours of a node to their minimum, first
    the larger ones, then the smaller ones (alternating large and small stars),
    until the stars no longer change. A hub's neighbours are reduced by a
    partial minimum and joined back, which adaptive execution splits; each
    round is a stored table.
    """
    current = scratch.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .where("a <> b").distinct(), f"{label}-0")
    seen, turn = None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen, turn = state, turn + 1
        large = _towards_minimum(current, smaller_only=False)
        following = scratch.save(_towards_minimum(large, smaller_only=True), f"{label}-{turn}")
        scratch.drop(f"{label}-{turn - 1}")
        current = following
