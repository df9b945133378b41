"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeeper import runtime


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``upward`` takes the neighbours above the node, else those below it and the node itself. The least one is found
    by an aggregate and joined back, so a node with very many neighbours is no larger a task than others.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(least, "a")
    if upward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return joined.select("a", "b", "least").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The least node that each node with an edge can reach: ``node``, ``component``.

    ``edges`` has integer columns ``a`` and ``b``. Each round links nodes to the least of their neighbours and writes
    the result to ``folder``; the number of rounds grows with the logarithm of the longest chain.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = runtime.materialize(edges, f"{folder}/edges")
    nth, before = 0, None
    while True:
        edges = runtime.materialize(_to_least(_to_least(edges, True), False), f"{folder}/components-{nth}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        nth, before = nth + 1, state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
