"""Connected components of a graph of ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.staging import staged


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every id in ``edges`` (a, b) that isn't the smallest of its component.

    Every node hangs its larger neighbours, then its smaller ones, on the smallest of them, until nothing changes.
    Only minima per node are gathered, so a node with very many edges costs no more than its edges.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = staged(edges, "edges")
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = staged(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        mark, before = _mark(edges), mark
        if mark == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
