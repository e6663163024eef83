"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of ``edges`` (``a``, ``b``).

    Each round links every node to the smallest of its neighbours, first for the
    larger neighbours and then for the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the graph's size.  Loops and
    repeated edges do no harm; edges with a null are ignored.  A node whose only
    edges are loops is missing.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = _written(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        near = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = _written(near.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, with their number and a checksum that tells one set of edges from another."""
    edges = cut_lineage(edges)
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
