"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable, itself included.  Each round
    hangs every node's larger neighbours on its smallest one, then every
    node's smaller neighbours on the smallest of them, until the links are
    stars around the component minima.  Long chains shrink by a factor each
    round, so rounds grow with the logarithm of the longest path.  Links with
    a null end are ignored.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(lowest, "a")
        smaller = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = materialize(smaller.union(lowest).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and an order-free hash of them, to tell when nothing changes."""
    key = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(key.cast("decimal(20,0)"))).first())
