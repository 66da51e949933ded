"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, of every id in ``a`` or ``b``.

    Each round hangs every id's larger neighbours, then its smaller ones, on the
    smallest neighbour. Paths at least halve, so long chains take few rounds;
    every round is one written table. Edges of an id with itself are allowed.
    """
    def star(pairs: DataFrame) -> DataFrame:
        """Hang the neighbours ``b`` of each ``a``, and ``a``, on the smallest of them all."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        return pairs.join(least, "a")

    edges = materialize(edges.select("a", "b").where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        hung = star(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = star(hung)
        hung = (small.select("b", "root").union(small.select("a", "root")).toDF("a", "b")
                .where("a <> b").distinct())
        edges = materialize(hung, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots.select("b", "b"))
        before = now
