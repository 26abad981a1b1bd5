"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quantlake.llm.tables import materialised


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b), a component being named after its smallest id.

    Alternates two steps until nothing changes: every vertex hands its larger
    neighbours, then its smaller ones, to the smallest of its neighbourhood.
    The number of rounds grows with the logarithm of the graph's size, and no
    step gathers a vertex's neighbours in one place.
    """
    edges = materialised(_downwards(links.select("a", "b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        larger = both.join(least, F.col("a") == F.col("u")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _downwards(larger)
        smallest = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        moved = larger.join(smallest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = materialised(_downwards(moved.union(smallest.select("u", "m"))))
        if _digest(new) == _digest(edges):
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        edges = new


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id; those of an id with itself go."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    value = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(value), F.sum(value.cast("decimal(38,0)"))).first())
