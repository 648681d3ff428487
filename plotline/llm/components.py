"""Connected components of a distributed graph, for grouping linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.session import stage


def _pull(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    ``edges`` has rows ``a, b`` with ``a > b``.  Upward, a node hands its larger
    neighbours to the smallest node it knows; otherwise its smaller ones and
    itself.  Alternating both turns every component into a star around its
    smallest node in a logarithmic number of steps.
    """
    seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    # Written first, so that the join below reads two plain shuffles and a node with very many
    # neighbours can be split over several tasks.
    least = stage(seen.groupBy("a").agg(F.min("b").alias("m")), "component-least")
    least = least.withColumn("m", F.least("a", "m"))
    if upward:
        moved = seen.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return stage(moved.where("a != b").distinct(), "component-edges")


def component_ids(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    Directions, repeated edges and loops do not matter; edges with a null end are ignored.
    """
    known = edges.where("a is not null and b is not null and a != b")
    current = stage(
        known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges"
    )
    state = None
    while True:
        # Equal counts and sums of hashes on both sides of a full step: nothing moved any more.
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
        current = _pull(_pull(current, upward=True), upward=False)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
