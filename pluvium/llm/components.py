"""Connected components of a graph given as a table of edges, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvium.runtime import write_and_read


def _point_to_least(edges: DataFrame, to_larger: bool) -> DataFrame:
    """One star step: tie the neighbours of each node to the least node around it.

    The large-star step moves the larger neighbours of every node, the
    small-star step the smaller ones and the node itself.
    """
    both = edges.select("a", "b")
    if to_larger:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = both.join(least, "a")
    if to_larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Component of every node in ``edges`` (a, b): columns node and root, the component's least node.

    Alternates large-star and small-star steps until every node points
    straight at its root; the number of rounds grows with the logarithm of
    the component's size. Each round is written under ``folder``, which must
    be new, so a lost executor repeats one round at most. Loops and repeated
    edges do no harm; a component's least node appears too.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, seen, step = write_and_read(edges, f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
        edges = write_and_read(_point_to_least(_point_to_least(edges, True), False), f"{folder}/{step}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
