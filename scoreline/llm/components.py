"""Connected components of a link table, by repeated hooking of every node to its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.shared import discard, written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of links ``(a, b)``.

    Each round first hangs the larger neighbours of a node, then the smaller ones, on the
    smallest of them, until the table is one star per component. Neighbours are only reduced
    to their minimum, never gathered, so a node with very many links is no obstacle. Rounds
    are written tables; their number grows with the logarithm of the longest path.
    """
    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while (new := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = new
        both = now.union(now.select("b", "a"))
        hung = _hang(both, F.col("b") > F.col("a")).where("a <> b")
        before, now = now, written(_hang(hung, F.lit(True)).where("a <> b").distinct(), "links")
        discard(before)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b"), F.col("b")).distinct())


def _hang(links: DataFrame, which) -> DataFrame:
    """Link chosen neighbours of each node, and the node itself, to the smallest of them all."""
    least = links.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.where(which).join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("n", "least")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
