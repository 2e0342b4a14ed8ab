"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.session import checkpoint_dir


def _pull(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Points neighbours of each node at the smallest id among the node and its
    neighbours: the larger ones, or the smaller ones and the node itself."""
    if smaller_only:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        ends = links.union(links.select("b", "a"))
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = ends.join(least, "a")
    if smaller_only:
        pulled = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    else:
        pulled = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return pulled.where("a != b")


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link to a smaller one at most, which has none."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 OR up = 1 AND down = 1").isEmpty()


def component_labels(links: DataFrame) -> DataFrame:
    """id and component_id, the smallest id reachable, for each id in ``links``
    (a, b: long, in either order; repeats and loops do no harm).

    Links are pulled towards the smallest ids until each component is a star.
    That takes a number of turns that grows with the logarithm of the longest
    path; each is cut off by a checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while not _settled(now := now.checkpoint()):
        now = _pull(_pull(now, smaller_only=False), smaller_only=True).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
