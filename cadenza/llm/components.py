"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import stored

LINKS_PER_TASK = 1 << 15


def _contract(links: DataFrame, level: int) -> DataFrame:
    """(node, root): nodes share a root exactly if links join them.

    Every node moves to the neighbour, or itself, that comes first in a pseudorandom order, and links
    are drawn again between the places moved to. Each level removes a fixed share of the nodes on
    average, whatever the shape of the graph. The fewer links, the fewer tasks: else the last levels
    would mostly start tasks that have nothing to do.
    """
    tasks = 1 + links.count() // LINKS_PER_TASK

    def rank(column: str) -> F.Column:
        return F.struct(F.xxhash64(column, F.lit(level)).alias("rank"), F.col(column).alias("node"))

    both = links.union(links.select("b", "a"))
    moved = stored(both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
        F.col("a").alias("node"), F.least(rank("a"), F.col("best")).node.alias("root")).coalesce(tasks),
        "moved")
    left = moved.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = moved.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    rest = stored(links.join(left, "a").join(right, "b").where("root_a != root_b").select(
        F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
        .distinct().coalesce(tasks), "links")
    if rest.isEmpty():
        return moved
    upper = _contract(rest, level + 1).select(
        F.col("node").alias("root"), F.col("root").alias("upper"))
    return stored(moved.join(upper, "root", "left").select(
        "node", F.coalesce("upper", "root").alias("root")).coalesce(tasks), "moved")


def components(links: DataFrame) -> DataFrame:
    """(node, component): for each node that has links, the smallest node it is connected with.

    ``links`` has two columns of whole numbers; repeated links and both directions may occur.
    """
    links = stored(links.toDF("a", "b").where("a != b").distinct(), "links")
    roots = _contract(links, 0)
    least = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "least")
    return roots.join(least, "root").select("node", "component")
