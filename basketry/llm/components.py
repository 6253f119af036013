"""Connected components of links that lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every linked node.

    Every node points to its smallest neighbour, or to that neighbour's own choice; links are
    then drawn between the nodes pointed to, until none is left.  Each round is a combined
    minimum and plain joins of narrow rows, so a node with very many links is split between
    tasks like any skewed key.  Links of a node to itself and null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        chosen = (edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
                  .select("node", F.least("node", "other").alias("parent"))).checkpoint()
        after = chosen.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        step = chosen.join(after, "parent").select("node", F.col("next").alias("parent")).checkpoint()
        if first:
            labels, first = step.withColumnRenamed("parent", "component"), False
        else:
            moved = step.select(F.col("node").alias("component"), "parent")
            labels = (labels.join(moved, "component", "left")
                      .select("node", F.coalesce("parent", "component").alias("component")))
        edges = (edges.join(step.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
                 .where("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b"))
                 .distinct().checkpoint())
    return labels.checkpoint()
