"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (node, component), where
    component is the smallest node reachable.

    ``links`` has two columns of node ids; order and repeats do not matter.
    Every round points each node, and each node it is linked to, at the
    smallest node among them, so that chains shrink by a factor per round and
    all links end up as stars around the smallest node.  A node with very many
    links is aggregated before the shuffle and joined many-to-one.  Links to
    itself and links with a null end say nothing and are ignored, so a node
    that has no other links is left out.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")) \
        .where("node > low").distinct()
    pairs = written(pairs, "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        # Larger neighbours of a node move to the smallest node in its reach.
        large = pairs.select(F.col("low").alias("node"), F.col("node").alias("up")).join(lowest, "node") \
            .select(F.col("up").alias("node"), F.col("least").alias("low"))
        # Then a node and its smaller neighbours do the same.
        large = large.where("node > low").distinct()
        smallest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(smallest, "node")
        moved = small.select(F.col("low").alias("node"), F.col("least").alias("low")) \
            .unionByName(smallest.select("node", F.col("least").alias("low"))) \
            .where("node > low").distinct()
        moved = written(moved, "links")
        # Stars: no node is both above one node and below another, and each
        # node has one lower neighbour.
        centres = moved.select(F.col("low").alias("node")).distinct()
        unfinished = moved.groupBy("node").count().where("count > 1").select("node") \
            .unionByName(moved.join(centres, "node", "left_semi").select("node"))
        if unfinished.isEmpty():
            return moved.select("node", F.col("low").alias("component")) \
                .unionByName(centres.select("node", F.col("node").alias("component")))
        pairs = moved
