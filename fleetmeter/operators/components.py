"""Connected components of a graph given as a table of links.

Every round joins each node to its smallest neighbour, follows these choices to their
end by repeated doubling, and merges what ended in the same place into one node.
Chains of any length are followed to the end, in a number of rounds that grows with the
logarithm of the graph. Each step is written to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.sources.work import stored


def _followed(parent: DataFrame) -> DataFrame:
    """Replace each node's parent by what lies four steps up, until nothing changes."""
    while True:
        up = parent
        for _ in range(2):
            above = up.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            up = up.join(above, "parent").select("node", F.col("next").alias("parent"))
        old = parent.select("node", F.col("parent").alias("old"))
        parent = stored(up.join(old, "node").select("node", "parent", (F.col("old") != F.col("parent")).alias("moved")), "parents")
        if parent.where("moved").isEmpty():
            return parent.select("node", "parent")
        parent = parent.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns a, b).

    Links have no direction; repeated links and links of a node with itself are fine.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "edges")
    component = edges.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    edges = edges.where("a != b")
    while not edges.isEmpty():
        smallest = edges.groupBy("a").agg(F.min("b").alias("b"))
        parent = _followed(smallest.select(F.col("a").alias("node"), F.least("a", "b").alias("parent")))
        new = parent.select(F.col("node").alias("component"), "parent")
        component = stored(component.join(new, "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")), "components")
        end = lambda c: parent.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_end"))
        edges = stored(edges.join(end("a"), "a").join(end("b"), "b").select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))
                       .where("a != b").distinct(), "edges")
    return component
