"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starvault.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Each round a node takes the smallest label among its neighbours and then that label's own
    label, so the rounds grow with the logarithm of a chain's length. No node's links are
    gathered in one place.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links", 2 * links.count())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels", both.count())
    nodes = labels.count()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("next"))
        own = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = saved(lower.join(own, "next", "left").select("node", F.least("next", "further").alias("component"), (F.least("next", "further") < F.col("component")).alias("moved")), "labels", nodes)
        labels = moved.select("node", "component")
        if not moved.where("moved").limit(1).count():
            return labels
