"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridelake.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that ``links`` names.

    Each step gives a node the smallest component among its neighbours' and then
    that component's own, so chains shorten by half or more per step. Links and
    labels stay distributed; a node with very many links costs no more than its
    rows, as smallest values are combined before they are shuffled.
    """
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    ends = stored(ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = stored(ends.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("component")))
    while True:
        of = labels.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        near = ends.join(of, "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "theirs").alias("component")
        )
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        step = stored(lowered.join(roots, "component").select("node", "before", F.least("component", "root").alias("component")))
        labels = step.select("node", "component")
        if step.where(F.col("before") != F.col("component")).isEmpty():
            return labels
