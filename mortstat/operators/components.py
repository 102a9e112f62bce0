"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """id, label: the smallest id that links (a, b) lead to, for every id that has a link.

    Every round takes the smallest label among the neighbours, and then that label's own
    label, so rounds grow with the logarithm of the longest chain.
    """
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")).checkpoint()
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", "label", F.least("label", "near").alias("lower"))
        roots = labels.select(F.col("id").alias("lower"), F.col("label").alias("root"))
        moved = lower.join(roots, "lower").select("id", F.least("lower", "root").alias("label"), (F.least("lower", "root") < F.col("label")).alias("moved"))
        moved = moved.checkpoint()
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels
