"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b) and the smallest node that each one can reach.

    Every node takes the smallest label among its neighbours, then the label of its
    label, until nothing changes.  Labels halve their distance each time, so the number
    of steps grows with the logarithm of the longest chain.  Returns node and label.
    """
    edges = stored(
        links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links"
    )
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")),
        "component-labels",
    )
    while True:
        near = (
            edges.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("at"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, F.col("node") == F.col("at")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("next")
        )
        far = labels.select(F.col("node").alias("of"), F.col("label").alias("far"))
        moved = stored(
            lower.join(far, F.col("next") == F.col("of"), "left").select(
                "node", "old", F.least("next", "far").alias("label")
            ),
            "component-labels",
        )
        labels = moved.select("node", "label")
        if moved.where(F.col("old") != F.col("label")).isEmpty():
            return labels
