"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.tables import store


def components(links: DataFrame) -> DataFrame:
    """(node, label): every node of ``links`` (a, b) with its component's smallest node.

    Each round gives a node the smallest label next to it and then its label's own
    label, so chains shorten by half.  Labels are stored between rounds.
    """
    edges = store(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = store(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels"
    )
    while True:
        near = (
            edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        lower = store(
            labels.join(near, "node").select(
                "node", F.least("label", "near").alias("label"), (F.col("near") < F.col("label")).alias("moved")
            ),
            "labels",
        )
        if not lower.filter("moved").limit(1).count():
            return lower.select("node", "label")
        parents = lower.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labels = store(lower.join(parents, "label").select("node", F.col("parent").alias("label")), "labels")
