"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored


def join_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after joining all components that ``links`` (``a``, ``b``) connect.

    ``labels`` has every ``node`` with its component's ``root``, the smallest node in it.
    In each pass every root that a link ties to smaller ones moves under the smallest.
    Chains of moves are followed to their end in steps of doubling length, and links
    within one component drop out.
    """
    links = links.select("a", "b")
    while True:
        root = lambda end: labels.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        links = stored(
            links.join(root("a"), "a").join(root("b"), "b").where("root_a <> root_b")
            .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct(),
            "component-links")
        if links.isEmpty():
            return labels
        moves = stored(links.groupBy("a").agg(F.min("b").alias("b")), "component-moves")
        onward = moves.select(F.col("a").alias("b"), F.col("b").alias("c"))
        while not moves.join(onward, "b", "left_semi").isEmpty():
            moves = stored(moves.join(onward, "b", "left").select("a", F.coalesce("c", "b").alias("b")), "component-moves")
            onward = moves.select(F.col("a").alias("b"), F.col("b").alias("c"))
        moved = moves.select(F.col("a").alias("root"), F.col("b").alias("moved"))
        labels = stored(labels.join(moved, "root", "left").select("node", F.coalesce("moved", "root").alias("root")),
                        "component-labels")
