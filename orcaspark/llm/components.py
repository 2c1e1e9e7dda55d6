"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orcaspark.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round points every node at its smallest neighbour and redraws the edges between those, so
    the graph shrinks until no edge is left. Only sums and minima are grouped by node, so a node
    with very many edges is combined inside each task first. Edges with a null end are ignored.
    """
    edges = checkpointed(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        if labels is None:
            labels = step.select("node", F.col("next").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "next")
            labels = checkpointed(
                labels.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            )
        a, b = step.toDF("a", "na"), step.toDF("b", "nb")
        edges = checkpointed(
            edges.join(a, "a")
            .join(b, "b")
            .filter("na <> nb")
            .select(F.greatest("na", "nb").alias("a"), F.least("na", "nb").alias("b"))
            .distinct()
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
