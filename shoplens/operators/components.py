"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Every round hangs a node and its smaller neighbours under the least of them,
    then replaces each parent by the parent's parent, so long paths shrink by half.
    Hubs are aggregated before they are shuffled, and each step is checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        least = current.groupBy("a").agg(F.min("b").alias("least"))
        hung = (
            current.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        parents = hung.groupBy("a").agg(F.min("b").alias("parent"), (F.max("b") > F.min("b")).alias("torn"))
        raised = hung.join(parents.select(F.col("a").alias("b"), "parent"), "b", "left").checkpoint()
        if not raised.where("parent is not null").head(1) and not parents.where("torn").head(1):
            break
        current = raised.select("a", F.coalesce("parent", "b").alias("b")).distinct()
    roots = hung.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
