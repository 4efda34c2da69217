"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.session import materialize_as_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given edges between ``left`` and ``right``.

    Each component is labelled with one of its node IDs. In each iteration, every node takes the label with the lowest
    hash among itself and its neighbours, and nodes with the same label are contracted (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Hashing makes even long chains shrink geometrically. High-degree
    nodes are not a bottleneck: minima are partially aggregated before the shuffle, and both sides of every join are
    materialized tables, so Spark can split skewed partitions.
    """
    edges = materialize_as_table(_distinct_edges(input_edges))
    label_history = []
    while not edges.isEmpty():
        candidates = edges.select(
            F.explode(F.array("left", "right")).alias("node"), "left"
        )
        labels = materialize_as_table(
            candidates.groupBy("node").agg(
                F.min_by("left", F.xxhash64("left")).alias("name")
            )
        )
        label_history.append(labels)
        edges = materialize_as_table(
            _distinct_edges(
                _relabel_nodes(_relabel_nodes(edges, "left", labels), "right", labels)
            )
        )

    if not label_history:
        return edges.toDF("node", "component")
    # Resolve labels in reverse order so that each join is only as large as the graph at that iteration.
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        final_labels = _relabel_nodes(labels, "name", final_labels)
    return final_labels.select("node", F.col("name").alias("component"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, drop self-loops and put the endpoint with the lower hash in ``left``."""
    is_ordered = F.xxhash64("left") < F.xxhash64("right")
    endpoints = F.when(is_ordered, F.array("left", "right")).otherwise(
        F.array("right", "left")
    )
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select(endpoints[0].alias("left"), endpoints[1].alias("right"))
        .distinct()
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined_df = df.join(
        labels.select(F.col("node").alias(node_col), F.col("name").alias("new_name")),
        node_col,
        "left",
    )
    return joined_df.withColumn(node_col, F.coalesce("new_name", node_col)).drop(
        "new_name"
    )
