"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.kernels.graph import label_partition
from fieldbook.operators.skew import lookup
from fieldbook.sources.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the bigint edges (`a`, `b`) with the smallest node in its `component`.

    Each task contracts the edges of one range partition. Conflicting labels for a node become the
    edges of a smaller graph, which is solved recursively. That graph never contains a component's
    largest node, so the recursion terminates, and does so quickly if linked nodes have close ids.
    `edges` is read several times, so callers should materialize it.
    """
    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    partition_labels = materialize_as_parquet(
        symmetric_edges.repartitionByRange("a", "b").mapInArrow(
            label_partition, "node long, root long"
        )
    )
    labels = partition_labels.groupBy("node").agg(F.min("root").alias("component"))
    conflict_edges = materialize_as_parquet(
        lookup(partition_labels, labels, "node", "inner")
        .filter(F.col("root") != F.col("component"))
        .select(F.col("root").alias("a"), F.col("component").alias("b"))
        .distinct()
    )
    if conflict_edges.isEmpty():
        return labels
    merged_labels = connected_components(conflict_edges).toDF("component", "merged")
    return lookup(labels, merged_labels, "component").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
