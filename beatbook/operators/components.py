"""Compute connected components by repeated graph contraction.

Each task contracts its partition of the edges to star graphs. Nodes that appear in multiple partitions
link those stars, forming a smaller graph that is contracted recursively.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from beatbook.operators.skew import GrowingLookup, Lookup
from beatbook.settings import EDGES_PER_TASK
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by its smallest node."""
    return _find_components(edges.select("a", "b"), depth=0)


def _find_components(edges: DataFrame, depth: int) -> DataFrame:
    edges, n_edges = checkpoint_and_measure(edges, "count(*)")
    n_partitions = max(1, math.ceil(n_edges / EDGES_PER_TASK.of(edges.sparkSession)))
    stars = checkpoint(_local_components(_partition_edges(edges, n_partitions, depth)))
    if n_partitions == 1:
        return stars

    # A node has at most one row per partition in `stars`, so none of these steps can be skewed.
    labels = GrowingLookup(
        stars.groupBy("node").agg(F.min("component").alias("label")), ["node"]
    )
    star_links = (
        stars.join(labels.table.hint("merge"), "node")
        .selectExpr("component AS node", "label AS a")
        .distinct()
    )
    contracted_edges = (
        labels.join(star_links, "inner")
        .where("a <> label")
        .selectExpr("least(a, label) AS a", "greatest(a, label) AS b")
        .distinct()
    )
    merged = _find_components(contracted_edges, depth + 1).withColumnRenamed(
        "node", "label"
    )
    relabelled = GrowingLookup(merged, ["label"]).join(labels.table)
    return relabelled.selectExpr("node", "coalesce(component, label) AS component")


def _partition_edges(edges: DataFrame, n_partitions: int, depth: int) -> DataFrame:
    """Partition edges by one endpoint, so that edges sharing that endpoint can be contracted together.

    The endpoint is chosen by a hash salted with the depth, which shortens every path by a constant
    factor per pass. Edges of a hub node that would overload its partition use their other endpoint.
    """
    if n_partitions == 1:
        return edges.coalesce(1)
    a_hashes_lower = f"xxhash64({depth}, a) < xxhash64({depth}, b)"
    directed = edges.selectExpr(
        f"IF({a_hashes_lower}, a, b) AS a", f"IF({a_hashes_lower}, b, a) AS b"
    )
    hubs = (
        directed.groupBy("a")
        .count()
        .where(f"count > {EDGES_PER_TASK.of(edges.sparkSession)}")
    )
    flagged = Lookup(hubs, ["a"]).join(directed)
    return flagged.repartition(
        n_partitions, expr(f"xxhash64(IF(count IS NULL, a, b), {depth})")
    ).select("a", "b")


def _local_components(edges: DataFrame) -> DataFrame:
    """Compute connected components independently within each partition."""

    # Nested so that it is pickled by value and executors need not have this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in batches]
        )
        nodes = pc.unique(endpoints).sort()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        parent = np.arange(len(nodes))
        while (unmerged := parent[a] != parent[b]).any():
            a, b = parent[a[unmerged]], parent[b[unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "component"])

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(
        contract_partition, f"node {node_type}, component {node_type}"
    )
