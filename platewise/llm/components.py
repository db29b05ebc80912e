"""Connected components of a graph with integer node ids.

Each task first contracts its edges to a spanning forest. Alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) then merge the forests in a number of rounds logarithmic in the
component size. High-degree nodes are aggregated before each shuffle and salted in each join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from platewise.operators.joins import Lookup
from platewise.workspace import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an edge list and the minimum id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, roots = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return nodes, nodes[roots]


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], buffer_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract about ``buffer_size`` edges at a time into ``EDGE_SCHEMA`` star forests, preserving connectivity."""

    def build_forest_batch(
        pairs: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        nodes, roots = build_star_forest(*map(np.concatenate, zip(*pairs, strict=True)))
        return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)

    buffer, n_buffered = [], 0
    for pair in (pair for pair in edges if len(pair[0])):
        buffer.append(pair)
        if (n_buffered := n_buffered + len(pair[0])) >= buffer_size:
            yield build_forest_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield build_forest_batch(buffer)


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum id connected to it. Root nodes are omitted.

    ``edges`` must match ``EDGE_SCHEMA`` and contain no nulls. Edge direction is ignored.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (
                (batch["node"].to_numpy(), batch["parent"].to_numpy())
                for batch in batches
            ),
            links_per_task,
        )

    while True:
        edges = materialize(edges)
        forests = materialize(
            edges.coalesce(edges.count() // links_per_task + 1).mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        if _is_star_forest(forests):
            return forests.withColumnRenamed("parent", "component")
        edges = _small_star(materialize(_large_star(forests)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("n_links") > 1)).isEmpty()


def _min_parent_lookup(edges: DataFrame, key: str) -> Lookup:
    return Lookup.computed(
        edges.groupBy(col("node").alias(key)).agg(
            F.min(edges["parent"]).alias("lowest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined = _min_parent_lookup(edges, "parent").attach(edges, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = _min_parent_lookup(edges, "node")
    other_parents = (
        min_parents.attach(edges, "node")
        .filter(col("parent") != col("lowest"))
        .select("parent", "lowest")
    )
    return min_parents.rows.union(other_parents).toDF("node", "parent").distinct()
