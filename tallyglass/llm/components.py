"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyglass.llm.arrays import columns_to_numpy, mix64
from tallyglass.llm.corpus import broadcast_or_salted_join
from tallyglass.workspace import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized DataFrame mapping each ``node`` to its ``component``, the smallest connected node id.

    ``edges`` has two integer columns. Each iteration range-partitions the edges into bounded chunks, which also
    splits up the edges of high-degree nodes, and each task contracts its local components. Nodes get new random
    ranks in each iteration, so the graph shrinks by a constant factor even if it is one long path (Bögeholz,
    Brand and Todor, 2020). Nodes with only self-loops are excluded.
    """
    return _compute_components(edges.toDF("one", "other"), edges_per_task, step=1)


def _compute_components(edges: DataFrame, edges_per_task: int, step: int) -> DataFrame:
    normalized = edges.filter("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    edges, metrics = materialize_with_metrics(
        normalized.distinct(), materialize, count=count("*")
    )
    if metrics["count"] <= edges_per_task:
        roots = _contract_edges(edges.coalesce(1), edges_per_task, shuffle=None)
        return materialize(roots.selectExpr("node", "root AS component"))

    symmetric_edges = edges.union(edges.select("other", "one"))
    partitioned = symmetric_edges.repartitionByRange(
        math.ceil(2 * metrics["count"] / edges_per_task), "one", "other"
    )
    local_roots = materialize(
        _contract_edges(
            partitioned.sortWithinPartitions("one", "other"),
            edges_per_task,
            shuffle=step,
        )
    )
    parents = materialize(
        local_roots.filter("is_home").groupBy("node").agg(F.min("root").alias("home"))
    )
    contracted_edges = broadcast_or_salted_join(
        local_roots, parents, ["node"]
    ).selectExpr("root AS one", "home AS other")
    parent_components = _compute_components(
        contracted_edges, edges_per_task, step + 1
    ).withColumnRenamed("node", "home")
    labels = materialize(
        broadcast_or_salted_join(parents, parent_components, ["home"]).selectExpr(
            "node", "ifnull(component, home) AS label"
        )
    )
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return materialize(
        broadcast_or_salted_join(labels, component_ids, ["label"]).select(
            "node", "component"
        )
    )


def _contract_edges(
    edges: DataFrame, edges_per_task: int, shuffle: int | None
) -> DataFrame:
    """Find each node's root within each bounded chunk of edges. ``is_home`` marks the chunk's source nodes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, edges_per_task):
            endpoints = np.concatenate(columns_to_numpy(table, "one", "other")).astype(
                np.int64
            )
            ranks = (
                endpoints
                if shuffle is None
                else mix64(mix64(endpoints) + np.uint64(shuffle))
            )
            _, first_indices, local_ids = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes, (src, dst) = endpoints[first_indices], np.split(local_ids, 2)
            is_source = np.bincount(src, minlength=len(nodes)) > 0
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[find_local_roots(len(nodes), src, dst)],
                    "is_home": is_source,
                }
            )

    return edges.mapInArrow(
        contract_partition, "node bigint, root bigint, is_home boolean"
    )


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
