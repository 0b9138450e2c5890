"""Connected components by iterative randomized contraction.

Each iteration splits the edges into partitions of bounded size. Each task finds its local components
and roots them at the node with the lowest random priority. Every node is then mapped to its lowest-priority
root across partitions, and edges between different roots carry over to the next iteration. Redrawing priorities
shrinks any graph, including long chains, by an expected constant factor per iteration (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020), and merging within partitions usually converges much faster.
"""

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tablon.operators.partitioning import scale_task_size
from tablon.scratch import IterationState, materialize

logger = logging.getLogger(__name__)

EDGES_PER_TASK = 1_000_000


def add_component_id(
    df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    component_col: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component_col``, the smallest node ID in the connected component of each row's ``node_col``.

    ``edges_df`` must have non-null bigint columns ``src`` and ``dst``. Edge direction and duplicates are ignored.
    """
    components_df = connected_components(edges_df, edges_per_task).toDF(
        node_col, component_col
    )
    return df.join(components_df, node_col, "left").withColumn(
        component_col, coalesce(component_col, node_col)
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` with an edge to another node to its ``component``, identified by the smallest node ID."""
    edges_per_task = scale_task_size(edges_df.sparkSession, edges_per_task, least=8)
    root_mappings, state = [], IterationState()
    for iteration in itertools.count():
        edges_df = state.store(_normalize_edges(edges_df))
        num_partitions = max(math.ceil(edges_df.count() / edges_per_task), 1)
        logger.info("pass %d merges edges in %d tasks", iteration + 1, num_partitions)
        local_roots_df = _find_local_components(
            edges_df.repartitionByRange(num_partitions, "src", "dst"), iteration
        )
        if num_partitions == 1:
            root_mappings.append(
                materialize(local_roots_df.select("node", col("least").alias("root")))
            )
            break
        roots_df = materialize(
            local_roots_df.groupBy("node").agg(
                min_by("root", struct("priority", "root")).alias("root")
            )
        )
        root_mappings.append(roots_df)
        for endpoint in ("src", "dst"):
            edges_df = (
                edges_df.join(roots_df.toDF(endpoint, "root"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
    return _resolve_roots(root_mappings).toDF("node", "component")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return canonical_df.filter(col("src") != col("dst")).distinct()


def _find_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Run union-find within each partition.

    Returns each node's local ``root``, the root's ``priority`` and the smallest node in that component (``least``).
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        src, dst, src_priority, dst_priority = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, inverse_indices = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        priority = np.concatenate([src_priority, dst_priority])[first_indices]
        priority_order = np.argsort(priority, kind="stable")
        nodes = nodes[priority_order]
        priority = priority[priority_order]
        endpoints = np.argsort(priority_order)[inverse_indices].reshape(2, -1)

        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]

        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, parent, nodes)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[parent],
                "priority": priority[parent],
                "least": min_nodes[parent],
            }
        )

    priority_cols = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("src", "dst")
    ]
    return edges_df.select("src", "dst", *priority_cols).mapInArrow(
        union_find, "node bigint, root bigint, priority bigint, least bigint"
    )


def _resolve_roots(root_mappings: list[DataFrame]) -> DataFrame:
    """Compose the mappings to find each node's final root, and label each component with its smallest node ID."""
    *earlier_mappings, resolved_df = root_mappings
    if not earlier_mappings:
        return resolved_df
    for roots_df in reversed(earlier_mappings):
        joined_df = roots_df.join(resolved_df.toDF("root", "last_root"), "root", "left")
        resolved_df = materialize(
            joined_df.select("node", coalesce("last_root", "root").alias("root"))
        )
    component_ids_df = materialize(
        resolved_df.groupBy("root").agg(F.min("node").alias("least"))
    )
    return resolved_df.join(component_ids_df, "root").select("node", "least")
