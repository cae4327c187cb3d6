"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gavelpost.operators.graphs import connected_components
from gavelpost.operators.joins import lookup_join
from gavelpost.storage.scratch import stage

# Number of edges a task buffers before compacting them.
_MAX_BUFFERED_EDGES = 1 << 20


def min_value_per_component(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Return each ``node`` in an edge ``(a, b)`` with its component's minimum as ``smallest``."""
    components_df = stage(
        connected_components(edges).join(nodes.select("node", value_col), "node")
    )
    min_values_df = components_df.groupBy("component").agg(
        F.min(value_col).alias("smallest")
    )
    return stage(
        lookup_join(components_df, min_values_df, "component").select(
            "node", "smallest"
        )
    )


def compact_edges(edges: DataFrame) -> DataFrame:
    """Compact each partition's edges ``(a, b, rows)`` to one per node, without a shuffle.

    Preserves the connected components and the sum of ``rows`` for each ``a``.
    """
    long_edges_df = edges.select(
        *(col(name).cast("long") for name in ("a", "b", "rows"))
    )
    return long_edges_df.mapInArrow(condense_batches, "a long, b long, rows long")


def condense_batches(
    batches: Iterable[pa.RecordBatch], most_held: int = _MAX_BUFFERED_EDGES
) -> Iterator[pa.RecordBatch]:
    """Compact one partition's edges for ``compact_edges``.

    To bound memory, the buffer is flushed if it is still more than half full after compaction.
    """
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= most_held:
            buffer = [_one_edge_per_node(buffer)]
            if len(buffer[0]) > most_held // 2:
                yield buffer.pop()
            edge_count = sum(map(len, buffer))
    if edge_count:
        yield _one_edge_per_node(buffer)


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce local edges to at most one (node, root) edge per node, preserving components."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _one_edge_per_node(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    a, b, rows = (column.to_numpy() for column in edges.columns)
    nodes = np.union1d(a, b)
    parents = nodes.copy()
    row_counts = np.zeros_like(nodes)
    leaves, roots = to_star_edges(a, b)
    parents[nodes.searchsorted(leaves)] = roots
    np.add.at(row_counts, nodes.searchsorted(a), rows)
    compacted = pa.record_batch([nodes, parents, row_counts], schema=edges.schema)
    return compacted.filter((parents != nodes) | (row_counts != 0))
