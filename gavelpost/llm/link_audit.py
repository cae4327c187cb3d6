"""Compute ground-truth links for a sample of vectors by brute force, to measure search recall."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, struct

from gavelpost.llm.batches import coalesce_batches
from gavelpost.llm.frames import hash_sample
from gavelpost.llm.neighbour_descent import NNDescentConfig
from gavelpost.llm.vectors import to_unit_matrix
from gavelpost.storage.scratch import stage

_NODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class LinkAudit:
    """Ground truth for the sampled nodes that have at least one link.

    Attributes:
        links: Each node's linked nodes, capped at a fixed number.
        rows: The sum of ``copies`` over all of each node's linked nodes, uncapped.
    """

    links: dict[int, list[int]]
    rows: dict[int, int]

    def recall(self, link_counts: DataFrame) -> float | None:
        """Return the mean ratio of ``rows`` in ``link_counts`` to the true count per sampled ``node``.

        Returns None if no sampled node has a link.
        """
        if not self.rows:
            return None
        sampled = link_counts.where(col("node").isin(list(self.rows)))
        found_counts = dict(sampled.select("node", "rows").collect())
        return fmean(
            found_counts.get(node, 0) / true_count
            for node, true_count in self.rows.items()
        )


def audit_links(
    nodes: DataFrame, node_count: int, threshold: float, config: NNDescentConfig
) -> LinkAudit:
    """Compare a sample of the ``node_count`` nodes with all other nodes in the same scope.

    ``nodes`` must have a unique ``node``, a ``scope``, a valid ``embedding`` and a ``copies`` count.
    If links are rare, the sample grows until enough of its nodes have one or it reaches its size limit.
    """
    sample_size = config.audit_size
    max_sample_size = min(node_count, config.max_audit_size)
    while True:
        audit = _audit_sample(
            nodes, node_count, threshold, sample_size, config.max_neighbours
        )
        if len(audit.rows) >= config.audit_linked or sample_size >= max_sample_size:
            return audit
        sample_size = min(4 * sample_size, max_sample_size)


def _audit_sample(
    nodes: DataFrame,
    node_count: int,
    threshold: float,
    sample_size: int,
    max_links: int,
) -> LinkAudit:
    vectors = nodes.select("node", "scope", "embedding", "copies")
    sample = hash_sample(
        vectors, struct("scope", "embedding"), sample_size, node_count
    ).toArrow()

    def find_links(
        batch: pa.RecordBatch, queries: pa.Table
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield up to ``max_links`` links per query node; the first holds its total ``rows`` for the batch."""
        candidate_ids = batch["node"].to_numpy()
        unit_vectors = to_unit_matrix(batch["embedding"])
        for query_batch in queries.to_batches(_NODE_BATCH_SIZE):
            query_ids = query_batch["node"].to_numpy()
            cosines = to_unit_matrix(query_batch["embedding"]) @ unit_vectors.T
            is_linked = (cosines >= threshold) & (query_ids[:, None] != candidate_ids)
            rank = is_linked.cumsum(axis=1)
            row_counts = is_linked @ batch["copies"].to_numpy()
            query_idx, candidate_idx = np.nonzero(is_linked & (rank <= max_links))
            emitted_counts = np.where(
                rank[query_idx, candidate_idx] == 1, row_counts[query_idx], 0
            )
            yield {
                "node": query_ids[query_idx],
                "other": candidate_ids[candidate_idx],
                "rows": emitted_counts,
            }

    def scan_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        sampled_scopes = sample["scope"].to_numpy()
        for batch in batches:
            scopes = batch["scope"].to_numpy()
            for scope in np.intersect1d(scopes, sampled_scopes):
                queries = sample.filter(sampled_scopes == scope).combine_chunks()
                yield from find_links(batch.filter(scopes == scope), queries)

    schema = "node long, other long, rows long"
    links = stage(
        vectors.mapInArrow(
            lambda batches: coalesce_batches(scan_partition(batches)), schema
        )
    )
    rank = row_number().over(Window.partitionBy("node").orderBy("other"))
    capped_links = links.withColumn("rank", rank).where(col("rank") <= max_links)
    return LinkAudit(
        links=dict(capped_links.groupBy("node").agg(collect_list("other")).collect()),
        rows=dict(links.groupBy("node").sum("rows").collect()),
    )
