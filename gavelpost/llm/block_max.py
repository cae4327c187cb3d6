"""Exact top-k dot-product search over sparse vectors using a block-max inverted index.

Examples are partitioned into blocks of consecutive IDs, and each block stores the maximum weight of
each term. These maxima give an upper bound on a query's score in the block. A query scans the block
with the highest bound first, then skips blocks whose bound is below its current k-th best score
(Ding and Suel, 2011; Mallia et al., 2024). Queries that need the same block are scored in batches.

Summing maxima over the many light (low-weight) terms of a full text gives a loose bound, so that
part is also bounded by the product of the L2 norms, with the query restricted to the block's terms.
Pruning works best when blocks have distinct vocabularies; see ``cluster_by_vocabulary``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gavelpost.llm.batches import lengths_to_offsets, runs, expand_ranges
from gavelpost.llm.components import to_star_edges

# Weights and scores are float32, so upper bounds must allow for rounding error.
_BOUND_SLACK_FACTOR = 1 + 1e-4
# Number of longest posting lists per block stored as a dense matrix, and the query batch size.
_DENSE_TERMS, _QUERIES = 512, 256
# Cost of accumulating one posting, relative to one multiplication in the dense matrix product.
_POSTING_COST = 100
# Approximate number of postings gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 15
# Number of postings processed per batch when initializing a block.
_POSTINGS_BATCH_SIZE = 1 << 18


class SparseVectors(NamedTuple):
    """Sparse vectors as parallel arrays, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


# (block size, terms, posting list offsets, block-local example IDs, weights)
Postings = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def cluster_by_vocabulary(
    lengths: np.ndarray,
    terms: np.ndarray,
    num_clusters: int = 16,
    num_iterations: int = 6,
) -> np.ndarray:
    """Return a cluster label per example, grouping by shared frequent terms (e.g. by language).

    Runs spherical k-means with ``num_clusters`` clusters, then merges those whose centroids are
    less than 60 degrees apart. ``terms`` is a flat array with ``lengths`` entries per example.
    """
    term_counts = np.bincount(terms)
    frequent_terms = np.argsort(term_counts, kind="stable")[-_DENSE_TERMS:]
    term_to_feature = np.full(len(term_counts), -1, np.int16)
    term_to_feature[frequent_terms] = np.arange(len(frequent_terms))
    entries = np.flatnonzero((term_to_feature >= 0)[terms])
    features = np.zeros((len(lengths), len(frequent_terms)), np.float32)
    features[
        np.cumsum(lengths).searchsorted(entries, "right"),
        term_to_feature[terms[entries]],
    ] = 1

    labels = np.arange(len(lengths))
    for _ in range(num_iterations):
        sums = (labels == np.arange(num_clusters)[:, None]).astype(
            np.float32
        ) @ features
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        labels = (features @ centroids.T).argmax(axis=1)
    merged_labels = np.arange(num_clusters)
    leaves, roots = to_star_edges(*np.nonzero(centroids @ centroids.T > 0.5))
    merged_labels[leaves] = roots
    return merged_labels[labels]


def build_block_postings(
    lengths: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    block_starts: Sequence[int],
) -> Iterator[Postings]:
    """Build the posting lists for each block of examples.

    ``terms`` and ``weights`` are flat arrays with ``lengths`` entries per example. Weights must be
    positive. ``block_starts`` holds the first example ID of each block, ascending from 0.
    """
    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise([*block_starts, len(lengths)]):
        sizes = lengths[start:end]
        entries = slice(offsets[start], offsets[end])
        block_terms, counts = np.unique(terms[entries], return_counts=True)
        local_ids = np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))).repeat(
            sizes
        )
        order = np.argsort(terms[entries], kind="stable")
        term_offsets = lengths_to_offsets(counts)
        yield len(sizes), block_terms, term_offsets.astype(np.int32), local_ids[
            order
        ], weights[entries][order]


class BlockMaxIndex:
    """Search index over ``build_block_postings`` output. Light terms start at ``first_light``."""

    def __init__(self, postings: Sequence[Postings], first_light: int = 0) -> None:
        block_starts = lengths_to_offsets([size for size, *_ in postings])
        self.blocks = [
            _Block(start, block_postings, first_light)
            for start, block_postings in zip(block_starts, postings)
        ]
        self._first_light = first_light
        # Reuse one score buffer, since mapping newly allocated memory is slow.
        self._room = np.empty(
            _QUERIES * np.diff(block_starts).max(initial=0).astype(int), np.float32
        )

    def nearest(
        self, queries: SparseVectors, num_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` example IDs and scores for each query, breaking ties by ID.

        If fewer than ``k`` examples share a term with a query, pad its row with ID -1 and score 0.
        """
        rows, terms, weights = queries
        top_ids = np.full((num_queries, k), -1)
        top_scores = np.zeros((num_queries, k))
        if not self.blocks:
            return top_ids, top_scores
        unique_terms, term_indices = np.unique(terms, return_inverse=True)
        slots_by_block = [block.slots(unique_terms) for block in self.blocks]
        bounds = self._bounds(queries, num_queries, slots_by_block, term_indices)
        lengths = np.bincount(rows, minlength=num_queries)
        offsets = lengths_to_offsets(lengths)

        is_best_block = np.arange(len(slots_by_block))[:, None] == bounds.argmax(axis=0)
        for pass_mask in (is_best_block, ~is_best_block):
            for block, slots, bound, in_pass in zip(
                self.blocks, slots_by_block, bounds, pass_mask
            ):
                active_queries = np.flatnonzero(
                    in_pass
                    & (bound > 0)
                    & (bound * _BOUND_SLACK_FACTOR >= top_scores[:, -1])
                )
                for batch in map(np.array, batched(active_queries, _QUERIES)):
                    entries = expand_ranges(offsets[batch], lengths[batch])
                    query_args = (
                        lengths[batch],
                        slots[term_indices[entries]],
                        weights[entries],
                    )
                    block_scores = block.scores(*query_args, self._room)
                    merged = _merge(
                        top_ids[batch], top_scores[batch], block_scores, block.first
                    )
                    top_ids[batch], top_scores[batch] = merged
        return top_ids, top_scores

    def _bounds(
        self,
        queries: SparseVectors,
        num_queries: int,
        slots_by_block: Sequence[np.ndarray],
        term_indices: np.ndarray,
    ) -> np.ndarray:
        """Return score upper bounds per block and query, summing the heavy and light term bounds."""
        bins = 2 * queries.rows + (queries.terms >= self._first_light)

        def weighted_sum_by_tier(values: np.ndarray) -> np.ndarray:
            return np.bincount(bins, queries.values * values, 2 * num_queries).reshape(
                num_queries, 2
            )

        bounds = []
        for block, slots in zip(self.blocks, slots_by_block):
            maxima = block.maxima[slots][term_indices]
            query_norms = np.sqrt(weighted_sum_by_tier(queries.values * (maxima > 0)))
            bounds.append(
                np.minimum(weighted_sum_by_tier(maxima), query_norms * block.norms).sum(
                    axis=1
                )
            )
        return np.stack(bounds)


class _Block:
    """Inverted index for a block of examples starting at ID ``first``.

    Each term maps to a *slot* (its posting list index), with an extra empty slot for missing terms.
    """

    def __init__(self, first: int, postings: Postings, first_light: int) -> None:
        self.first = first
        self._size, self._terms, self._starts, self._places, self._weights = postings
        self.maxima = np.append(
            np.maximum.reduceat(self._weights, self._starts[:-1]), 0.0
        )
        light_offset = self._starts[self._terms.searchsorted(first_light)]
        self.norms = [
            self._norm(0, light_offset),
            self._norm(light_offset, len(self._places)),
        ]

        self._lengths = np.append(np.diff(self._starts), 0)
        dense_slots = np.argsort(self._lengths[:-1], kind="stable")[-_DENSE_TERMS:]
        self._lines = np.full(len(self._lengths), len(dense_slots), np.int16)
        self._lines[dense_slots] = np.arange(len(dense_slots))
        self._dense = np.zeros((len(dense_slots), self._size), np.float32)
        for dense_row, slot in zip(self._dense, dense_slots):
            term_slice = slice(self._starts[slot], self._starts[slot + 1])
            dense_row[self._places[term_slice]] = self._weights[term_slice]
        self._runs = [
            _pack_term_slices(column, self._starts)
            for column in (self._places, self._weights)
        ]

    def slots(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's slot, or the empty slot if the term is not in this block."""
        positions = self._terms.searchsorted(terms)
        return np.where(
            np.append(self._terms, -1)[positions] == terms, positions, len(self._terms)
        )

    def scores(
        self,
        query_lengths: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
        buffer: np.ndarray,
    ) -> np.ndarray:
        """Score every example in the block against each query, returning a view into ``buffer``.

        ``slots`` and ``weights`` are flat arrays with ``query_lengths`` entries per query.
        """
        rows = np.arange(len(query_lengths)).repeat(query_lengths)
        weights = weights.astype(np.float32)
        scores = buffer[: len(query_lengths) * self._size].reshape(
            len(query_lengths), self._size
        )
        is_dense = self._multiply(rows, slots, weights, scores)
        sparse_entries = np.flatnonzero((self._lengths[slots] > 0) & ~is_dense)
        slots = slots[sparse_entries]
        weights = weights[sparse_entries]
        query_offsets = rows[sparse_entries].searchsorted(
            np.arange(len(query_lengths) + 1)
        )
        posting_offsets = lengths_to_offsets(self._lengths[slots])[query_offsets]
        # Accumulate separately: adding small products directly to a large score loses precision.
        partial_sums = np.empty(self._size, np.float32)
        for start, end in runs(posting_offsets[1:] // _GATHER_BATCH_SIZE):
            entries = slice(query_offsets[start], query_offsets[end])
            local_ids, products = self._weighted(slots[entries], weights[entries])
            query_ranges = pairwise(
                (posting_offsets[start : end + 1] - posting_offsets[start]).tolist()
            )
            for row, query_slice in zip(
                scores[start:end], starmap(slice, query_ranges)
            ):
                partial_sums.fill(0)
                np.add.at(partial_sums, local_ids[query_slice], products[query_slice])
                row += partial_sums
        return scores

    def _multiply(
        self,
        rows: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Fill ``scores`` for terms where a dense matmul is cheaper; return their entry mask."""
        dense_indices = self._lines[slots]
        num_dense = len(self._dense)
        posting_counts = np.bincount(
            dense_indices, self._lengths[slots], num_dense + 1
        )[:num_dense]
        selected = np.flatnonzero(posting_counts * _POSTING_COST > scores.size)
        if 2 * len(selected) > num_dense:
            selected = slice(num_dense)
        query_matrix = np.zeros((len(scores), num_dense + 1), np.float32)
        query_matrix[rows, dense_indices] = weights
        np.matmul(query_matrix[:, selected], self._dense[selected], out=scores)
        is_selected = np.zeros(num_dense + 1, bool)
        is_selected[selected] = True
        return is_selected[dense_indices]

    def _norm(self, start: int, end: int) -> float:
        """Return the maximum L2 norm of any example, restricted to a range of postings."""
        squared_norms = np.zeros(self._size)
        for batch_start in range(start, end, _POSTINGS_BATCH_SIZE):
            batch = slice(batch_start, min(batch_start + _POSTINGS_BATCH_SIZE, end))
            squared_norms += np.bincount(
                self._places[batch], self._weights[batch] ** 2, self._size
            )
        return squared_norms.max() ** 0.5

    def _weighted(
        self, slots: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gather the postings of ``slots`` as local example IDs and weights times ``weights``."""
        products = weights.repeat(self._lengths[slots])
        local_ids, posting_weights = (
            np.frombuffer(packed.take(slots).buffers()[2], column.dtype, len(products))
            for packed, column in zip(self._runs, (self._places, self._weights))
        )
        products *= posting_weights
        return local_ids, products


def _pack_term_slices(column: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View each term's slice of a column as one binary value, so Arrow's ``take`` bulk-copies it."""
    buffers = (
        None,
        pa.py_buffer(offsets.astype(np.int64) * column.itemsize),
        pa.py_buffer(column),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, list(buffers))


def _merge(
    example_ids: np.ndarray, scores: np.ndarray, block_scores: np.ndarray, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each query's current top k with the scores of the block starting at ID ``first``."""
    (num_queries, k), thresholds = scores.shape, scores[:, -1]
    if block_scores.shape[1] > k:
        # The k-th largest segment maximum is a lower bound on the k-th best score overall.
        segment_starts = np.arange(
            0, block_scores.shape[1], max(1, block_scores.shape[1] // (8 * k))
        )
        segment_maxima = np.maximum.reduceat(block_scores, segment_starts, axis=1)
        thresholds = np.maximum(
            thresholds, np.partition(segment_maxima, -k, axis=1)[:, -k]
        )
    thresholds = np.maximum(thresholds, np.finfo(np.float32).tiny).astype(np.float32)
    candidates = np.flatnonzero(block_scores >= thresholds[:, None])
    rows, local_ids = np.divmod(candidates, block_scores.shape[1])
    rows = np.append(np.arange(num_queries).repeat(k), rows)
    example_ids = np.append(example_ids, first + local_ids)
    scores = np.append(scores, block_scores.reshape(-1)[candidates])
    order = np.lexsort((example_ids, -scores, rows))
    top_k = order[lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(k)]
    return example_ids[top_k], scores[top_k]
