"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as two arrays: the distinct fingerprints (root first) and their parent indices.
Each edge is keyed by the Hamming distance from the parent to every node in the child's subtree.
"""

from __future__ import annotations

import numpy as np

BITS = 64


def build_tree(fingerprints: np.ndarray) -> list[int]:
    """Insert distinct fingerprints in order and return parent indices (the root's is its own)."""
    values = fingerprints.view(np.uint64).tolist()
    children: dict[tuple[int, int], int] = {}
    parents = [0] * len(values)
    for new_node in range(1, len(values)):
        node = 0
        while node != new_node:
            parents[new_node] = node
            node = children.setdefault(
                (node, (values[node] ^ values[new_node]).bit_count()), new_node
            )
    return parents


def search(
    fingerprints: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, fingerprint) pairs within Hamming distance ``radius``.

    Traversal is vectorized across queries. At a node at distance d, the triangle inequality prunes
    all edges except those keyed d - radius to d + radius.
    """
    children = np.zeros((len(fingerprints), BITS + 1 + 2 * radius), np.int32)
    edge_keys = _hamming_distance(fingerprints[1:], fingerprints[parents[1:]])
    children[parents[1:], edge_keys + radius] = np.arange(1, len(fingerprints))
    window = np.arange(2 * radius + 1)

    nodes = np.zeros(len(queries), np.int32)
    matches = [np.empty((2, 0), np.int64)]
    while len(queries):
        distance = _hamming_distance(queries, fingerprints[nodes])
        is_match = distance <= radius
        matches.append(np.stack([queries[is_match], fingerprints[nodes[is_match]]]))
        candidates = children[nodes[:, None], distance[:, None] + window]
        rows, edges = np.nonzero(candidates)
        queries = queries[rows]
        nodes = candidates[rows, edges]
    return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.intp)
