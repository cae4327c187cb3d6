"""Apply BPE merges to determine which lattice arcs a BPE model prefers.

A BPE model has no probabilities. It starts from characters and repeatedly merges the adjacent pair
that forms the best-ranked piece, taking the leftmost on ties. The pieces that remain at the end are
the *merged* pieces.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from gavelpost.llm.piece_vocabulary import PieceVocabulary

NO_PIECE = -1

_POSITION_BITS = 32


class MergeOrder:
    """BPE merge table for a vocabulary that has ``merge_ranks``."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.pieces = vocabulary.pieces
        self.size = len(vocabulary.merge_ranks)
        # Append a sentinel rank for NO_PIECE, which indexes the last element.
        self.ranks = np.append(vocabulary.merge_ranks, self.size)
        self.rank_list = self.ranks.tolist()
        merges = {
            self._key(self.pieces[piece[:split]], self.pieces[piece[split:]]): piece_id
            for piece, piece_id in self.pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in self.pieces and piece[split:] in self.pieces
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.results = np.array([*merges.values(), NO_PIECE])

    def merge_one(self, data: bytes) -> dict[int, int]:
        """Run BPE on UTF-8 of any length and map each merged piece's end offset to its start."""
        boundaries = [
            offset for offset, byte in enumerate(data) if byte & 0xC0 != 0x80
        ] + [len(data)]
        end_by_start = dict(pairwise(boundaries))
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (piece_id := self.pieces.get(data[start:end])) is not None:
                    heapq.heappush(
                        heap, (self.rank_list[piece_id], start, boundary, end)
                    )

        for boundary in boundaries:
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                start_by_end.get(boundary) == start
                and end_by_start.get(boundary) == end
            ):
                del start_by_end[boundary], end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return start_by_end

    def merge_many(self, char_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run vectorised BPE on short segments and return the piece id ending at each character.

        ``char_ids`` holds the concatenated ids of all segments, each starting with ``NO_PIECE``.
        Every iteration applies one merge to each segment that still has one available.
        """
        merged = char_ids.astype(np.int64)
        positions = np.arange(len(char_ids))
        candidate_ids = self._joined(merged, np.roll(merged, -1))
        while len(lengths):
            sort_keys = self.ranks[candidate_ids] << _POSITION_BITS | np.arange(
                len(candidate_ids)
            )
            min_keys = np.minimum.reduceat(sort_keys, np.cumsum(lengths) - lengths)
            has_merge = min_keys >> _POSITION_BITS < self.size
            left = min_keys[has_merge] & (1 << _POSITION_BITS) - 1
            new_ids = candidate_ids[left]
            merged[positions[left]], merged[positions[left + 1]] = NO_PIECE, new_ids
            candidate_ids[left - 1] = self._joined(merged[positions[left - 1]], new_ids)
            candidate_ids[left + 1] = self._joined(
                new_ids, merged[positions.take(left + 2, mode="wrap")]
            )
            active = np.repeat(has_merge, lengths)
            active[left] = False
            positions = positions[active]
            candidate_ids = candidate_ids[active]
            lengths = lengths[has_merge] - 1
        return merged

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.results[self.pairs.get_indexer(self._key(left, right))]

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (self.size + 1) + right
