"""N-best subword segmentation using forward Viterbi and backward A* search.

The lattice has a node at every byte boundary and an arc for each matching piece. It splits into
independent *segments* wherever no arc can cross, such as before most spaces. The forward pass runs
once per distinct segment in a batch and also records its *margin*: the score gap between its best
and second-best paths. The n best paths of a text can differ from the best one only in the n - 1
segments with the smallest margins, so A* searches just those, using the forward scores as an exact
heuristic.

An arc's score is its piece's log probability. With a BPE model, an arc that the merges do not
produce also incurs a penalty (``detour``) that outweighs any gain in probability.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gavelpost.llm.batches import lengths_to_offsets
from gavelpost.llm.piece_merges import NO_PIECE, MergeOrder
from gavelpost.llm.piece_vocabulary import SCORE_UNIT, PieceVocabulary

IDS_TYPE = pa.list_(pa.int32())
EDIT_TYPE = pa.struct({"at": pa.int32(), "drop": pa.int32(), "ids": IDS_TYPE})
ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
)

# Sentinel prepended to each segment; this byte never occurs in UTF-8.
_BOUNDARY_BYTE = 0xFF
_NO_PATH_SCORE = -(1 << 60)
# Segments up to this many bytes use the vectorised forward pass; longer ones run one at a time.
_LOCKSTEP_BYTES = 256


class Lattice:
    """Lattice search for one vocabulary. Its table takes tens of megabytes; create one per task."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        # Two out-of-vocabulary arc ids: for a byte that emits no id, and for a segment boundary.
        self.silent = len(vocabulary.scores)
        self.border = len(vocabulary.scores) + 1
        self.scores = np.append(vocabulary.scores, [0, 0])
        self.score_list = self.scores.tolist()
        self.fallback = np.where(
            vocabulary.fallback < 0, self.silent, vocabulary.fallback
        )
        self.fallback[_BOUNDARY_BYTE] = self.border
        self.widths = np.ones(len(self.scores), np.intp)
        self.widths[list(vocabulary.pieces.values())] = list(
            map(len, vocabulary.pieces)
        )
        self.merges = None if vocabulary.merge_ranks is None else MergeOrder(vocabulary)
        # The penalty is an upper bound on what the widest arc's bytes could cost on any other path.
        self.detour = int(self.widths.max() * -self.scores.min()) if self.merges else 0

        # Trie of the reversed pieces: every suffix, with its id if it is itself a piece.
        suffixes = (piece[i:] for piece in vocabulary.pieces for i in range(len(piece)))
        self.endings = dict.fromkeys(suffixes, NO_PIECE) | vocabulary.pieces
        states = {suffix: state for state, suffix in enumerate([b"", *self.endings])}
        self.piece_of = np.array([NO_PIECE, *self.endings.values()], np.int32)
        self.steps = np.zeros(len(states) << 8, np.min_scalar_type(len(states)))
        self.steps[[states[s[1:]] << 8 | s[0] for s in self.endings]] = range(
            1, len(states)
        )
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for pair in {suffix[:2] for suffix in self.endings if len(suffix) > 1}:
            self.joinable[tuple(pair)] = True

    def n_best(self, texts: pa.Array, n: int) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return each text's best ids, their score, and up to ``n - 1`` alternatives."""
        segments, text_offsets = self._segments(self.vocabulary.prepare(texts))
        dict_encoded = pc.dictionary_encode(segments)
        distinct = pc.binary_replace_slice(
            dict_encoded.dictionary, 0, 0, bytes([_BOUNDARY_BYTE])
        )
        paths, scores, margins = self._forward(distinct)
        indices = dict_encoded.indices.to_numpy()
        segment_paths = paths.take(indices)
        id_offsets = segment_paths.offsets.to_numpy()
        ids = segment_paths.values.to_numpy()
        totals = np.diff(lengths_to_offsets(scores[indices])[text_offsets])

        alternatives = []
        for (start, end), total in zip(pairwise(text_offsets), totals):
            ambiguous = start + _k_smallest_indices(margins[indices[start:end]], n - 1)
            data = b"".join(distinct[index].as_py() for index in indices[ambiguous])
            best_ids = [
                ids[id_offsets[i] : id_offsets[i + 1]].tolist() for i in ambiguous
            ]
            fixed_score = total - scores[indices[ambiguous]].sum()
            alt_paths = self._departures(
                data, best_ids, (id_offsets[ambiguous] - id_offsets[start]).tolist()
            )
            scored = (
                ((fixed_score + score) * SCORE_UNIT, edits)
                for score, edits in alt_paths
            )
            alternatives.append(list(islice(scored, n - 1)))
        best_paths = pa.ListArray.from_arrays(
            id_offsets[text_offsets], segment_paths.values
        )
        return (
            best_paths,
            pa.array(totals * SCORE_UNIT),
            pa.array(alternatives, ALTERNATIVES_TYPE),
        )

    def paths(self, data: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and ids of every path through the lattice of ``data``, best first.

        The search runs backwards, ranking a partial path by its own score plus the forward score
        of the node it has reached. That equals its best completion, so no expansion is wasted.
        """
        bpe_starts = self.merges.merge_one(data) if self.merges else {}
        forward = [0] + [_NO_PATH_SCORE] * len(data)
        for end in range(1, len(data) + 1):
            for start, _, arc_score in self._arcs_into(data, end, bpe_starts.get(end)):
                if forward[start] + arc_score > forward[end]:
                    forward[end] = forward[start] + arc_score

        tiebreaker = count()
        heap = [(-forward[-1], len(data), next(tiebreaker), 0, None)]
        while heap:
            _, node, _, backward_score, tail = heapq.heappop(heap)
            if node == 0:
                path = []
                while tail:
                    piece_id, tail = tail
                    if piece_id != self.silent:
                        path.append(piece_id)
                yield backward_score, path
                continue
            for start, piece_id, arc_score in self._arcs_into(
                data, node, bpe_starts.get(node)
            ):
                score = backward_score + arc_score
                entry = (
                    -(forward[start] + score),
                    start,
                    next(tiebreaker),
                    score,
                    (piece_id, tail),
                )
                heapq.heappush(heap, entry)

    def _departures(
        self, data: bytes, best_ids: list[list[int]], offsets: list[int]
    ) -> Iterator[tuple[int, list[tuple]]]:
        """Yield alternative paths over delimited segments as edits to ``best_ids`` at ``offsets``."""
        for score, path in self.paths(data):
            segment_ids = (
                list(ids)
                for in_segment, ids in groupby(path, self.border.__ne__)
                if in_segment
            )
            aligned = zip(offsets, best_ids, segment_ids)
            if edits := [
                (offset, len(old), new) for offset, old, new in aligned if new != old
            ]:
                yield score, edits

    def _arcs_into(
        self, data: bytes, end: int, bpe_start: int | None
    ) -> list[tuple[int, int, int]]:
        """Return (start, id, score) for each arc into ``end``; BPE's arc starts at ``bpe_start``."""
        arcs = []
        for start in range(end - 1, -1, -1):
            piece_id = self.endings.get(data[start:end])
            if piece_id is None:
                break
            if piece_id >= 0:
                penalty = 0 if start == bpe_start else self.detour
                arcs.append((start, piece_id, self.score_list[piece_id] - penalty))
        if not arcs or arcs[0][0] < end - 1:
            char_start, char_end = end - 1, end
            while data[char_start] & 0xC0 == 0x80:
                char_start -= 1
            while char_end < len(data) and data[char_end] & 0xC0 == 0x80:
                char_end += 1
            if data[char_start:char_end] not in self.vocabulary.pieces:
                piece_id = int(self.fallback[data[end - 1]])
                arcs.append((end - 1, piece_id, self.score_list[piece_id]))
        return arcs

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all texts' segments and the index of each text's first segment."""
        data, offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
        return segments, boundaries.searchsorted(offsets)

    def _forward(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the best ids, score and margin of each segment, prefixed with the boundary byte."""
        data, offsets = _get_bytes_and_offsets(segments)
        starts, ends = offsets[:-1], offsets[1:] - 1
        is_short = ends - starts <= _LOCKSTEP_BYTES
        best, second_best, last_ids = self._sweep(data, offsets, is_short)

        on_path = np.zeros(len(data), bool)
        nodes = ends[is_short]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self.widths[last_ids[nodes]]
            nodes = nodes[data[nodes] != _BOUNDARY_BYTE]
        for start, end in zip(starts[~is_short], ends[~is_short]):
            ranked_paths = self.paths(data[start + 1 : end + 1].tobytes())
            best[end], path = next(ranked_paths)
            second_best[end], _ = next(ranked_paths, (_NO_PATH_SCORE, None))
            last_ids[start : start + len(path)], on_path[start : start + len(path)] = (
                path,
                True,
            )
        id_positions = np.flatnonzero(on_path & (last_ids != self.silent))
        paths = pa.ListArray.from_arrays(
            id_positions.searchsorted(offsets), last_ids[id_positions]
        )
        return paths, best[ends], best[ends] - second_best[ends]

    def _sweep(
        self, data: np.ndarray, offsets: np.ndarray, is_short: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi on all short segments; return the top two scores and last id at each byte."""
        best = np.zeros(len(data), np.int64)
        second_best = np.full(len(data), _NO_PATH_SCORE)
        last_ids = np.zeros(len(data), np.int32)
        bpe_ids = np.full(len(data), NO_PIECE, np.int32)
        char_ids, widths = self._characters(data)
        needs_fallback = np.repeat(char_ids == NO_PIECE, widths)
        if self.merges:
            char_ends = np.cumsum(widths) - 1
            lengths = np.diff(char_ends.searchsorted(offsets))
            in_short = np.repeat(is_short, lengths)
            bpe_ids[char_ends[in_short]] = self.merges.merge_many(
                char_ids[in_short], lengths[is_short]
            )
            bpe_ids[needs_fallback] = self.fallback[data[needs_fallback]]

        nodes = offsets[:-1][is_short] + 1
        ends = offsets[1:][is_short] - 1
        while len(nodes):
            node_best, node_second = np.full((2, len(nodes)), _NO_PATH_SCORE)
            best_ids = np.zeros(len(nodes), np.int32)
            preferred_ids = bpe_ids[nodes]
            for rows, starts, piece_ids in self._arcs_by_width(
                data, nodes, needs_fallback
            ):
                arc_score = self.scores[piece_ids] - self.detour * (
                    piece_ids != preferred_ids[rows]
                )
                candidate = best[starts] + arc_score
                current = node_best[rows]
                second_candidate = np.maximum(
                    np.minimum(current, candidate), second_best[starts] + arc_score
                )
                node_second[rows] = np.maximum(node_second[rows], second_candidate)
                node_best[rows] = np.maximum(current, candidate)
                best_ids[rows] = np.where(
                    candidate >= current, piece_ids, best_ids[rows]
                )
            best[nodes], second_best[nodes], last_ids[nodes] = (
                node_best,
                node_second,
                best_ids,
            )
            active = np.flatnonzero(nodes < ends)
            nodes, ends = nodes[active] + 1, ends[active]
        return best, second_best, last_ids

    def _arcs_by_width(
        self, data: np.ndarray, nodes: np.ndarray, needs_fallback: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Vectorised ``_arcs_into``: yield the indices into ``nodes``, arc starts and piece ids."""
        rows = np.flatnonzero(needs_fallback[nodes])
        yield rows, nodes[rows] - 1, self.fallback[data[nodes[rows]]]
        rows = np.arange(len(nodes))
        states = np.zeros(len(nodes), np.intp)
        while len(rows):
            states = self.steps[states << 8 | data[nodes]]
            active = np.flatnonzero(states != 0)
            rows = rows[active]
            nodes = nodes[active] - 1
            states = states[active].astype(np.intp)
            piece_ids = self.piece_of[states]
            matched = np.flatnonzero(piece_ids >= 0)
            yield rows[matched], nodes[matched], piece_ids[matched]

    def _characters(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's piece id (or ``NO_PIECE``) and its width in bytes."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        states = self.steps[data[starts + widths - 1]].astype(np.intp)
        for depth in (2, 3, 4):
            active = np.flatnonzero((widths >= depth) & (states != 0))
            states[active] = self.steps[
                states[active] << 8 | data[starts[active] + widths[active] - depth]
            ]
        return self.piece_of[states], widths


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.intp)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if not 0 < k < len(values):
        return np.arange(min(k, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
