"""Binary encoding of vectors and Hamming radius search over the resulting codes.

Codes are the signs of rotated vectors, with rotations learned by iterative quantisation (Gong and
Lazebnik, 2011). They are searched by multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gavelpost.llm.batches import lengths_to_offsets, expand_ranges

SUBSTRING_BITS = 16

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Binary encoder defined by a centre and one projection direction per bit."""

    centre: np.ndarray
    directions: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        return np.packbits((vectors - self.centre) @ self.directions > 0, axis=1).view(
            np.uint16
        )


def fit_coder(sample: np.ndarray, num_bits: int, seed: int) -> BinaryCoder:
    """Fit an encoder by rotating the sample's principal axes to minimise quantisation error.

    One rotation yields at most one bit per dimension. Longer codes concatenate several rotations,
    each learned from a different random initialisation.
    """
    if num_bits < 1 or num_bits % SUBSTRING_BITS:
        raise ValueError(
            f"the code length must be a positive multiple of {SUBSTRING_BITS}"
        )
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    centred = sample - centre
    # Normalise each row: signs depend only on direction, and outliers should not dominate the axes.
    centred /= np.maximum(abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny)
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :num_bits]
    projected = centred @ axes
    num_components = axes.shape[1]
    directions = []
    for _ in range(0, num_bits, num_components):
        rotation = np.linalg.qr(rng.standard_normal((num_components, num_components)))[
            0
        ]
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        directions.append(axes @ rotation)
    return BinaryCoder(centre, np.hstack(directions)[:, :num_bits])


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between codes."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int32)


class MultiIndex:
    """One lookup table per substring, mapping each value to the codes that contain it."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows = np.argsort(codes.T, axis=1, kind="stable")
        self.sizes = [
            np.bincount(column, minlength=1 << SUBSTRING_BITS) for column in codes.T
        ]
        self.starts = [lengths_to_offsets(sizes) for sizes in self.sizes]
        self.filled = [sizes > 0 for sizes in self.sizes]
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self.flips = np.argsort(popcounts, kind="stable")
        self.flips_below = lengths_to_offsets(np.bincount(popcounts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``.

        ``radius + 1`` is split into per-substring thresholds. By the pigeonhole principle, a match
        is closer than the threshold in at least one substring, so only those buckets are probed.
        """
        is_candidate = np.zeros(len(self.codes), bool)
        for table_id, substring in enumerate(code.tolist()):
            threshold = min(
                (radius + len(code) - table_id) // len(code), SUBSTRING_BITS + 1
            )
            probes = self.flips[: self.flips_below[threshold]] ^ substring
            probes = probes[np.flatnonzero(self.filled[table_id][probes])]
            positions = expand_ranges(
                self.starts[table_id][probes], self.sizes[table_id][probes]
            )
            is_candidate[self.rows[table_id][positions]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[hamming(self.codes.take(candidates, axis=0), code) <= radius]
