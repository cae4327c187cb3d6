"""Int8 quantisation of vector directions, with a guaranteed bound on the error.

Each vector is first rotated by a fixed orthogonal transform (random sign flips followed by a
Hartley transform), which spreads a dominant component across all dimensions. It is then scaled
and rounded to one byte per dimension.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gavelpost.llm.vectors import to_unit_matrix


def sketch(vector: Column | str = "embedding") -> Column:
    """Encode a valid vector of any dimension as a binary sketch."""

    @arrow_udf("binary")
    def encode_sketches(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        sketches = np.empty(len(vectors), object)
        for length in np.unique(lengths):
            quantised = quantise(to_unit_matrix(vectors.filter(lengths == length)))
            sketches[lengths == length] = np.fromiter(map(bytes, quantised), object)
        return pa.array(sketches, pa.binary())

    return encode_sketches(vector)


def quantise(unit_vectors: np.ndarray) -> np.ndarray:
    """Rotate and quantise unit vectors, returning one int8 sketch per row."""
    spectrum = np.fft.fft(
        unit_vectors * np.random.default_rng(0).choice((-1, 1), unit_vectors.shape[1])
    )
    rotated = spectrum.real - spectrum.imag
    return np.rint(127 * rotated / abs(rotated).max(axis=1, keepdims=True)).astype(
        np.int8
    )


def decode_sketches(sketches: pa.Array) -> np.ndarray:
    """Decode one or more equal-length binary sketches into an int8 matrix."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.int8).reshape(
        len(sketches), -1
    )


def cosine_upper_bounds(sketches: np.ndarray) -> np.ndarray:
    """Return pairwise upper bounds on the cosine similarity of the original vectors.

    Rounding changes each component by at most 0.5, which bounds the angular error of a sketch.
    The upper bound is the cosine of the angle between two sketches after subtracting both errors.
    """
    matrix = sketches.astype(np.float64)
    dot_products = matrix @ matrix.T
    norms = np.sqrt(dot_products.diagonal())
    max_angle_errors = np.arcsin(np.minimum(np.sqrt(matrix.shape[1]) / 2 / norms, 1))
    angles = np.arccos((dot_products / norms / norms[:, None]).clip(-1, 1))
    return np.cos(np.maximum(angles - max_angle_errors - max_angle_errors[:, None], 0))
