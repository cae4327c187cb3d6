"""Arrow batching helpers that keep task memory bounded regardless of input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from gavelpost.llm.frames import text_or_empty

SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` of consecutive texts, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return (slice(*bounds) for bounds in runs(end_offsets // SLICE_BYTES))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to slices of a text column. Its input is always non-null, valid UTF-8."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield func(texts[text_slice])

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(
        make_valid_utf8(text_or_empty(text))
    )


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` indices of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``key`` group of a sorted partition in chunks of at most ``max_rows`` rows."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        pending = None
        for start, end in runs(rows[key].to_numpy()):
            for chunk_start in range(start, end, max_rows):
                if pending is not None:
                    yield pending
                pending = rows[chunk_start : min(chunk_start + max_rows, end)]
    if pending is not None:
        yield pending


def coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]], min_rows: int = 50_000
) -> Iterator[pa.RecordBatch]:
    """Combine small column chunks into larger record batches to reduce transfer overhead."""
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(pa.record_batch(chunk))
        row_count += buffer[-1].num_rows
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
        elif not buffer[-1].num_rows:
            buffer.pop()
    if buffer:
        yield pa.concat_batches(buffer)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)])
