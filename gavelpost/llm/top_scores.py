"""Exact top-k inner product search over integer vectors, using the No Random Access (NRA) algorithm.

Each shard stores one list per dimension, sorted by descending magnitude. A search scans all lists
from the top. The components seen so far and the magnitudes of the last entries read give a lower
and an upper bound on each vector's score. A vector is pruned when its upper bound falls below the
k-th best lower bound, and a query stops when only k candidates remain (Fagin, Lotem and Naor, 2003).

Sorting by magnitude works for weights of either sign, so a batch of queries can share one scan.
Early termination depends on the data: the scan stops early when a few components dominate each
vector, and late when all components have similar magnitudes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gavelpost.storage.scratch import stage, stage_and_count

# Scan depths, as fractions of the list length, at which the bounds are compared.
_SCAN_DEPTH_FRACTIONS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)
# Maximum number of (query, vector) pairs whose bounds a task holds in memory at once.
_MAX_PAIRS_PER_BATCH = 1 << 20
_INT64_MAX = 2**63 - 1

_SHARD_SCHEMA = "shard long, ids array<long>, rows array<int>, values array<long>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "int64", "depth": "float64"}
)


class Shard(NamedTuple):
    """Ascending vector ``ids``, with each dimension's ``rows`` and ``values`` in sorted-list order."""

    ids: np.ndarray
    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SortedListIndex:
    """Index of ``count`` staged ``shards``, each of about ``shard_rows`` vectors padded to ``width``."""

    shards: DataFrame
    count: int
    shard_rows: int
    width: int


def quantise(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def build_sorted_list_index(
    vectors: DataFrame, shard_cells: int = 1 << 19
) -> SortedListIndex:
    """Index rows of ``vec_id`` and integer ``embedding`` in shards of about ``shard_cells`` values.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the
    lexicographically smallest vector. Short and empty vectors are zero-padded.
    """
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.max(size("embedding")).alias("width")
    valid_vectors = stage(_deduplicate_vectors(vectors).observe(observation, *metrics))
    width = max(observation.get["width"] or 0, 1)
    shard_rows = max(shard_cells // width, 1)
    num_shards = max(math.ceil(observation.get["rows"] / shard_rows), 1)

    def pack_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        shard = build_shard(
            group["vec_id"].to_numpy(), _pad_vectors(group["embedding"], width)
        )
        list_columns = (
            pa.ListArray.from_arrays([0, array.size], array.ravel()) for array in shard
        )
        return pa.table([group["shard"][:1], *list_columns], ["shard", *Shard._fields])

    sharded_vectors = valid_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    shards = stage(
        sharded_vectors.groupBy("shard").applyInArrow(pack_shard, _SHARD_SCHEMA)
    )
    return SortedListIndex(shards, num_shards, shard_rows, width)


def search(index: SortedListIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, excluding its own id. Lower ids win ties.

    Queries are validated and deduplicated as in ``build_sorted_list_index``, and extra columns are
    ignored. The result has ``query_id``, ``rank`` (1-based), ``vec_id``, the exact ``score``, and
    the ``depth`` (0 to 1) at which the scan of that vector's shard stopped. Components and scores
    are clamped to the 64-bit range. The result is empty if there are no vectors or no queries.
    """
    if k < 1:
        raise ValueError(f"k is at least 1, not {k}")
    width = index.width
    valid_queries, num_queries = stage_and_count(_deduplicate_vectors(queries))
    num_buckets = max(math.ceil(num_queries / index.shard_rows), 1)

    def search_tile(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(shard_table):
            return _RESULT_SCHEMA.empty_table()
        ids, rows, values = (
            shard_table[name][0].values.to_numpy() for name in Shard._fields
        )
        shard = Shard(ids, rows.reshape(width, -1), values.reshape(width, -1))
        results = (
            search_shard_top_k(
                shard,
                batch["vec_id"].to_numpy(),
                _pad_vectors(batch["embedding"], width),
                k,
            )
            for batch in query_table.to_batches(
                max(_MAX_PAIRS_PER_BATCH // len(ids), 1)
            )
        )
        return pa.Table.from_batches(
            (pa.record_batch(result, _RESULT_SCHEMA) for result in results),
            _RESULT_SCHEMA,
        )

    # A tile pairs a shard with a similar-sized query bucket, so shuffle is small relative to compute.
    query_bucket = pmod(xxhash64("vec_id"), lit(num_buckets))
    shard = col("shard")
    shard_tiles = sequence(shard * num_buckets, (shard + 1) * num_buckets - 1)
    query_tiles = sequence(
        query_bucket, lit(index.count * num_buckets - 1), lit(num_buckets).cast("long")
    )
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_by_tile, queries_by_tile = (
        df.withColumn("tile", explode(tiles))
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        for df, tiles in ((index.shards, shard_tiles), (valid_queries, query_tiles))
    )
    candidates = shards_by_tile.cogroup(queries_by_tile).applyInArrow(
        search_tile, from_arrow_schema(_RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "depth"
    )
    return ranked.where(col("rank") <= k)


def build_shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    """Build one sorted list per dimension. The vectors must be in ascending id order."""
    rows = np.argsort(-abs(vectors.T), axis=1, kind="stable")
    return Shard(
        ids, rows.astype(np.int32), np.take_along_axis(vectors.T, rows, axis=1)
    )


def search_shard_top_k(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    """Return the shard's top ``k`` vectors for each query in a batch, in no particular order."""
    num_vectors = len(shard.ids)
    scanner = _ShardScanner(shard, _select_exact_dtype(shard, queries))
    weights = queries.astype(scanner.known.dtype)
    active_queries = np.arange(len(queries))
    rows = np.arange(num_vectors)
    candidate_mask = query_ids[:, None] != shard.ids
    top_k_mask = np.zeros_like(candidate_mask)
    depths = np.zeros(len(queries))

    for start, end in pairwise(
        [
            *sorted(
                {
                    math.ceil(num_vectors * fraction)
                    for fraction in (0, *_SCAN_DEPTH_FRACTIONS)
                }
            ),
            num_vectors,
        ]
    ):
        is_finished = candidate_mask.sum(axis=1) <= k
        top_k_mask[np.ix_(active_queries[is_finished], rows)] = candidate_mask[
            is_finished
        ]
        depths[active_queries[is_finished]] = start / num_vectors
        active_queries = active_queries[~is_finished]
        candidate_mask = candidate_mask[~is_finished]
        if not len(active_queries):
            break
        row_mask = candidate_mask.any(axis=0)
        rows = rows[row_mask]
        candidate_mask = candidate_mask.compress(row_mask, axis=1)

        scanner.read_to(end)
        lower, upper = scanner.doubled_bounds(weights[active_queries], rows)
        lower[~candidate_mask] = -np.inf
        threshold = np.partition(lower, -k, axis=1)[:, [-k]]
        candidate_mask &= upper >= threshold
        if end == num_vectors:
            is_tied = lower == threshold
            remaining_slots = k - (lower > threshold).sum(axis=1, keepdims=True)
            candidate_mask &= ~is_tied | (is_tied.cumsum(axis=1) <= remaining_slots)

    query_idx, row_idx = np.nonzero(top_k_mask)
    scanner.read_to(num_vectors, only=top_k_mask.any(axis=0))
    scores = (weights[query_idx] * scanner.known[:, row_idx].T).sum(axis=1)
    clamped_scores = scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
    return dict(
        zip(
            _RESULT_SCHEMA.names,
            (
                query_ids[query_idx],
                shard.ids[row_idx],
                clamped_scores,
                depths[query_idx],
            ),
        )
    )


class _ShardScanner:
    """Forward-only scanner that reads a shard's lists in lockstep and records the values seen."""

    def __init__(self, shard: Shard, dtype: type) -> None:
        self._shard, self._depth = shard, 0
        self._signs = [
            (sign * shard.values > 0).any(axis=1, keepdims=True) for sign in (-1, 1)
        ]
        self._unread = np.ones(shard.values.shape, bool)
        self.known = np.zeros(shard.values.shape, dtype)

    def read_to(self, depth: int, only: np.ndarray | None = None) -> None:
        """Read each list up to ``depth``, optionally restricted to the rows in the mask ``only``."""
        rows, values = (array[:, self._depth : depth] for array in self._shard[1:])
        read_mask = np.ones(rows.shape, bool) if only is None else only[rows]
        indices = np.nonzero(read_mask)[0], rows[read_mask]
        self.known[indices], self._unread[indices], self._depth = (
            values[read_mask],
            False,
            depth,
        )

    def doubled_bounds(self, weights: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Return twice the lower and upper score bounds for each query and row."""
        last_magnitudes = abs(self._shard.values[:, [self._depth - 1]]).astype(
            self.known.dtype
        )
        max_negative, max_positive = (
            last_magnitudes * has_sign * self._unread[:, rows]
            for has_sign in self._signs
        )
        midpoint = weights @ (2 * self.known[:, rows] + max_positive - max_negative)
        margin = abs(weights) @ (max_positive + max_negative)
        return [midpoint - margin, midpoint + margin]


def _select_exact_dtype(shard: Shard, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents every doubled bound exactly."""
    max_magnitude = (
        4
        * (
            np.maximum(abs(queries), 1.0) @ np.maximum(abs(shard.values[:, 0]), 1.0)
        ).max()
    )
    return (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    valid_vectors = typed_vectors.where(
        col("vec_id").isNotNull() & forall("embedding", isnotnull)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to an integer matrix with ``width`` columns.

    Truncating a query is safe because its extra components would only be multiplied by zero.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    positions = np.arange(len(values)) - (np.cumsum(lengths) - lengths).repeat(lengths)
    padded = np.zeros((len(vectors), width), np.int64)
    padded[np.arange(width) < lengths[:, None]] = values[positions < width].clip(
        -_INT64_MAX
    )
    return padded
