"""Approximate nearest neighbour search by Euclidean distance, using multi-index hashing.

Each vector is encoded as a binary code. Codes are hash-partitioned into bounded-size shards, and
queries into blocks. Each task indexes one shard, retrieves the codes within the Hamming radius of
each query in one block, and reranks them using the original vectors. The radius is calibrated
against brute-force search. Queries with too few candidates fall back to a full scan of all shards.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from gavelpost.llm.batches import coalesce_batches
from gavelpost.llm.frames import hash_sample
from gavelpost.llm.multi_index import BinaryCoder, MultiIndex, fit_coder, hamming
from gavelpost.llm.vectors import is_valid_vector, to_matrix
from gavelpost.operators.joins import union_all
from gavelpost.storage.files import read_folders
from gavelpost.storage.scratch import stage, stage_and_count

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "query_id long, vec_id long, score double, bits int"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index of binary-encoded vectors for ``k``-nearest-neighbour search.

    Attributes:
        rows: Each ``vec_id`` with its ``embedding`` and ``code``.
        size: The number of rows.
        coder: The encoder that produces the codes.
        k: The number of neighbours that the radius was calibrated for.
        radius: The maximum Hamming distance for candidate retrieval.
        recall: The fraction of the calibration queries' true neighbours within the radius.
    """

    rows: DataFrame
    size: int
    coder: BinaryCoder
    k: int
    radius: int
    recall: float


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    num_bits: int = 256,
    sample_size: int = 4096,
    calibration_size: int = 128,
    seed: int = 0,
) -> dict[int, VectorIndex]:
    """Encode all vectors and calibrate the Hamming radius to reach ``target_recall``.

    Vectors of different dimensions are not comparable, so each dimension gets its own index. Rows
    with a null id or an invalid vector are dropped. Rows are deduplicated by id, keeping the vector
    that sorts first. Other columns are ignored, and empty input produces no indexes.

    Args:
        embeddings: Rows of ``vec_id`` and ``embedding``.
        k: The number of neighbours to search for.
        target_recall: The fraction of true neighbours to retrieve.
        num_bits: The code length, a multiple of 16. Longer codes leave fewer vectors to rerank.
        sample_size: The maximum number of vectors collected to the driver to learn the rotations.
        calibration_size: The number of sampled vectors compared with all rows by brute force.
        seed: Random seed for initialising the rotations.
    """
    vectors = stage(_deduplicate_by_id(embeddings))
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    indexes = {}
    for dim, size in sorted(dim_counts.collect()):
        dim_vectors = vectors.where(F.size("embedding") == dim)
        sample = hash_sample(dim_vectors, "vec_id", sample_size, size).toArrow()
        coder = fit_coder(to_matrix(sample["embedding"]), num_bits, seed)
        calibration_queries = sample.take(np.arange(min(calibration_size, len(sample))))
        indexes[dim] = _build_calibrated_index(
            dim_vectors, size, coder, calibration_queries, k, target_recall
        )
    return indexes


def _build_calibrated_index(
    vectors: DataFrame,
    size: int,
    coder: BinaryCoder,
    queries: pa.Table,
    k: int,
    target_recall: float,
) -> VectorIndex:
    @arrow_udf("binary")
    def encode(embedding: pa.Array) -> pa.Array:
        return pa.array(map(bytes, coder.codes(to_matrix(embedding))), pa.binary())

    rows = stage(vectors.withColumn("code", encode("embedding")))
    hamming_distances = np.array(
        [row.bits for row in _brute_force_search(rows, queries, coder, k).collect()]
        or [0]
    )
    radius = int(np.quantile(hamming_distances, target_recall, method="higher"))
    recall = float(np.mean(hamming_distances <= radius))
    log.info("radius %d holds %.3f of the audited neighbours", radius, recall)
    return VectorIndex(rows, size, coder, k, radius, recall)


def search(
    indexes: Mapping[int, VectorIndex],
    queries: DataFrame,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are rows of ``vec_id`` and ``embedding``, filtered and deduplicated as in
    ``build_index``. The score is the exact distance in double precision, and ties go to the smaller
    id. The row with the query's own id is excluded. A query with fewer than ``k`` candidates within
    the radius falls back to exact search, so it returns fewer than ``k`` rows only if there are no
    more vectors of its dimension.

    Each task holds about ``shard_rows`` indexed vectors and ``block_rows`` queries.
    """
    results = [read_folders(queries.sparkSession, [], _RANKED_SCHEMA)]
    for dim, index in indexes.items():
        dim_queries = _deduplicate_by_id(queries).where(F.size("embedding") == dim)
        results.append(_search_index(index, dim_queries, shard_rows, block_rows))
    return union_all(results)


def _search_index(
    index: VectorIndex, queries: DataFrame, shard_rows: int, block_rows: int
) -> DataFrame:
    staged_queries, num_queries = stage_and_count(queries)
    is_kth = col("rank") == index.k
    approx_results = _search_within_radius(
        index, staged_queries, num_queries, index.radius, shard_rows, block_rows
    )
    approx_results, num_complete = stage_and_count(approx_results, is_kth)
    if num_complete == num_queries:
        return approx_results
    complete_ids = approx_results.where(is_kth).select("query_id")
    fallback_queries = staged_queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "anti"
    )
    exact_results = _search_within_radius(
        index,
        fallback_queries,
        num_queries - num_complete,
        None,
        shard_rows,
        block_rows,
    )
    return approx_results.join(complete_ids, "query_id", "semi").unionByName(
        exact_results
    )


def _search_within_radius(
    index: VectorIndex,
    queries: DataFrame,
    num_queries: int,
    radius: int | None,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's nearest rows within Hamming ``radius``; ``None`` scans all rows."""
    coder, k = index.coder, index.k
    num_shards = max(1, math.ceil(index.size / max(shard_rows, 16 * (k + 1))))
    num_blocks = max(1, math.ceil(num_queries / block_rows))

    def probe_shard(
        shard: pa.Table, block: pa.Table
    ) -> Iterator[dict[str, np.ndarray]]:
        codes = np.frombuffer(b"".join(shard["code"].to_pylist()), np.uint16).reshape(
            len(shard), -1
        )
        multi_index = None if radius is None else MultiIndex(codes)
        ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"])
        query_vectors = to_matrix(block["embedding"])
        for query_id, query_vector, query_code in zip(
            block["vec_id"].to_numpy(), query_vectors, coder.codes(query_vectors)
        ):
            hits = (
                slice(None)
                if multi_index is None
                else multi_index.within(query_code, radius)
            )
            yield _find_k_nearest(
                query_id,
                query_vector,
                query_code,
                ids[hits],
                vectors[hits],
                codes[hits],
                k,
            )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        sides = [_unpack_rows(side) for side in (shard, block) if len(side)]
        batches = coalesce_batches(probe_shard(*sides)) if len(sides) == 2 else []
        column_types = {
            "query_id": "int64",
            "vec_id": "int64",
            "score": "float64",
            "bits": "int32",
        }
        return pa.Table.from_batches(batches, pa.schema(column_types))

    index_shards = _packed(index.rows, "shard", num_shards).withColumn(
        "block", _explode_range(num_blocks)
    )
    query_blocks = _packed(queries, "block", num_blocks).withColumn(
        "shard", _explode_range(num_shards)
    )
    tiles = index_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    return _top_k_per_query(tiles.applyInArrow(search_tile, _PAIRS_SCHEMA), k).drop(
        "bits"
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    valid_rows = embeddings.where(col("vec_id").isNotNull() & is_valid_vector())
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _packed(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    buckets_per_partition: int = 16,
) -> DataFrame:
    """Hash-partition rows by id into a few arrays per partition, which are cheap to replicate."""
    bucket = (
        pmod(xxhash64("vec_id"), lit(num_partitions * buckets_per_partition))
        .cast("int")
        .alias("pack")
    )
    bucketed = rows.groupBy(bucket).agg(
        collect_list(struct(*rows.columns)).alias("rows")
    )
    return bucketed.select((col("pack") % num_partitions).alias(partition_col), "rows")


def _unpack_rows(packed_table: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(packed_table["rows"].combine_chunks().flatten())


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _brute_force_search(
    rows: DataFrame, queries: pa.Table, coder: BinaryCoder, k: int
) -> DataFrame:
    """Return the exact neighbours of a small query set, with Hamming distances in ``bits``."""

    def search_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = to_matrix(batch["embedding"])
            codes = coder.codes(vectors)
            query_vectors = to_matrix(queries["embedding"])
            for query in zip(
                queries["vec_id"].to_numpy(), query_vectors, coder.codes(query_vectors)
            ):
                yield _find_k_nearest(*query, ids, vectors, codes, k)

    return _top_k_per_query(
        rows.mapInArrow(
            lambda batches: coalesce_batches(search_batches(batches)), _PAIRS_SCHEMA
        ),
        k,
    )


def _find_k_nearest(
    query_id: int,
    query_vector: np.ndarray,
    query_code: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    codes: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    """Return the ``k`` candidates nearest to one query by exact distance."""
    distances = np.sqrt(np.square(vectors - query_vector).sum(axis=1))
    indices = np.flatnonzero(ids != query_id)
    if len(indices) > k:
        indices = indices[distances[indices] <= np.partition(distances[indices], k)[k]]
    indices = indices[np.lexsort((ids[indices], distances[indices]))[:k]]
    return {
        "query_id": np.full(len(indices), query_id),
        "vec_id": ids[indices],
        "score": distances[indices],
        "bits": hamming(codes[indices], query_code),
    }


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score", "bits")
    return ranked.where(col("rank") <= k)
