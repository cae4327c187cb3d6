"""Near-duplicate text detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, then bucketed so that any two within the Hamming radius share
a bucket. Each bucket is split into shards with one BK-tree each, and the trees are broadcast-joined
to the fingerprints in their bucket. The search is exact, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gavelpost.llm import bk_tree
from gavelpost.llm.batches import map_texts, coalesce_batches
from gavelpost.llm.components import min_value_per_component, to_star_edges
from gavelpost.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    skew_aware_lookup_join,
)
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.storage.scratch import stage, stage_and_count

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_SHARDS_PER_BUCKET = 16
_TREE_NODE_BYTES = 12
_ROW_KEY_BYTES = 64


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text, as a long.

    The text is split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` forms a single shingle; a null or blank text has fingerprint zero.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array([_simhash(data, shingle_words) for data in encoded], pa.int64())

    return map_texts(text, hash_texts, pa.int64())


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(bk_tree.BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, bk_tree.BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts are matched like any
    others. A null id is used only if the component has no non-null id. Other columns are ignored,
    and empty input returns no rows.
    """
    grouped = _with_canonical_key(docs, shingle_words, radius)
    return grouped.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept. The texts are not shuffled as
    long as the keys of the rows to drop are small enough to broadcast.
    """
    key_counts = (
        _with_canonical_key(docs, shingle_words, radius)
        .groupBy("identity", (col("identity") == col("keeper")).alias("stays"))
        .count()
    )
    duplicates, count = stage_and_count(
        key_counts.where(~col("stays") | (col("count") > 1))
    )
    rows = docs.select(struct("*").alias("row"), _row_key())

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys_df.select("identity"), count * _ROW_KEY_BYTES)
        return skew_aware_lookup_join(rows, keys, "identity", how)

    deduped = filter_by_keys(duplicates, "left_anti")
    tied_keys = duplicates.where("stays")
    if not tied_keys.isEmpty():
        deduped = deduped.unionByName(
            filter_by_keys(tied_keys, "left_semi").dropDuplicates(["identity"])
        )
    return deduped.select("row.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows with the same id by text hash and sorts null ids last."""
    id_is_null = col("doc_id").isNull().alias("unnamed")
    return struct(id_is_null, "doc_id", xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


def _with_canonical_key(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and group minimum key (``keeper``)."""
    rows = stage(
        docs.select(_row_key(), fingerprint("text", shingle_words).alias("node"))
    )
    nodes = stage(rows.groupBy("node").agg(F.min("identity").alias("first")))
    edges = build_fingerprint_edges(
        nodes.select(col("node").alias("fingerprint")), radius
    )
    canonical_keys = nodes.join(
        min_value_per_component(nodes, edges, "first"), "node", "left"
    ).select("node", coalesce("smallest", "first").alias("keeper"))
    return lookup_join(rows, canonical_keys, "node").withColumnRenamed(
        "node", "fingerprint"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 256,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    Args:
        fingerprints: A single ``fingerprint`` column with no duplicates.
        radius: The maximum Hamming distance between matching fingerprints.
        shard_size: The average number of fingerprints per tree.
        broadcast_bytes: The maximum total size of trees to broadcast; above it, the join shuffles.
    """
    if not 0 <= radius < bk_tree.BITS // 2:
        raise ValueError(f"the radius must be from 0 to {bk_tree.BITS // 2 - 1}")
    bucketed = _bucket_fingerprints(
        fingerprints, radius, shard_size * _SHARDS_PER_BUCKET
    )
    count = bucketed.count()
    bucket = xxhash64("mask", "bits")
    size = col("size")
    # Most buckets hold only two or three fingerprints, so pool small buckets into shared trees.
    pooled_bucket = when(
        size * 8 <= shard_size, pmod(bucket, lit(count // shard_size + 1))
    )
    shards = bucketed.groupBy(
        pooled_bucket.otherwise(bucket).alias("bucket"),
        pmod(xxhash64("fingerprint"), ceil(size / shard_size)).alias("shard"),
    ).agg(sort_array(collect_set("fingerprint")).alias("nodes"))

    @arrow_udf("array<int>")
    def build_trees(nodes: pa.Array) -> pa.Array:
        parent_arrays = [bk_tree.build_tree(shard.values.to_numpy()) for shard in nodes]
        return pa.array(parent_arrays, pa.list_(pa.int32()))

    def search_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["parents"], batch["probes"]):
                a, b = to_star_edges(
                    *bk_tree.search(*(x.values.to_numpy() for x in row), radius)
                )
                yield {"a": a, "b": b}

    trees = stage(shards.withColumn("parents", build_trees("nodes")))
    probes = trees.select(
        "bucket", col("shard").alias("origin"), col("nodes").alias("probes")
    )
    hinted_trees = broadcast_if_small(trees, count * _TREE_NODE_BYTES, broadcast_bytes)
    shard_pairs = probes.join(hinted_trees, "bucket").where(
        col("origin") <= col("shard")
    )
    return shard_pairs.mapInArrow(
        lambda batches: coalesce_batches(search_trees(batches)), "a long, b long"
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to ``(mask, bits)`` buckets with ``size`` from 2 to ``max_bucket_size``.

    By the pigeonhole principle, two fingerprints within the radius agree on at least one of any
    ``radius + 1`` disjoint sets of bits. Oversized buckets are split again in the same way, using
    the bits that are not yet in their mask.
    """
    is_oversized = col("size") > max(max_bucket_size, 2**radius)
    pending = fingerprints.select("fingerprint", _signed_long_literal(0).alias("mask"))
    masks, completed = {0}, []
    while True:
        child_masks = {mask: _refine_mask(mask, radius + 1) for mask in masks}
        mask_lookup = map_from_arrays(
            array(*map(_signed_long_literal, child_masks)),
            array(
                *(
                    array(*map(_signed_long_literal, children))
                    for children in child_masks.values()
                )
            ),
        )
        keyed = pending.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        if completed:
            keyed = keyed.distinct()
        keyed = keyed.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        sizes = (
            keyed.groupBy("mask", "bits")
            .agg(F.count("*").alias("size"))
            .where("size > 1")
        )
        bucketed, num_pending = stage_and_count(
            lookup_join(keyed, sizes, ["mask", "bits"]), is_oversized
        )
        completed.append(bucketed.where(~is_oversized))
        if not num_pending:
            return union_all(completed)
        pending, masks = bucketed.where(is_oversized), set().union(
            *child_masks.values()
        )


def _refine_mask(mask: int, num_parts: int) -> list[int]:
    free_bits = [1 << bit for bit in range(bk_tree.BITS) if not mask >> bit & 1]
    return [mask | sum(free_bits[part::num_parts]) for part in range(num_parts)]


def _signed_long_literal(unsigned: int) -> Column:
    return lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("long")
