"""Byte-balanced sharding that never splits a group, using Karmarkar-Karp differencing.

Differencing handles the largest items first, so groups are assigned in size tiers (the ``wave``
column), from largest to smallest. Each tier is hash-partitioned into buckets of bounded size. Each
bucket runs differencing on its groups plus its share of the current imbalance, so the small groups
in later tiers correct the skew left by the large ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from gavelpost.llm.frames import skew_aware_lookup_join, text_or_empty, unpack
from gavelpost.operators.joins import union_all
from gavelpost.operators.ordered import add_row_numbers
from gavelpost.storage.scratch import stage

# Groups in the same tier differ in size by less than this factor.
_SIZE_TIER_RATIO = 64.0


def text_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text plus one for a separator. Null counts as empty."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def text_digest(text: Column | str = "text") -> Column:
    """Return a truncated SHA-256 digest of a text. Null and empty texts have the same digest."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def difference(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard index of each item, given the existing ``loads`` of the shards.

    Each item starts as its own partial partition, and the loads form one more. The two partitions
    with the largest spread are merged, pairing the largest subset of one with the smallest of the
    other, until one remains. A subset is a ``(total, members)`` pair; the load subsets start with
    a sentinel member that identifies their shard.
    """
    num_items, shards = len(sizes), len(loads)

    def heap_entry(subsets: list[tuple[int, list[int]]], tiebreaker: int) -> tuple:
        subsets.sort(key=lambda subset: -subset[0])
        return subsets[-1][0] - subsets[0][0], tiebreaker, subsets

    heap = [
        heap_entry(
            [(load, [num_items + shard]) for shard, load in enumerate(loads)], -1
        )
    ]
    for item, size in enumerate(sizes):
        heap.append(
            heap_entry([(size, [item]), *((0, []) for _ in range(shards - 1))], item)
        )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        pairs = zip(first, reversed(second))
        heapq.heappush(
            heap, heap_entry([(a[0] + b[0], a[1] + b[1]) for a, b in pairs], tiebreaker)
        )

    assignments = [0] * num_items
    for _, members in heap[0][2]:
        *items, shard = sorted(members)
        for item in items:
            assignments[item] = shard - num_items
    return assignments


def assign_shards(
    rows: DataFrame,
    shards: int = 16,
    size: Column | None = None,
    group_key: Column | None = None,
    order_by: str = "doc_id",
    bucket_groups: int = 4096,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a gapless 0-based index in the shard by ``order_by``.

    A group is never split, so one that exceeds an even share gets its own shard. Null group keys
    form one group, null sizes count as zero, and duplicate rows get consecutive slots. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.

    Args:
        rows: The rows to shard. All columns are shuffled, so pass only those needed.
        shards: The number of shards.
        size: The row size in bytes; defaults to ``text_size()``.
        group_key: Rows with the same key go to the same shard; defaults to ``text_digest()``.
        order_by: The column that orders the slots, with nulls first.
        bucket_groups: The average number of groups that a task processes at a time. Keep it at
            least 100 times ``shards``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = stage(
        rows.select(
            struct("*").alias("row"),
            col(order_by).alias("order"),
            monotonically_increasing_id().alias("serial"),
            struct(
                (text_digest() if group_key is None else group_key).alias("key")
            ).alias("group"),
            greatest(text_size() if size is None else size, lit(0))
            .cast("long")
            .alias("bytes"),
        )
    )
    groups = keyed.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    sharded = skew_aware_lookup_join(
        keyed, _assign_groups_to_shards(groups, shards, bucket_groups), "group"
    )
    numbered = add_row_numbers(
        sharded, ["shard"], ["order", "group", "serial"], "number"
    )
    return unpack(numbered, shard=col("shard"), slot=col("number") - 1)


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded = assign_shards(docs, shards)
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, bucket_groups: int
) -> DataFrame:
    """Map each ``group`` to a ``shard``. Only per-tier and per-shard totals are collected."""
    tier = floor(log(_SIZE_TIER_RATIO, greatest("bytes", lit(1))))
    groups = stage(groups.withColumn("wave", tier))
    tier_stats = groups.groupBy("wave").agg(F.count("*"), F.sum("bytes")).collect()
    loads = [0] * shards
    assignments = [groups.limit(0).select("group", lit(0).alias("shard"))]
    for tier_id, count, total in sorted(tier_stats, reverse=True):
        tier_groups = groups.where(col("wave") == tier_id)
        assigned = stage(
            _assign_size_tier(
                tier_groups, math.ceil(count / bucket_groups), total, tuple(loads)
            )
        )
        for shard, added_bytes in assigned.groupBy("shard").sum("bytes").collect():
            loads[shard] += added_bytes
        assignments.append(assigned.select("group", "shard"))
    return union_all(assignments)


def _assign_size_tier(
    groups: DataFrame, num_buckets: int, tier_bytes: int, loads: Sequence[int]
) -> DataFrame:
    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("bytes", "descending"), ("draw", "ascending")])
        sizes = bucket["bytes"].to_pylist()
        bucket_bytes, min_load = sum(sizes), min(loads)
        scaled_loads = [
            (load - min_load) * bucket_bytes // max(tier_bytes, 1) for load in loads
        ]
        shard_ids = pa.array(difference(sizes, scaled_loads), pa.int32())
        return bucket.select(["group", "bytes"]).append_column("shard", shard_ids)

    bucketed = groups.withColumn("draw", xxhash64("group"))
    bucketed = bucketed.withColumn("bucket", pmod("draw", lit(num_buckets)))
    schema = groups.select("group", "bytes", lit(0).alias("shard")).schema
    return bucketed.groupBy("bucket").applyInArrow(assign_bucket, schema)
