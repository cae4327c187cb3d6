"""Tests that shards are balanced by byte size, co-locate identical texts and have contiguous slots."""

import heapq
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from gavelpost.llm import sharding
from gavelpost.llm.queries import balanced_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, values


def compute_shard_totals(sizes, assignments, loads):
    added = Counter()
    for size, shard in zip(sizes, assignments):
        added[shard] += size
    return [load + added[shard] for shard, load in enumerate(loads)]


def load_imbalance(loads):
    return max(loads) - min(loads)


def test_differencing_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(
        compute_shard_totals(sizes, sharding.difference(sizes, [0, 0]), [0, 0])
    ) == [14, 16]


def test_differencing_stays_within_approximation_bound():
    rng, loads = random.Random(1), [0] * 3
    for _ in range(20):
        sizes = [rng.randint(1, 100) for _ in range(7)]
        optimal = min(
            max(compute_shard_totals(sizes, assignments, loads))
            for assignments in product(range(3), repeat=7)
        )
        actual = max(
            compute_shard_totals(sizes, sharding.difference(sizes, loads), loads)
        )
        assert optimal <= actual <= (4 / 3 - 1 / 9) * optimal


def test_sizes_and_checksums_use_utf8_bytes(spark, tmp_path):
    sharded_df = balanced_shards(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    )
    texts = [(text or "").encode() for _, text, *_ in EDGE_CASE_DOCUMENTS]
    expected = sorted((len(text) + 1, zlib.crc32(text)) for text in texts)
    assert values(sharded_df, "size", "text_crc32") == expected


def test_differencing_outperforms_greedy_largest_first():
    rng = random.Random(0)
    sizes = [rng.randint(10_000, 1_000_000) for _ in range(500)]
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_loads, greedy_loads[0] + size)
    assert 10 * load_imbalance(
        compute_shard_totals(sizes, sharding.difference(sizes, [0] * 8), [0] * 8)
    ) < load_imbalance(greedy_loads)


def test_new_items_go_to_least_loaded_shards():
    loads = [0, 30, 10]
    assert compute_shard_totals(
        [10] * 5, sharding.difference([10] * 5, loads), loads
    ) == [30, 30, 30]


def test_multiple_buckets_balance_shards_despite_skewed_group(spread_spark):
    rng = random.Random(1)
    rows = [
        (n, n if n % 3 else 0, rng.randint(1, 3000) if n % 3 else 900)
        for n in range(3000)
    ]
    input_df = make_df(spread_spark, rows, "doc_id bigint, family bigint, size bigint")
    sharded_df = sharding.assign_shards(
        input_df, 4, col("size"), col("family"), bucket_groups=200
    )
    sharded_rows = sharded_df.collect()
    assert len({row.shard for row in sharded_rows if row.family == 0}) == 1
    assert (
        load_imbalance(
            compute_shard_totals(
                [r.size for r in sharded_rows], [r.shard for r in sharded_rows], [0] * 4
            )
        )
        < 50
    )


def test_edge_case_rows_each_get_one_slot(spread_spark):
    docs = documents(
        spread_spark, [prose(n % 20) for n in range(50)], EDGE_CASE_DOCUMENTS
    )
    conflicting_df = with_conflicting_columns(docs, "shard", "group", "row", "bytes")
    sharded_rows = sharding.assign_shards(conflicting_df, 3).collect()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert Counter(row[:5] for row in sharded_rows) == Counter(
        map(tuple, docs.collect())
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert {(row.group, row["odd.name"]) for row in sharded_rows} == {("mine", "mine")}
    assert min(map(len, slots_by_shard.values())) == 1


def test_written_shards_are_in_slot_order(spark, out):
    sharding.write_shards(documents(spark, map(prose, range(30))), out, shards=3)
    for shard in range(3):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(10))
