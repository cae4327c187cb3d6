"""Tests that range-partitioned and bucketed tables match plain ones with less I/O and shuffling."""

import random
import re
from itertools import pairwise

import pytest
from gavelpost.plans.reminders import find_unmatched_entries, with_entities
from gavelpost.storage.files import StoragePath
from gavelpost.storage.ranges import (
    KeyRangeFile,
    RangePartitionedTable,
    find_files_for_keys,
)
from tests.support import make_df, values

ROW_SCHEMA = "key bigint, value int"
SKEWED_LOT_ID = 7


def test_upserts_match_dict_and_keep_files_disjoint_and_bounded(spark, out):
    rng, expected = random.Random(5), {}
    table = RangePartitionedTable(
        StoragePath(spark, out), ROW_SCHEMA, "key", rows_per_file=20
    )
    out_of_range_keys = [*range(-60, 0), *range(2000, 2060), -(2**63), 2**63 - 1]
    batches = (
        range(0, 1000, 10),
        rng.sample(range(1000), 6),
        out_of_range_keys,
        [],
        [-1],
    )
    for batch_id, keys in enumerate(batches):
        table.upsert(make_df(spark, [(key, batch_id) for key in keys], ROW_SCHEMA))
        expected |= dict.fromkeys(keys, batch_id)
        assert values(table.read()) == sorted(expected.items())
        assert all(
            prev_file.last < next_file.first
            for prev_file, next_file in pairwise(table.files())
        )
        assert max(file.rows for file in table.files()) <= 40
    assert table.versions == 4 and table.read(0).count() == 100


def make_upserted_table(spark, out, keys, insert_flag_col=None, duplicate_keys=()):
    """Create a three-file table and upsert `keys`, optionally flagging which rows are inserts."""
    table = RangePartitionedTable(StoragePath(spark, out), ROW_SCHEMA, "key", 10)
    existing_keys = range(0, 300, 10)
    table.fill(
        make_df(
            spark, [(key, 0) for key in (*existing_keys, *duplicate_keys)], ROW_SCHEMA
        ),
        len(existing_keys),
    )
    updates_df = make_df(
        spark,
        [(key, 1, key not in existing_keys) for key in keys],
        f"{ROW_SCHEMA}, new boolean",
    )
    table.upsert(
        updates_df if insert_flag_col else updates_df.drop("new"), insert_flag_col
    )
    return table


def test_upsert_does_not_reread_written_files_when_inserts_are_flagged(
    spark, out, monkeypatch
):
    keys = [None, -5, 10, 15, 290, 400]
    baseline = make_upserted_table(spark, f"{out}/plain", keys)
    read_paths = []
    original_parquet = type(spark.read).parquet
    monkeypatch.setattr(
        type(spark.read),
        "parquet",
        lambda *args: read_paths.append(args[-1]) or original_parquet(*args),
    )
    flagged = make_upserted_table(spark, f"{out}/told", keys, "new")
    rewritten_dir = flagged.files()[0].path.split("/")[0]
    assert read_paths and not any(path.endswith(rewritten_dir) for path in read_paths)
    assert [file[:3] for file in flagged.files()] == [
        file[:3] for file in baseline.files()
    ]
    assert values(flagged.read()) == values(baseline.read())
    assert 400 in values(
        flagged.read(keys=make_df(spark, [(400,)], "key bigint")), "key"
    )


def test_upsert_loses_no_rows_with_duplicate_keys_and_max_records_per_file(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "12")
    keys = [1, 2, 3, 4, 5, 10]
    baseline, flagged = (
        make_upserted_table(session, f"{out}/{flag_col}", keys, flag_col, [10, 20])
        for flag_col in (None, "new")
    )
    assert len(baseline.files()) > 3 and values(flagged.read()) == values(
        baseline.read()
    )
    for file in flagged.files():
        file_keys = values(spark.read.parquet(f"{out}/new/{file.path}"), "key")
        assert (file.first, file.last) == (
            file_keys[0],
            file_keys[-1],
        ) and file.rows >= len(file_keys)


def test_second_concurrent_writer_fails(spark, out):
    first, second = (
        RangePartitionedTable(StoragePath(spark, out), ROW_SCHEMA, "key")
        for _ in range(2)
    )
    first.upsert(make_df(spark, [(1, 1)], ROW_SCHEMA))
    with pytest.raises(RuntimeError, match="another writer"):
        second.upsert(make_df(spark, [(2, 2)], ROW_SCHEMA))
    assert values(
        RangePartitionedTable(StoragePath(spark, out), ROW_SCHEMA, "key").read()
    ) == [(1, 1)]


def test_file_pruning_selects_exactly_the_files_whose_range_contains_a_key(spark):
    key_ranges = [[(1, 5), (5, 5), (5, 8), (11, 20), (30, 31)], [], [(0, 4), (9, 40)]]
    sorted_runs = [
        [KeyRangeFile(*bounds, 1, f"{n}{bounds}") for bounds in run]
        for n, run in enumerate(key_ranges)
    ]
    matched_files = find_files_for_keys(
        sorted_runs, make_df(spark, [(5,), (10,), (None,), (50,)], "key bigint")
    )
    assert [file[:2] for file in matched_files] == [(1, 5), (5, 5), (5, 8), (9, 40)]
