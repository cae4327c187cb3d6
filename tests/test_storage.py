"""Tests that table writes are atomic and never lose previously committed data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from gavelpost.storage.batches import AppendTable, KeyedTable, TimeRange
from gavelpost.storage.files import StoragePath
from gavelpost.storage.runs import RunConflictError, RunStore, RunTable
from gavelpost.storage.scratch import get_shared_folder, stage, staging_scope
from gavelpost.storage.versions import new_version, publish, read_published
from tests.support import days, make_df, values

SCHEMA = "key bigint, value string"
NOTES_TABLE = RunTable("notes", SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, SCHEMA)


def commit(store, run_id, notes_df):
    attempt = store.begin("payment", run_id)
    attempt.write(NOTES_TABLE, notes_df)
    attempt.commit()


def test_readers_see_previous_version_until_new_version_is_complete(spark, rows, out):
    table_path = StoragePath(spark, out)
    with pytest.raises(FileNotFoundError):
        read_published(table_path)
    publish(rows((1, "old")), table_path)
    with pytest.raises(KeyboardInterrupt), new_version(table_path) as version:
        rows((1, "half")).write.parquet(version.path)
        raise KeyboardInterrupt
    assert values(read_published(table_path), "value") == ["old"]
    publish(rows((1, "new")), table_path)
    assert values(read_published(table_path), "value") == ["new"]


def test_recommit_overwrites_only_the_same_run(spark, rows, out):
    store = RunStore(spark, out)
    for key, run_id in enumerate(["007", "7", "../a b/*", "007"]):
        commit(store, run_id, rows((key, run_id)))
    assert values(store.read(NOTES_TABLE)) == [(1, "7"), (2, "../a b/*"), (3, "007")]
    assert values(store.read(NOTES_TABLE, run_id="../a b/*"), "key") == [2]
    assert store.read_before(NOTES_TABLE, "payment", "007") is None
    assert values(store.read_before(NOTES_TABLE, "payment", "8"), "key") == [2]


def test_incremental_read_returns_each_committed_run_once(spark, rows, out):
    store = RunStore(spark, out)
    commit(store, "1", rows((1, "first")))
    store.begin("payment", "unfinished").write(
        NOTES_TABLE, rows((0, "never committed"))
    )
    first_df, offset = store.read_since(NOTES_TABLE, "payment")
    commit(store, "2", rows((2, "second")))
    second_df, offset = store.read_since(NOTES_TABLE, "payment", offset)
    empty_df, final_offset = store.read_since(NOTES_TABLE, "payment", offset)
    assert [values(df, "key") for df in (first_df, second_df, empty_df)] == [
        [1],
        [2],
        [],
    ]
    assert final_offset == offset


def test_overlapping_attempt_conflicts_with_earlier_commit(spark, rows, out):
    store = RunStore(spark, out)
    slow_attempt = store.begin("payment", "1")
    slow_attempt.write(NOTES_TABLE, rows((1, "slow")))
    commit(store, "2", rows((2, "quick")))
    with pytest.raises(RunConflictError):
        slow_attempt.commit()
    assert values(store.read(NOTES_TABLE), "value") == ["quick"]


def test_exactly_one_concurrent_commit_succeeds(spark, out):
    winners_table = RunTable("winners", "name string", "json")
    barrier = Barrier(4)

    def attempt_commit(run_id, name):
        attempt = RunStore(spark, out).begin("payment", run_id)
        attempt.write_record(winners_table, {"name": name})
        barrier.wait()
        attempt.commit()

    with ThreadPoolExecutor(4) as pool:
        for run_id in map(str, range(20)):
            futures = {
                name: pool.submit(attempt_commit, run_id, name) for name in "abcd"
            }
            errors = {
                name: type(future.exception()) for name, future in futures.items()
            }
            [winner] = (name for name in errors if errors[name] is not RunConflictError)
            assert RunStore(spark, out).read_record(
                winners_table, "payment", run_id
            ) == {"name": winner}


def test_time_range_read_scans_bounded_number_of_files_as_history_grows(spark, out):
    schema = "at timestamp_ntz"
    table = AppendTable(StoragePath(spark, out), schema, "at", merge_at=2)
    file_counts = []
    for batch_id in range(21):
        table.append(batch_id, make_df(spark, [(days(batch_id),)], schema))
        file_counts.append(
            len(table.read(during=TimeRange(days(batch_id - 1))).inputFiles())
        )
    assert file_counts[14:] == file_counts[7:14] and max(file_counts) <= 4

    table.append(21, make_df(spark, [(days(0.5),)], schema))
    assert values(table.read(during=TimeRange(days(0), days(1))), "at") == [
        days(0),
        days(0.5),
        days(1),
    ]
    assert (table.read(as_of=9).count(), table.read().count()) == (10, 22)


def test_append_is_idempotent_per_batch_id(spark, rows, out):
    table = AppendTable(StoragePath(spark, out), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in [(0, "a"), (1, "b"), (1, "again")]:
        table.append(batch_id, rows((batch_id, value)))
    assert values(table.read(), "value") == ["a", "b"]


@pytest.mark.parametrize("merge_at", [2, 16])
def test_upsert_results_match_with_and_without_compaction(spark, rows, out, merge_at):
    table = KeyedTable(StoragePath(spark, out), SCHEMA, ["key"], merge_at=merge_at)
    table.upsert(0, rows((1, "a"), (2, "b"), (3, "c")))
    table.upsert(1, rows((2, None)), removed=rows((2, "b"), (3, "c")))
    table.upsert(2, rows((3, "back")), removed=rows((1, "a"), (9, "never there")))

    assert table.batches() == 3
    assert values(table.read()) == [(2, None), (3, "back")]
    assert values(table.read(as_of=1)) == [(1, "a"), (2, None)]
    assert values(table.read(within=rows((3, None)).select("key"))) == [(3, "back")]


def test_staging_scope_cleans_up_only_its_own_files(spark, rows):
    def is_on_disk(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = stage(rows((1, "a")))
    with staging_scope():
        scoped_df = stage(rows((2, "b")))
        assert is_on_disk(scoped_df)
    assert is_on_disk(unscoped_df) and not is_on_disk(scoped_df)
    assert (
        get_shared_folder(spark).path.removeprefix("file:")
        in unscoped_df.inputFiles()[0]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///w"}, sparkContext=context
    )
    assert get_shared_folder(configured_session).path == "hdfs:///w"
