"""Tests for merging the change feed into stored invoices, ledgers and status histories."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from gavelpost.jobs import invoice_feed
from gavelpost.jobs.cycle import run_cycle
from gavelpost.plans import selection
from gavelpost.reports.receivables import invoice_ledger
from gavelpost.storage.files import StoragePath
from tests.support import (
    RUN,
    days,
    get_file_mtimes,
    hours,
    make_tables,
    values,
    watched,
)


@pytest.fixture(scope="module")
def tables(spark):
    def make_change(change_id, invoice_id, hour, **columns):
        return dict(
            change_id=change_id,
            invoice_id=invoice_id,
            changed_on=hours(hour),
            **columns,
        )

    return make_tables(
        spark,
        invoice=[{}, {}, {}],
        invoice_change=[
            make_change(2, 1, 5, total_payment=30),
            make_change(2, 1, 5, total_payment=30),
            make_change(1, 1, 5, invoice_status_id=2),
            make_change(9, 1, 1, op="delete"),
            make_change(3, 2, 2, op="delete"),
            make_change(4, 4, 3, op="insert"),
        ],
    )


def test_upsert_applies_latest_change_and_is_idempotent(spark, tables):
    merged_df = invoice_feed.invoice_upsert(spark, tables)
    origins = values(merged_df, "id", "total_payment", "origin")
    assert origins == [(1, 30, "replaced"), (3, None, "kept"), (4, None, "added")]

    invoices_df = merged_df.drop("origin")
    remerged_df = invoice_feed.invoice_upsert(
        spark, tables.replace(invoice=invoices_df)
    )
    assert values(remerged_df.drop("origin")) == values(invoices_df)


def test_incremental_ledger_refresh_matches_full_rebuild(spark, tables, out):
    assert values(invoice_feed.ledger_incremental_refresh(spark, tables, out)) == [
        (1, 1, "changed", 100, 70),
        (2, 1, "removed", 100, None),
        (4, 1, "added", None, 100),
    ]
    assert invoice_feed.ledger_incremental_refresh(spark, tables, out).isEmpty()

    merged_tables = tables.replace(invoice=invoice_feed.invoice_upsert(spark, tables))
    stored_df = invoice_feed.read_stored_ledger(spark, out)
    assert values(stored_df) == values(invoice_ledger(spark, merged_tables))


def test_out_of_order_batches_produce_same_tables_as_single_batch(
    spark, tables, tmp_path
):
    full_dir = str(tmp_path / "whole")
    incremental_dir = str(tmp_path / "parts")
    update_before_delete_df = tables.invoice_change.where("change_id = 3").replace(
        "delete", "update"
    )
    late_update_df = update_before_delete_df.withColumn(
        "change_id", lit(0).cast("bigint")
    )
    batches = [
        tables.invoice_change.where(f"change_id IN ({ids})")
        for ids in ("2, 3", "4, 9", "1")
    ]
    for batch_df in (*batches[:2], batches[2].union(late_update_df)):
        batch_tables = tables.replace(invoice_change=batch_df)
        merged_df = invoice_feed.invoice_upsert(spark, batch_tables, incremental_dir)
        invoice_feed.ledger_incremental_refresh(spark, batch_tables, incremental_dir)

    assert values(merged_df) == values(
        invoice_feed.invoice_upsert(spark, tables, full_dir)
    )
    invoice_feed.ledger_incremental_refresh(spark, tables, full_dir)
    ledgers = [
        values(invoice_feed.read_stored_ledger(spark, output_dir))
        for output_dir in (full_dir, incremental_dir)
    ]
    assert ledgers[0] == ledgers[1] and [row[0] for row in ledgers[0]] == [1, 3, 4]


def test_single_change_writes_one_file_and_matches_full_merge(spark, out):
    tables = make_tables(spark, invoice=[{}] * 100)
    changed_tables = make_tables(
        spark, invoice=[{}] * 100, invoice_change=[{"invoice_id": 42, "tax": 7}]
    )
    rows_before = values(
        invoice_feed.invoice_upsert(spark, tables, out, rows_per_file=10)
    )
    mtimes_before = get_file_mtimes(out)
    assert sum(path.suffix == ".parquet" for path in mtimes_before) == 10

    for _ in range(2):
        merged_df = invoice_feed.invoice_upsert(
            spark, changed_tables, out, rows_per_file=10
        )
        written_files = get_file_mtimes(out).items() - mtimes_before.items()
        assert sum(path.suffix == ".parquet" for path, _ in written_files) == 1
    assert (
        values(merged_df)
        == values(invoice_feed.invoice_upsert(spark, changed_tables))
        != rows_before
    )
    assert (
        values(
            invoice_feed.read_stored_invoices(StoragePath(spark, out) / "invoice", 0)
        )
        == rows_before
    )


def test_reminder_runs_resume_after_failure_following_a_merge(spark, out, monkeypatch):
    changes = [{"changed_on": days(day), "total_payment": day} for day in (7, 8)]
    tables = make_tables(spark, invoice=[{}], invoice_change=changes)

    def fail_in_second_week(tables, store, run, kinds):
        if run.now == days(7):
            raise ConnectionError
        run_cycle(tables, store, run, kinds)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(invoice_feed, "run_cycle", fail_in_second_week)
        invoice_feed.change_feed_reminder_runs(spark, tables, RUN, out)
    runs_df = invoice_feed.change_feed_reminder_runs(spark, tables, RUN, out, runs=2)
    reminders = values(runs_df, "run_at", "balance", "times_reminded")
    assert reminders == [(days(0), 100, 1), (days(7), 93, 2)]


def test_reminder_runs_join_lots_once_and_still_apply_invoice_changes(
    spark, out, monkeypatch
):
    tables = make_tables(
        spark,
        invoice=[{}],
        invoice_item=[{}],
        lot_item=[{}],
        auction_lot_item=[{}],
        invoice_change=[{"changed_on": days(1), "invoice_status_id": 2}],
    )
    monkeypatch.setattr(selection, "waiting_lots", Mock(wraps=selection.waiting_lots))
    runs_df = invoice_feed.change_feed_reminder_runs(spark, tables, RUN, out, runs=2)
    assert values(runs_df, "run_at", "kind") == [
        (days(0), "payment"),
        (days(7), "pickup"),
    ]
    assert selection.waiting_lots.call_count == 1


def test_reminder_runs_scan_change_feed_and_users_once(spark):
    changes = [{"changed_on": days(day), "total_payment": day} for day in (0, 7, 15)]
    tables = make_tables(spark, invoice=[{}], users=[{}, {}], invoice_change=changes)
    (changes_df, changes_read), (users_df, users_read) = map(
        watched, (tables.invoice_change, tables.users)
    )
    tables = tables.replace(invoice_change=changes_df, users=users_df)
    runs_df = invoice_feed.change_feed_reminder_runs(spark, tables, runs=2)
    assert values(runs_df, "run_at", "balance") == [(days(0), 100), (days(7), 93)]
    assert (changes_read.value, users_read.value) == (3, 2)


def test_resumed_runs_resolve_bidders_for_stored_invoices_and_edge_case_changes(
    spark, out
):
    users = [{}, {"email": None}, {}, {"id": 3}, {"user_status_id": None}]
    earlier_changes = [{"changed_on": days(0), "bidder_id": 2}]
    tables = make_tables(
        spark, invoice=[{}], users=users, invoice_change=earlier_changes
    )
    invoice_feed.change_feed_reminder_runs(spark, tables, RUN, out, runs=1)

    base_insert = {"op": "insert", "changed_on": days(14)}
    later_changes = [
        *[{**base_insert, "change_id": 2, "invoice_id": 2, "bidder_id": 3}] * 2,
        {**base_insert, "invoice_id": 3, "bidder_id": 5},
        {**base_insert, "invoice_id": 4, "bidder_id": None},
        {**base_insert, "invoice_id": 5, "changed_on": None},
    ]
    tables = make_tables(spark, invoice=[{}], users=users, invoice_change=later_changes)
    runs_df = invoice_feed.change_feed_reminder_runs(spark, tables, RUN, out, runs=3)
    assert values(runs_df, "run_at", "invoice_id", "user_id", "outcome") == [
        *((days(day), 1, 2, "missing_email") for day in (0, 7, 14)),
        *[(days(14), 2, 3, "queued")] * 2,
    ]


def test_status_history_keeps_zero_length_intervals(spark, tables):
    history_df = invoice_feed.invoice_status_history(spark, tables).where(
        "invoice_id IN (1, 3, 4)"
    )
    assert values(history_df) == [
        (1, 1, "pending", 1, None, hours(1)),
        (1, 2, "deleted", 1, hours(1), hours(5)),
        (1, 3, "paid", 1, hours(5), hours(5)),
        (1, 4, "pending", 1, hours(5), None),
        (3, 1, "pending", 1, None, None),
        (4, 1, "pending", 1, hours(3), None),
    ]
