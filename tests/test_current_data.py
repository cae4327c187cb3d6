"""Check that running streams use the latest tables and buffer rows until their bidder exists."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gavelpost.storage.batches import KeyedTable
from gavelpost.storage.files import StoragePath
from gavelpost.storage.runs import OUTBOX, RunAttempt, RunStore
from gavelpost.storage.versions import new_version
from gavelpost.streaming.decisions import (
    stream_payment_decisions,
    stream_pickup_decisions,
    stream_registration_decisions,
    read_streamed_reminders,
)
from gavelpost.streaming.invoices import stream_reminder_cooldown
from gavelpost.streaming.registrations import stream_hourly_registrations
from tests.support import (
    RUN,
    get_file_mtimes,
    hours,
    make_tables,
    running,
    values,
    write_tables,
)


def read_outcomes(spark, out):
    return values(
        read_streamed_reminders(spark, out),
        "subject_id",
        "user_id",
        "waited",
        "outcome",
    )


def test_running_stream_picks_up_new_bidders_and_template_changes(
    spark, deliver, update, out
):
    feed = deliver("invoice", {"id": 1}, {"id": 2, "bidder_id": 2})
    feed = replace(feed, every="1 second", idle_seconds=0.5)
    with running(
        spark, stream_payment_decisions, make_tables(spark), RUN, out, feed
    ) as wait_until:
        wait_until(lambda: (2, 2, True, "awaiting_user") in read_outcomes(spark, out))
        update("users", {}, {})
        wait_until(lambda: (2, 2, True, "queued") in read_outcomes(spark, out))

        disabled_templates = [{"template_key": "payment_reminder", "disabled": True}]
        update("accounts", {"email_templates": disabled_templates})
        update("users", {}, {}, {})
        deliver("invoice", {"id": 3, "bidder_id": 2})
        wait_until(lambda: len(read_outcomes(spark, out)) > 2)
    assert read_outcomes(spark, out) == [
        (1, 1, False, "queued"),
        (2, 2, True, "queued"),
        (3, 2, False, "template_disabled"),
    ]
    assert values(RunStore(spark, out).read(OUTBOX), "context.invoice_id") == [1, 2]


def test_pending_registrations_keep_duplicates_and_drop_ineligible_users(
    spark, deliver, update, out
):
    tables = make_tables(spark, auction=[{}])
    feed = deliver(
        "auction_bidder", *({"user_id": user_id} for user_id in (2, 2, 3, 4))
    )
    stream_registration_decisions(spark, tables, RUN, out, feed)
    update("users", {}, {}, {"flag": 2})
    stream_registration_decisions(spark, tables, RUN, out, feed)
    assert read_outcomes(spark, out) == [
        *[(1, 2, True, "queued")] * 2,
        (1, 4, True, "awaiting_user"),
    ]

    commit_mtimes = get_file_mtimes(Path(out, "commits"))
    stream_registration_decisions(spark, tables, RUN, out, feed)
    assert get_file_mtimes(Path(out, "commits")) == commit_mtimes


@pytest.mark.parametrize("committed", [False, True])
def test_bidder_added_between_crash_and_restart_is_reminded_exactly_once(
    spark, deliver, update, out, monkeypatch, committed
):
    tables = make_tables(spark)
    feed = deliver("invoice", {"bidder_id": 2})
    original_commit = RunAttempt.commit

    def simulate_crash(attempt):
        if committed:
            original_commit(attempt)
        raise ConnectionError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunAttempt, "commit", simulate_crash)
        stream_payment_decisions(spark, tables, RUN, out, feed)
    update("users", {}, {})
    stream_payment_decisions(spark, tables, RUN, out, feed)
    assert read_outcomes(spark, out) == [(1, 2, committed, "queued")]


def test_running_stream_switches_to_newer_snapshot(spark, deliver, tmp_path, out):
    def publish_snapshot(row_count):
        ids = range(1, row_count + 1)
        with new_version(StoragePath(spark, str(tmp_path / "snapshot"))) as version:
            write_tables(
                version.path,
                accounts=[{}],
                users=[{}],
                invoice=[{"invoice_status_id": 2} for _ in ids],
                lot_item=[{} for _ in ids],
                auction_lot_item=[{"lot_item_id": lot_item_id} for lot_item_id in ids],
            )

    publish_snapshot(1)
    source = str(tmp_path / "snapshot")
    feed = replace(deliver("invoice_item", {}), every="1 second")
    with running(spark, stream_pickup_decisions, source, RUN, out, feed) as wait_until:
        wait_until(lambda: read_outcomes(spark, out))
        publish_snapshot(2)
        deliver("invoice_item", {"lot_item_id": 2}, {"invoice_id": 2, "lot_item_id": 2})
        wait_until(lambda: len(read_outcomes(spark, out)) > 1)
    assert read_outcomes(spark, out) == [
        (1, 1, False, "queued"),
        (2, 1, False, "queued"),
    ]


def test_running_cooldown_stream_picks_up_new_bidders_and_frequencies(
    spark, deliver, update, out
):
    def count_committed_batches():
        return len(list(Path(out).glob("*/checkpoint/commits/[0-9]*")))

    tables = make_tables(spark)
    feed = deliver("invoice_change", {})
    live_feed = replace(feed, every="1 second")
    with running(spark, stream_reminder_cooldown, tables, out, live_feed) as wait_until:
        wait_until(count_committed_batches)
        update("users", {}, {})
        update("auction_parameters", {"payment_frequency_hours": 2})
        follow_up_change = {"change_id": 2, "changed_on": hours(3)}
        deliver("invoice_change", follow_up_change, {"change_id": 3, "bidder_id": 2})
        wait_until(lambda: count_committed_batches() > 1)
    assert values(stream_reminder_cooldown(spark, tables, out, feed), "change_id") == [
        1,
        2,
        3,
    ]


def test_replayed_batch_reads_same_table_versions(
    spark, deliver, update, out, monkeypatch
):
    def simulate_crash(*_):
        raise ConnectionError("simulated crash")

    tables = make_tables(spark)
    feed = deliver("auction_bidder", {})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        stream_hourly_registrations(spark, tables, out, feed)
    # The first row is already quarantined, so the replay must not also count it.
    update("auction", {})
    counts_df = stream_hourly_registrations(
        spark, tables, out, deliver("auction_bidder", {}, {})
    )
    assert values(counts_df, "registrations") == [2]
