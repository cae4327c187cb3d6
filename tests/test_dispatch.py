"""Dispatch runs day by day and produces the same emails however the days are split across calls."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, input_file_name, lit, struct

from gavelpost.jobs import cycle, dispatch
from gavelpost.jobs.dispatch import DISPATCH, dispatch_until, dispatched_reminder_emails
from gavelpost.operators import quotas
from gavelpost.storage.runs import (
    AUDIT,
    DISPATCHED,
    DISPATCHED_EMAILS,
    OUTBOX,
    RunStore,
)
from tests.support import RUN, days, make_df, hours, make_tables, values, watched

QUEUE_SCHEMA = "box int, place int, spells array<struct<day: int, counts: boolean>>"


def compute_dispatch_days(spark, rows, **options):
    columns = map(col, ("box", "place", "spells"))
    scheduled_df = quotas.schedule_under_daily_quota(
        make_df(spark, rows, QUEUE_SCHEMA), *columns, quota=3, **options
    )
    return values(scheduled_df, "box", "place", "day")


def reference_dispatch_days(rows, num_days):
    quota_used = dict.fromkeys((mailbox for mailbox, *_ in rows), 0)
    for mailbox, position, periods in sorted(rows):
        day = quota_used[mailbox] // 3
        quota_used[mailbox] += [
            uses_quota for start_day, uses_quota in periods if start_day <= day
        ][-1]
        yield mailbox, position, day if day < num_days else None


@pytest.mark.parametrize("days", [1, 1000])
def test_chunked_scheduling_matches_sequential_reference(spread_spark, days):
    rng = random.Random(2)

    def generate_periods():
        return [
            (day, rng.random() < 0.7)
            for day in [0, *sorted(rng.sample(range(1, 20), 2))]
        ]

    rows = [
        (mailbox, position, generate_periods())
        for mailbox, size in enumerate((1, 9, 60))
        for position in range(size)
    ]
    actual = compute_dispatch_days(spread_spark, rows, days=days, chunk_rows=16)
    assert actual == list(reference_dispatch_days(rows, days))


def test_queues_can_start_at_any_position(spark):
    position_ranges = [range(4), range(33, 38), range(14, 20), range(-3, 3)]
    rows = [
        (mailbox, position, [(0, True)])
        for mailbox, positions in enumerate(position_ranges)
        for position in positions
    ]
    assert compute_dispatch_days(spark, rows, days=9, chunk_rows=16) == list(
        reference_dispatch_days(rows, 9)
    )


def test_mailbox_with_messages_expiring_daily_is_scheduled_in_one_pass(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quotas, "scan_in_order", lambda *_, **__: pytest.fail("a second pass")
    )
    rows = [
        (1, position, [(0, True), (position // 13 + 1, position % 13 < 3)])
        for position in range(200)
    ]
    assert compute_dispatch_days(spark, rows, days=1000) == list(
        reference_dispatch_days(rows, 1000)
    )


def test_large_input_is_chunked_across_multiple_tasks(spark, monkeypatch):
    staged_dfs, original_stage = [], quotas.stage

    def stage_and_capture(chunks):
        staged_dfs.append(original_stage(chunks))
        return staged_dfs[-1]

    monkeypatch.setattr(quotas, "stage", stage_and_capture)
    periods = array(struct(lit(0).alias("day"), lit(True).alias("counts")))
    df = spark.range(60_000, numPartitions=1)
    quotas.schedule_under_daily_quota(
        df, col("id") % 100, col("id") / 100, periods, quota=3, days=1
    )
    per_task_df = (
        staged_dfs[0]
        .groupBy(input_file_name())
        .agg(F.sum(F.size("items")).alias("rows"))
    )
    row_counts = values(per_task_df, "rows")
    assert sum(row_counts) == 60_000 and max(row_counts) < 30_000


def test_reading_queued_messages_uses_shuffled_hash_join_without_sort(
    spread_spark, out, capsys
):
    store = RunStore(spread_spark, out)
    attempt = store.begin("registration", RUN.run_id)
    for table in (OUTBOX, AUDIT):
        attempt.write(table, table.read(spread_spark))
    attempt.commit()
    dispatch._read_queued_messages(store, RUN).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_incremental_dispatch_on_growing_feed_matches_single_call(spark, out):
    changes = [
        {"invoice_id": 2, "changed_on": hours(20), "op": "delete"},
        {
            "invoice_id": 3,
            "changed_on": hours(24),
            "total_payment": 30,
            "invoice_no": "R-3",
        },
        {"invoice_id": 3, "changed_on": hours(25), "total_payment": 100},
    ]

    def make_tables_as_of(day):
        return make_tables(
            spark,
            invoice=[{}] * 4,
            invoice_change=[
                change for change in changes if change["changed_on"] <= days(day)
            ],
            account_wording=[{"subject": "{subject_no}: {balance}"}],
        )

    store, offset = RunStore(spark, out), 0
    subjects_by_day = {
        0: ["1001: 100.00"],
        1: ["R-3: 70.00"],
        1.9: [],
        2: ["1001: 100.00"],
    }
    for day, subjects in subjects_by_day.items():
        dispatch_until(make_tables_as_of(day), store, RUN, days(day), limit=1)
        new_emails_df, offset = store.read_since(DISPATCHED_EMAILS, DISPATCH, offset)
        assert values(new_emails_df, "sent_at", "subject") == [
            (days(day), subject) for subject in subjects
        ]

    emails_df = dispatched_reminder_emails(
        spark, make_tables_as_of(9), RUN, out, limit=1, until=days(9)
    )
    assert values(emails_df, "subject_id", "body") == [(1, None), (3, None), (4, None)]
    assert values(emails_df) == values(
        dispatched_reminder_emails(spark, make_tables_as_of(9), limit=1)
    )
    message_ids = [
        values(store.read(table, DISPATCH), "message_id")
        for table in (DISPATCHED, DISPATCHED_EMAILS)
    ]
    assert message_ids[0] == message_ids[1]


def test_lots_are_scanned_once_for_the_run_and_all_its_emails(spark):
    invoice_lot_pairs = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, None),
        (2, 2),
        (2, 3),
        (3, 3),
        (None, 1),
    ]
    tables = make_tables(
        spark,
        invoice=[{"invoice_status_id": 2}] * 3,
        invoice_item=[
            {"invoice_id": invoice_id, "lot_item_id": lot_id}
            for invoice_id, lot_id in invoice_lot_pairs
        ],
        lot_item=[{}, {}, {"id": 2}, {"id": 3, "active": None}],
        auction_lot_item=[{"lot_item_id": lot_id} for lot_id in (1, 1, 2, 3, None)],
        account_wording=[
            {"template_key": "pickup_reminder", "subject": "{lots} waiting"}
        ],
    )
    listings_df, rows_read = watched(tables.auction_lot_item)
    tables = tables.replace(auction_lot_item=listings_df)
    emails_df = dispatched_reminder_emails(spark, tables, limit=1, first_days=1)
    assert values(emails_df, "sent_at", "subject") == [
        (days(0), "2 waiting"),
        (days(1), "1 waiting"),
    ]
    # The only other scan comes from the registration job, which needs the lot closing times.
    assert rows_read.value <= 2 * 5


def test_both_dispatch_phases_share_staged_templates_and_never_call_count(
    spark, monkeypatch
):
    templates = [
        *[{"account_id": 1, "subject": "{subject_no}: {balance}", "body": None}] * 2,
        {"account_id": None, "subject": "of no account"},
    ]
    change = {"change_id": 1, "invoice_id": 2, "invoice_no": None, "total_payment": 30}
    changes = [change, change, {"invoice_id": None, "op": "delete"}]
    tables = make_tables(
        spark, invoice=[{}, {}], invoice_change=changes, account_wording=templates
    )
    templates_df, rows_read = watched(tables.account_wording)
    tables = tables.replace(account_wording=templates_df)
    monkeypatch.setattr(
        type(templates_df), "count", lambda _: pytest.fail("a pass just to count")
    )
    emails_df = dispatched_reminder_emails(spark, tables, limit=1, first_days=1)
    assert values(emails_df, "sent_at", "subject", "body") == [
        (days(0), "1001: 100.00", None),
        (days(1), "2: 70.00", None),
    ]
    # One scan checks for conflicting templates, and the other stages them.
    assert rows_read.value == 2 * len(templates)


def test_placed_messages_are_scanned_once_for_all_outboxes(spark, out, monkeypatch):
    original_place_messages = cycle.place_messages
    read_counters = []

    def place_and_count_reads(*args):
        placed_df, rows_read = watched(original_place_messages(*args))
        read_counters.append(rows_read)
        return placed_df

    monkeypatch.setattr(cycle, "place_messages", place_and_count_reads)
    store = RunStore(spark, out)
    dispatch_until(make_tables(spark, invoice=[{}] * 3), store, RUN, days(-1), limit=2)
    assert values(store.read(OUTBOX), "queue.place") == [1, 2]
    assert [rows_read.value for rows_read in read_counters] == [3]


def test_emails_are_not_dispatched_before_their_scheduled_day(spark, out):
    tables = make_tables(spark, invoice=[{}] * 3)
    options = {"limit": 1, "standard_wording": True}
    assert dispatched_reminder_emails(
        spark, tables, RUN, out, until=hours(-1), **options
    ).isEmpty()
    emails_df = dispatched_reminder_emails(
        spark, tables, RUN, out, until=hours(47), **options
    )
    subject = "Invoice 1001: 100.00 still to pay"
    assert values(emails_df, "sent_at", "subject") == [
        (days(0), subject),
        (days(1), subject),
    ]
