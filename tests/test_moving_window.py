"""Tests that registrations are buffered until due and reminded once, with a 24-hour lead time."""

from dataclasses import replace

import pytest

from gavelpost.storage.batches import SegmentStore
from gavelpost.storage.runs import OUTBOX, RunStore
from gavelpost.streaming import calendar
from gavelpost.streaming.calendar import TickSchedule, stream_moving_window_reminders
from tests.support import NOW, RUN, days, hours, make_tables, running, values


@pytest.fixture
def run_until(spark, feed, out):
    def run(tables, end_hour):
        schedule = TickSchedule(NOW, hours(end_hour))
        result_df = stream_moving_window_reminders(
            spark, tables, RUN, out, feed, schedule
        )
        return values(result_df, "auction_id", "due_at", "outcome")

    return run


def queued(spark, out):
    return values(RunStore(spark, out).read(OUTBOX), "auction_id")


def test_registrations_are_queued_once_when_auction_is_due(
    spark, deliver, run_until, out
):
    tables = make_tables(spark, auction=[{"start_date_gmt": hours(50.5)}])
    deliver(
        "auction_bidder", {}, {"registered_on": None}, {"registered_on": hours(50.2)}
    )
    assert run_until(tables, 26.9) == [(1, None, "waiting")] * 3 and not queued(
        spark, out
    )
    assert run_until(tables, 27) == [
        (1, None, "waiting"),
        *[(1, hours(27), "queued")] * 2,
    ]

    deliver("auction_bidder", {"registered_on": hours(30.1)})
    assert run_until(tables, 51) == [
        (1, None, "missed"),
        *[(1, hours(27), "queued")] * 2,
        (1, hours(31), "queued"),
    ]
    assert len(set(values(RunStore(spark, out).read(OUTBOX), "message_id"))) == 3


def test_buffered_rows_reflect_rescheduled_closed_and_new_auctions(
    spark, deliver, update, run_until
):
    def make_auction(start_day, **columns):
        return {"start_date_gmt": days(start_day), **columns}

    tables = make_tables(
        spark, auction=[make_auction(2), make_auction(9), make_auction(2)]
    )
    deliver(
        "auction_bidder", *({"auction_id": auction_id} for auction_id in (1, 2, 3, 4))
    )
    assert run_until(tables, 0) == [
        (auction_id, None, "waiting") for auction_id in (1, 2, 3)
    ]
    update(
        "auction",
        make_auction(9),
        make_auction(2),
        make_auction(2, auction_status_id=3),
        make_auction(3),
    )
    expected = [(1, None, "waiting"), (2, days(1), "queued"), (4, days(2), "queued")]
    assert run_until(tables, 48) == expected


def test_wall_clock_mode_reads_only_segments_that_are_due(
    spark, deliver, out, monkeypatch
):
    tables = make_tables(
        spark, auction=[{"start_date_gmt": days(day)} for day in (1, 3, 30, 60)]
    )
    feed = deliver(
        "auction_bidder", *({"auction_id": auction_id} for auction_id in (1, 2, 3, 4))
    )
    feed = replace(feed, every="1 second", idle_seconds=0.5)
    now = [NOW]
    segment_counts = []
    original_open = SegmentStore.open

    def spy_open(store, manifest):
        segment_counts.append(len(manifest))
        return original_open(store, manifest)

    monkeypatch.setattr(calendar, "time_of_day", lambda: now[0])
    monkeypatch.setattr(SegmentStore, "open", spy_open)
    with running(
        spark, stream_moving_window_reminders, tables, RUN, out, feed
    ) as wait_until:
        wait_until(lambda: queued(spark, out) == [1])
        now[0] = days(2)
        wait_until(lambda: queued(spark, out) == [1, 2])
        assert segment_counts == [0, 1]


def test_tick_schedule_advances_monotonically_in_bounded_steps():
    schedule = TickSchedule(NOW, hours(5.9), tick_minutes=30, most_ticks=8)
    assert [schedule.advance(last_tick) for last_tick in (-1, 7, 11, 40)] == [
        7,
        11,
        11,
        40,
    ]
    assert TickSchedule(NOW, hours(-3)).advance(-1) == -1
