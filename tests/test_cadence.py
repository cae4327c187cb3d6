"""Tests for the frequency gate and cursor maintenance."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from gavelpost import Run
from gavelpost.domain import DEFAULT_RUN, PICKUP
from gavelpost.jobs.cursors import last_run_import, reminder_state_advance
from gavelpost.plans.reminders import get_advancing_cursors
from gavelpost.reports.gates import frequency_gate, payment_gate_variants
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import read_published
from tests.support import NOW, get_file_mtimes, hours, make_tables, values

# Each case is (last run, script interval, frequency, expected verdict).
GATE_CASES = [
    (None, None, 24, "no_cursor"),
    (None, 0, 24, "no_cursor"),
    (None, None, 0, "no_cursor"),
    (None, 1, 24, "pass"),
    (hours(-23), 1, 24, "cooling"),
    (hours(-24), 1, 24, "pass"),
    (hours(-24) + timedelta(milliseconds=900), 1, 24, "pass"),
    (hours(-25), None, 24, "pass"),
    (hours(5), 1, 24, "cooling"),
    (hours(-100), 1, 0, "off"),
    (hours(-100), 1, -1, "off"),
    (hours(-100), 1, None, "off"),
]


def make_cursor(account_id, last_run, interval=1, kind="payment"):
    return dict(
        account_id=account_id,
        kind=kind,
        last_run=last_run,
        script_interval_hours=interval,
    )


def frequencies(payment, pickup):
    return {"payment_frequency_hours": payment, "pickup_frequency_hours": pickup}


def test_frequency_gate_verdicts(spark):
    tables = make_tables(
        spark,
        accounts=[{} for _ in GATE_CASES],
        auction_parameters=[frequencies(case[2], 24) for case in GATE_CASES],
        reminder_state=[
            make_cursor(account_id, *case[:2])
            for account_id, case in enumerate(GATE_CASES, start=1)
        ],
    )
    actual = values(
        frequency_gate(spark, tables).where("kind = 'payment'"), "account_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == [case[-1] for case in GATE_CASES]


def test_payment_gate_variants_pass_different_accounts(spark):
    tables = make_tables(
        spark,
        accounts=[{}, {}, {}],
        auction_parameters=[
            frequencies(24, 48),
            frequencies(24, 0),
            frequencies(0, 24),
        ],
        reminder_state=[
            make_cursor(account_id, hours(-30)) for account_id in (1, 2, 3)
        ],
    )
    passing = values(
        payment_gate_variants(spark, tables).where("passes"), "account_id", "variant"
    )
    assert passing == [
        (1, "corrected"),
        (2, "corrected"),
        (2, "legacy"),
        (3, "current"),
    ]


@pytest.mark.parametrize(
    ("main_account", "passing"), [(None, []), (2, [1, 2, 3]), (3, [])]
)
def test_main_account_frequency_applies_to_all_accounts(spark, main_account, passing):
    tables = make_tables(
        spark,
        accounts=[{}, {}, {}],
        auction_parameters=[frequencies(24, 0), frequencies(0, 24)],
    )
    run = replace(DEFAULT_RUN, main_account_id=main_account)
    assert values(get_advancing_cursors(tables, PICKUP, run), "account_id") == passing


def test_advance_upserts_cursors_and_preserves_previous_version(spark, out):
    subsecond_time = hours(-1) + timedelta(microseconds=7)
    tables = make_tables(
        spark,
        reminder_state=[
            make_cursor(1, hours(-30), 6),
            make_cursor(1, subsecond_time, 6, kind="pickup"),
            make_cursor(99, hours(-30), 6),
        ],
    )
    assert values(reminder_state_advance(spark, tables, out=out)) == [
        (1, "payment", NOW, 6, "advanced"),
        (1, "pickup", subsecond_time, 6, "kept"),
        (1, "registration", NOW, 72, "inserted"),
        (99, "payment", hours(-30), 6, "kept"),
    ]
    first_version_mtimes = get_file_mtimes(out)
    reminder_state_advance(spark, tables, out=out)
    assert first_version_mtimes.items() < get_file_mtimes(out).items()


def test_import_converts_local_cursors_to_utc(spark, out):
    cases = [
        ("America/New_York", "2024-01-15 07:00:00.900", "2024-01-15 12:00:00"),
        ("America/New_York", "2024-07-15 08:00:00", "2024-07-15 12:00:00"),
        ("America/New_York", "2023-03-12 02:30:00", "2023-03-12 07:30:00"),
        ("America/New_York", "2023-11-05 01:30:00", "2023-11-05 05:30:00"),
        ("Asia/Kolkata", "2024-01-15 05:30:00", "2024-01-15 00:00:00"),
        ("ROC", "2024-07-15 20:00:00", "2024-07-15 12:00:00"),
        ("PST", "2024-01-15 07:00:00", "2024-01-15 07:00:00"),
        ("+02:00", "2024-01-15 07:00:00", "2024-01-15 07:00:00"),
        (None, "1969-12-31 23:59:59.500", "1969-12-31 23:59:59"),
    ]
    tables = make_tables(
        spark,
        accounts=[{"time_zone": zone} for zone, _, _ in cases],
        reminder_state=[
            make_cursor(account_id, datetime.fromisoformat(local_time))
            for account_id, (_, local_time, _) in enumerate(cases, start=1)
        ],
    )
    imported = values(last_run_import(spark, tables, out), "account_id", "last_run_utc")
    assert [str(time) for _, time in imported] == [utc for _, _, utc in cases]
    assert values(
        read_published(StoragePath(spark, out) / "unknown_zones"), "account_id"
    ) == [7, 8, 9]


def test_run_normalizes_timestamp_to_whole_utc_seconds():
    local_time = datetime(
        2024, 1, 15, 2, 0, 0, 999, tzinfo=timezone(timedelta(hours=2))
    )
    assert Run("1", local_time).now == NOW


@pytest.mark.parametrize(
    "change", [{"run_id": ""}, {"run_id": 7}, {"names": {"invoice": "x"}}]
)
def test_run_rejects_invalid_arguments(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_RUN, **change)
