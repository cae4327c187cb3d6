"""Tests for due auction selection and reminder audience eligibility."""

from dataclasses import replace

from pyspark.sql.functions import col

from gavelpost.domain import DEFAULT_RUN
from gavelpost.functions.times import add_hours
from gavelpost.jobs.backfill import due_auctions_backfill
from gavelpost.operators.deadlines import first_lot_close
from gavelpost.plans import selection
from gavelpost.reports.schedule import due_auctions, reminder_window_coverage
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import read_published
from tests.support import hours, make_tables, values

SECOND = 1 / 3600

# (last run, interval, lead time, anchor, expected due), in hours; timestamps are offsets from now.
WINDOW_CASES = {
    "on the lower bound": (-2, 2, 24, 22, True),
    "just before it": (-2, 2, 24, 22 - SECOND, False),
    "on the upper bound": (-2, 2, 24, 24, True),
    "just after it": (-2, 2, 24, 24 + SECOND, False),
    "the last run's fraction of a second is dropped": (
        -2 + SECOND / 2,
        2,
        24,
        22,
        True,
    ),
    "a lead equal to the interval ignores the last run": (-4, 2, 2, -1, False),
    "short lead": (-2, 2, 1, 0.5, True),
    "in the gap that a short lead leaves": (-2, 2, 1, 1.5, False),
    "already started, after an outage": (-48, 2, 24, -6, True),
    "zero lead": (-2, 2, 0, 0, True),
    "negative lead": (-2, 2, -1, -0.5, False),
    "no lead": (-2, 2, None, 0, False),
    "a first run looks back one interval": (None, 2, 24, 22, True),
    "and no further": (None, 2, 24, 21, False),
    "a last run in the future": (1, 2, 24, 24, False),
    "a last run with a zero interval": (-2, 0, 24, 23, True),
    "a last run without an interval": (-2, None, 24, 23, False),
    "neither": (None, None, 24, 23, False),
    "a zero interval and no last run": (None, 0, 24, 24, False),
}


def make_cursor(last_run, interval, account_id=1):
    return {
        "account_id": account_id,
        "kind": "registration",
        "last_run": None if last_run is None else hours(last_run),
        "script_interval_hours": interval,
    }


def test_reminder_window(spark, out, caplog):
    cases = dict(enumerate(WINDOW_CASES.values(), start=1))
    tables = make_tables(
        spark,
        accounts=[{} for _ in cases],
        auction_parameters=[{"reg_reminder_email": case[2]} for case in cases.values()],
        reminder_state=[
            make_cursor(*case[:2], account_id=case_id)
            for case_id, case in cases.items()
        ],
        auction=[
            {"account_id": n, "start_date_gmt": hours(case[3])}
            for n, case in cases.items()
        ],
    )
    case_names = dict(enumerate(WINDOW_CASES, start=1))
    due_cases = [
        case_names[case_id]
        for case_id in values(due_auctions(spark, tables, out=out), "auction_id")
    ]
    assert due_cases == [name for name, case in WINDOW_CASES.items() if case[-1]]

    error_ids = values(
        read_published(StoragePath(spark, out) / "cursor_errors"), "account_id"
    )
    assert [case_names[case_id] for case_id in error_ids] == [
        "a last run without an interval"
    ]
    assert "no script interval" in caplog.text


def test_timed_auction_is_anchored_on_earliest_eligible_lot_close(spark):
    def listing(auction_id, end_date, status=1):
        return {
            "auction_id": auction_id,
            "end_date_gmt": end_date,
            "lot_status_id": status,
        }

    timed = {"auction_type": "timed"}
    wrong_case = {"auction_type": "Timed"}
    in_window, before_window = hours(5), hours(-5)
    tables = make_tables(
        spark,
        auction=[timed, timed, timed, timed | {"has_cache": None}, timed, wrong_case],
        auction_lot_item=[
            listing(1, in_window),
            listing(1, hours(500)),
            listing(1, None),
            listing(2, before_window),
            listing(2, in_window),
            listing(3, before_window, status=4),
            listing(3, in_window, status=2),
            listing(4, in_window),
            listing(6, in_window),
        ],
    )
    due_df = selection.auctions_due(tables, DEFAULT_RUN)
    assert values(due_df, "auction_id", "anchor") == [(1, in_window), (3, in_window)]


def test_first_lot_close_accepts_custom_lot_end_expression(spark):
    tables = make_tables(
        spark, auction_lot_item=[{"end_date_gmt": hours(0)} for _ in range(3)]
    )
    staggered_end = add_hours("end_date_gmt", col("id"))
    close_times_df = first_lot_close(
        tables.auction_lot_item, tables.codes, lot_end=staggered_end
    )
    assert values(close_times_df, "first_close", "last_close") == [(hours(1), hours(3))]


def test_audience_keeps_duplicates_and_drops_ineligible_users(spark):
    tables = make_tables(
        spark,
        users=[
            {},
            {"flag": 7},
            {"flag": None},
            {"flag": 1},
            {"flag": 2},
            {"user_status_id": 2},
        ],
        auction=[{}, {"auction_status_id": 3}],
        auction_bidder=[
            {},
            {"auction_id": 2},
            *({"user_id": user_id} for user_id in range(1, 8)),
        ],
    )
    audience_df = selection.audience(
        tables, selection.auctions_due(tables, DEFAULT_RUN)
    )
    assert values(audience_df, "auction_id", "user_id") == [(1, 1), (1, 1), (1, 2)]


def test_backfill_matches_individual_runs(spark):
    runs = {
        "007": (-96, -120, 24),
        "7": (-72, -96, 24),
        "gap": (0, -72, 24),
        "new": (6, None, 6),
    }
    tables = make_tables(
        spark,
        accounts=[{}, {}],
        auction_parameters=[{"reg_reminder_email": 12}, {"reg_reminder_email": 60}],
        auction=[
            {"account_id": account_id, "start_date_gmt": hours(start_offset)}
            for account_id in (1, 2)
            for start_offset in range(-102, 80, 6)
        ],
        reminder_run=[
            {
                "run_id": run_id,
                "run_at": hours(run_at),
                "script_interval_hours": interval,
            }
            | {"last_run": last_run and hours(last_run)}
            for run_id, (run_at, last_run, interval) in runs.items()
        ],
    )
    expected = []
    for run_id, (run_at, last_run, interval) in runs.items():
        cursors = [make_cursor(last_run, interval, account_id) for account_id in (1, 2)]
        state_df = make_tables(spark, reminder_state=cursors).reminder_state
        run = replace(DEFAULT_RUN, now=hours(run_at))
        due_df = selection.auctions_due(tables.replace(reminder_state=state_df), run)
        expected += [
            (run_id, auction_id) for auction_id in values(due_df, "auction_id")
        ]

    assert values(
        due_auctions_backfill(spark, tables), "run_id", "auction_id"
    ) == sorted(expected)
    verdicts = set(values(reminder_window_coverage(spark, tables), "verdict"))
    assert verdicts == {"missed", "once", "repeated"}
