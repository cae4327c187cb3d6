"""Check that runs commit their outputs atomically and tolerate crashes, retries and failures."""

from dataclasses import replace
from pathlib import Path

import pytest

from gavelpost.domain import LEGACY_RULES, PAYMENT, PICKUP, REGISTRATION
from gavelpost.jobs.cycle import run_cycle
from gavelpost.jobs.reminders import (
    cycle_gate_log,
    late_notice_campaign,
    lot_end_rule_reminders,
    reminder_cycle,
    scheduled_reminder_runs,
    supplied_batch_reminders,
)
from gavelpost.sources.schemas import SourceError
from gavelpost.storage.runs import (
    AUDIT,
    COUNTERS,
    CURSOR_ERRORS,
    OUTBOX,
    QUARANTINE,
    STATE,
    RunConflictError,
    RunStore,
)
from tests.support import (
    NOW,
    RUN,
    days,
    get_file_mtimes,
    make_df,
    hours,
    make_tables,
    values,
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def store(spark, out):
    return RunStore(spark, out)


def test_crash_after_outbox_write_causes_no_loss_or_duplicates(spark, store, out):
    tables = make_tables(spark, invoice=[{}, {}])

    def simulate_crash(attempt):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_cycle(tables, store, RUN, [PAYMENT], after_outbox=simulate_crash)
    assert list(Path(out, "outbox").rglob("*.parquet"))
    assert all(
        store.read(table).isEmpty() for table in (OUTBOX, AUDIT, STATE, COUNTERS)
    )

    run_cycle(tables, store, RUN, [PAYMENT])
    assert values(store.read(OUTBOX), "context.invoice_id", "priority") == [
        (1, "low"),
        (2, "low"),
    ]
    assert values(store.read(STATE)) == [(1, PAYMENT, NOW, 72, "inserted")]

    committed_mtimes = get_file_mtimes(out)
    run_cycle(tables, store, RUN, [PAYMENT])
    assert get_file_mtimes(out) == committed_mtimes

    for overrides in (
        {"now": days(1)},
        {"rules": LEGACY_RULES},
        {"template_keys": {PAYMENT: "x"}},
        {"names": {PAYMENT: "x"}},
        {"main_account_id": 2},
        {"script_interval_hours": 1},
    ):
        with pytest.raises(RunConflictError, match="run 007 already took place"):
            run_cycle(tables, store, replace(RUN, **overrides), [PAYMENT])


def test_failed_kind_does_not_advance_cursor_or_block_other_kinds(spark, store):
    overflowing_invoice = {"bid_total": 9_000_000_000, "buyers_premium": 9_000_000_000}
    tables = make_tables(
        spark, invoice=[overflowing_invoice], auction=[{}], auction_bidder=[{}]
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        run_cycle(tables, store, RUN, [PAYMENT, REGISTRATION])
    assert values(store.read(STATE), "kind") == [REGISTRATION]
    assert values(store.read(OUTBOX), "kind") == [REGISTRATION]


def test_validates_arguments_and_schemas_before_writing(spark, store, out):
    tables = make_tables(spark)
    with pytest.raises(ValueError, match="unknown reminder kinds"):
        run_cycle(tables, store, RUN, [PAYMENT, "birthday"])
    with pytest.raises(SourceError, match="sale_no should be string but is missing"):
        run_cycle(tables.replace(auction=tables.auction.drop("sale_no")), store, RUN)
    assert not Path(out).exists()


def test_job_without_candidates_reports_zero_counts_and_advances_cursor(spark, out):
    counters_df = reminder_cycle(spark, make_tables(spark), RUN, out, kinds=[PAYMENT])
    assert values(counters_df) == [(PAYMENT, 0, 0, 0, 0, 0, 1)]


@pytest.mark.parametrize(
    ("legacy", "last_runs"), [(False, [hours(-5), None]), (True, [NOW, NOW])]
)
def test_invalid_registration_cursors_advance_only_under_legacy_rules(
    spark, store, legacy, last_runs
):
    tables = make_tables(
        spark,
        accounts=[{}, {}],
        reminder_state=[
            {"account_id": 1, "kind": REGISTRATION, "last_run": hours(-5)},
            {"account_id": 2, "kind": REGISTRATION},
        ],
    )
    run = replace(RUN, rules=LEGACY_RULES) if legacy else RUN
    run_cycle(tables, store, run, [REGISTRATION])
    assert [
        time for _, time in values(store.read(STATE), "account_id", "last_run")
    ] == last_runs
    assert values(store.read(CURSOR_ERRORS), "account_id") == [1]


def test_scheduled_runs_resume_from_stored_cursors(spark, out):
    tables = make_tables(
        spark, auction_parameters=[{"pickup_frequency_hours": 48}], invoice=[{}]
    )
    scheduled_reminder_runs(spark, tables, RUN, out, days=1)
    first_day_mtimes = get_file_mtimes(out)

    runs_df = scheduled_reminder_runs(spark, tables, RUN, out, days=3).where(
        "kind = 'payment'"
    )
    assert values(runs_df, "run_at", "messages_queued") == [
        (days(0), 1),
        (days(1), 0),
        (days(2), 1),
    ]
    assert first_day_mtimes.items() < get_file_mtimes(out).items()


def test_campaign_shares_payment_cursor(spark, store, out):
    tables = make_tables(spark, invoice=[{}, {}])
    ids_df = make_df(spark, [(2,)], "invoice_id bigint")
    sent_df = late_notice_campaign(
        spark, tables, RUN, out, invoice_ids=ids_df, template_key="Final_Call"
    )
    assert values(sent_df, "invoice_id", "kind", "label") == [(2, PAYMENT, "final")]

    run_cycle(tables, store, replace(RUN, run_id="next", now=hours(1)), [PAYMENT])
    assert values(store.read(OUTBOX), "run_id", "template_key") == [
        ("007", "Final_Call")
    ]


def test_rejects_different_batch_with_same_run_id(spark, out):
    tables = make_tables(spark, invoice=[{}, {}])

    def run_campaign(*ids):
        batch_df = make_df(spark, zip(ids), "invoice_id int")
        return late_notice_campaign(spark, tables, RUN, out, batch_df)

    assert (
        values(run_campaign(1, 2), "invoice_id")
        == values(run_campaign(2, 1, 2), "invoice_id")
        == [1, 2]
    )
    with pytest.raises(RunConflictError, match="batch"):
        run_campaign(2)


def test_output_path_requires_run(spark, out):
    with pytest.raises(ValueError, match="needs a run"):
        reminder_cycle(spark, make_tables(spark), out=out)


def test_amount_overflow_fails_job_even_for_account_in_cooldown(spark, store):
    tables = make_tables(
        spark,
        reminder_state=[{"kind": PAYMENT, "last_run": hours(-1)}],
        invoice=[{"bid_total": 9_000_000_000, "buyers_premium": 9_000_000_000}],
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        run_cycle(tables, store, RUN, [PAYMENT])


def test_gate_log_preserves_verdicts_after_cursors_advance(spark, out):
    state = [{"kind": kind, "last_run": hours(-1)} for kind in (PAYMENT, REGISTRATION)]
    tables = make_tables(
        spark, reminder_state=state, invoice=[{}, {}, {"total_payment": 100}]
    )
    for _ in range(2):
        log_df = cycle_gate_log(spark, tables, RUN, out)
        assert values(
            log_df, "kind", "last_run", "verdict", "next_run_at", "held_back"
        ) == [
            (PAYMENT, hours(-1), "cooling", hours(23), 2),
            (PICKUP, None, "pass", None, 0),
            (REGISTRATION, hours(-1), "no_interval", None, None),
        ]


def test_supplied_batches_keep_duplicates_and_quarantine_unknown_ids(spark, store, out):
    tables = make_tables(
        spark,
        reminder_state=[{"kind": REGISTRATION, "last_run": hours(-1)}],
        invoice=[{}, {"bidder_id": 9}],
        auction=[{"auction_status_id": 3}],
    )
    invoice_ids_df = make_df(spark, [(1,), (1,), (2,), (3,)], "invoice_id bigint")
    registrations_df = make_df(
        spark, [(1, 1), (1, 9), (9, 1)], "auction_id bigint, user_id bigint"
    )
    decisions_df = supplied_batch_reminders(
        spark, tables, RUN, out, invoice_ids_df, registrations_df
    )
    assert values(decisions_df, "kind", "subject_id") == [
        (PICKUP, 1),
        (PICKUP, 1),
        (REGISTRATION, 1),
    ]
    assert values(store.read(QUARANTINE), "invoice_id", "auction_id", "reason") == [
        (None, 1, "unknown_user"),
        (None, 9, "unknown_auction"),
        (2, None, "unknown_user"),
        (3, None, "unknown_invoice"),
    ]
    assert values(store.read(STATE), "kind", "last_run") == [
        (PICKUP, NOW),
        (REGISTRATION, NOW),
    ]


def test_lot_end_rule_moves_auctions_into_and_out_of_reminder_window(spark):
    timed = {"auction_type": "timed", "start_date_gmt": None}
    tables = make_tables(
        spark,
        auction=[timed, timed, timed | {"start_date_gmt": hours(-160)}],
        auction_lot_item=[
            {"auction_id": auction_id, "end_date_gmt": hours(end)}
            for auction_id, end in ((1, 5), (2, 23.5), (3, -50))
        ],
        auction_bidder=[{"auction_id": auction_id} for auction_id in (1, 2, 3)],
    )
    reminders = values(
        lot_end_rule_reminders(spark, tables), "auction_id", "anchor", "rule_only"
    )
    assert reminders == [(1, hours(6), False), (3, hours(8), True)]
