"""Tests for the reports, using inputs small enough to verify by hand."""

import pytest

from gavelpost.reports import identity, invoice_checks, payment_timing, receivables
from tests.support import days, hours, make_tables, values


def invoice(issued, paid=None, **columns):
    """Build an invoice row totalling 100, with `issued` and `paid` as day offsets from now."""
    payment = {} if paid is None else {"invoice_status_id": 2, "paid_on": days(paid)}
    return (
        {"invoice_date": None if issued is None else days(issued)} | payment | columns
    )


def test_statement_orders_early_payment_before_its_charge(spark):
    tables = make_tables(
        spark,
        invoice=[
            invoice(-5, paid=-9, total_payment=100),
            invoice(-7, total_payment=30),
        ],
    )
    statement_df = receivables.bidder_statement(spark, tables)
    assert values(
        statement_df, "line_no", "invoice_id", "entry", "running_balance"
    ) == [
        (1, 1, "payment", -100),
        (2, 2, "charge", 0),
        (3, 2, "payment", -30),
        (4, 1, "charge", 70),
    ]


def test_credit_is_allocated_to_oldest_debts_in_same_account(spark):
    overpaid = invoice(-30, paid=-29, total_payment=250)
    debts = [invoice(None), invoice(-1), invoice(-2), invoice(-9, account_id=2)]
    tables = make_tables(spark, invoice=[*debts, overpaid])
    allocated_df = receivables.credit_allocation(spark, tables)
    assert values(allocated_df, "invoice_id", "applied") == [(1, 0), (2, 50), (3, 100)]


def test_invoice_is_overdue_from_day_30_until_paid(spark):
    tables = make_tables(
        spark,
        invoice=[invoice(-50, paid=-10), invoice(-45, tax=None)],
        auction_bidder=[
            {"auction_id": -n, "registered_on": days(n)} for n in (-21, -20, -11, -10)
        ],
    )
    overdue_df = receivables.overdue_at_registration(spark, tables)
    assert values(overdue_df, "registered_on", "overdue_invoices", "overdue_total") == [
        (days(-20), 1, 100),
        (days(-11), 2, 100),
        (days(-10), 1, 0),
    ]


def test_receivables_balance_transfers_when_invoice_changes_account(spark):
    tables = make_tables(
        spark,
        accounts=[{}, {}],
        invoice=[{}],
        invoice_change=[
            {"changed_on": days(1), "account_id": 2, "total_payment": 40},
            {"changed_on": days(3), "account_id": 2, "op": "delete"},
        ],
    )
    daily_df = receivables.daily_receivables(spark, tables, days=4)
    balances = [
        balance for *_, balance in values(daily_df, "account_id", "as_of", "balance")
    ]
    assert balances == [100, 0, 0, 0] + [0, 60, 60, 0]


def test_survival_curve_right_censors_pending_invoices(spark):
    paid = [invoice(-9, paid=-8), invoice(-9, paid=-6)]
    pending = [invoice(-2), invoice(-9)]
    tables = make_tables(spark, invoice=paid + pending)
    curve_df = payment_timing.payment_survival_curve(spark, tables).drop("account_id")
    assert values(curve_df) == [(1, 4, 1, 0.75), (3, 2, 1, 0.375)]


def test_suppressed_run_does_not_reset_cooldown(spark):
    runs = [
        {"kind": "payment", "run_at": hours(offset)}
        for offset in (-100, -90, -70, -66, -66, -43)
    ]
    runs[0]["script_interval_hours"] = 0
    tables = make_tables(
        spark, reminder_run=runs, invoice=[invoice(-9, paid=-2.75), invoice(-9)]
    )
    replay_df = payment_timing.frequency_gate_replay(spark, tables)
    assert values(replay_df, "pass_no", "run_id", "open_invoices") == [
        (1, "2", 2),
        (2, "4", 1),
    ]


def test_misplaced_decimal_is_flagged_as_outlier_unless_account_has_zero_dispersion(
    spark,
):
    varied = [{"bid_total": bid} for bid in (50, 80, 100, 125, 10_000)]
    uniform = [{"account_id": 2, "bid_total": bid} for bid in (100, 100, 100, 10_000)]
    anomalies_df = invoice_checks.invoice_anomalies(
        spark, make_tables(spark, invoice=varied + uniform)
    )
    [(invoice_id, typical_bid, score)] = values(
        anomalies_df, "invoice_id", "typical_bid", "score"
    )
    assert (invoice_id, typical_bid, score) == pytest.approx((5, 100, 13.92), abs=0.005)


def test_reissue_chains_are_classified_as_complete_broken_or_cyclic(spark):
    replaced_ids = [None, 1, 2, 99, 4, 6, 6]
    tables = make_tables(
        spark, invoice=[{"replaces_id": target} for target in replaced_ids]
    )
    chains_df = invoice_checks.invoice_reissue_chains(spark, tables).drop(
        "original_date"
    )
    assert values(chains_df) == [
        (2, "complete", 1, 1),
        (3, "complete", 1, 2),
        (4, "broken", 4, 0),
        (5, "broken", 4, 1),
        (6, "cyclic", None, None),
        (7, "cyclic", None, None),
    ]


def test_duplicate_bidders_match_on_valid_contacts_and_ignore_placeholders(spark):
    # The email addresses and phone numbers are fictitious.
    contacts = [
        (" Ada@Example.com", None),
        ("ada@example.com", "(555) 010-0001"),
        ("none", "555.010.0001"),
        ("none", "000-000-0000"),
        ("Å@example.com", "0000000000"),
        ("å@example.com", "555010"),
        (None, "555010"),
    ]
    tables = make_tables(
        spark, users=[{"email": email, "phone": phone} for email, phone in contacts]
    )
    clusters = values(
        identity.duplicate_bidder_clusters(spark, tables), "user_id", "cluster_id"
    )
    assert [cluster_id for _, cluster_id in clusters] == [1, 1, 1, 4, 5, 6, 7]
