"""Edge cases for reports and streams with hand-computed results. All addresses are fictitious.

Each case is a tuple of (input rows by table, output columns to compare, expected rows).
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from gavelpost.catalog import all_queries
from gavelpost.steps.auctions import audience_by_auction
from tests.support import days, hours, make_tables, values

PAID = {"invoice_status_id": 2}
CENT = Decimal("0.01")


def make_rows_for_values(column, *choices, **common_fields):
    """Return one row per value of the given column, each including the common fields."""
    return [{column: value, **common_fields} for value in choices]


def enumerate_words(words):
    return list(enumerate(words.split(), start=1))


def disabled(kind):
    return {"email_templates": [{"template_key": f"{kind}_reminder", "disabled": True}]}


def make_recent_cursor(kind, account_id):
    return {"kind": kind, "account_id": account_id, "last_run": hours(-1)}


# An unpaid invoice, a lot awaiting pickup whose template is disabled, and a duplicated registration.
ONE_CANDIDATE_PER_KIND = {
    "accounts": [disabled("pickup")],
    "invoice": [{}, PAID],
    "invoice_item": [{"invoice_id": 2}],
    "lot_item": [{}],
    "auction": [{}],
    "auction_lot_item": [{}],
    "auction_bidder": [{}, {}],
}

CASES = {
    "auction_anchors": (
        {
            "auction": [
                *make_rows_for_values(
                    "auction_type", "hybrid", "timed", "Live", "timed"
                ),
                {"auction_type": "timed", "has_cache": False},
                {"auction_status_id": None},
                {"start_date_gmt": None},
            ],
            "auction_lot_item": [
                *make_rows_for_values(
                    "end_date_gmt", hours(40), hours(30), None, auction_id=2
                ),
                {"auction_id": 2, "end_date_gmt": hours(1), "lot_status_id": 3},
                {"auction_id": 5, "end_date_gmt": hours(1)},
            ],
        },
        "auction_id is_open anchor remind_at",
        [
            (1, True, hours(12), hours(-12)),
            (2, True, hours(30), hours(6)),
            (6, False, hours(12), hours(-12)),
        ],
    ),
    "tenant_invoice_reminders": (
        {
            "accounts": [{}] * 4,
            "auction_parameters": make_rows_for_values(
                "payment_frequency_hours", 0, 24, 24
            ),
            "reminder_state": [
                make_recent_cursor("payment", 2),
                make_recent_cursor("pickup", 3),
            ],
            "invoice": make_rows_for_values("account_id", 1, 2, 3, 4),
        },
        "kind account_id outcome",
        [("payment", 3, "queued")],
    ),
    "reminder_audit_log": (
        ONE_CANDIDATE_PER_KIND,
        "label invoice_id auction_id outcome",
        [
            ("Collection", 2, None, "template_disabled"),
            ("payment", 1, None, "queued"),
            *[("registration", None, 1, "queued")] * 2,
        ],
    ),
    "reminder_cycle_restart": (
        ONE_CANDIDATE_PER_KIND,
        "kind outbox_messages audit_rows last_run",
        [
            ("payment", 1, 1, hours(0)),
            ("pickup", 0, 1, hours(0)),
            ("registration", 2, 2, hours(0)),
        ],
    ),
    "receivables_aging": (
        {
            "invoice": make_rows_for_values(
                "invoice_date", *map(days, (1, -30, -30.5, -60, -61, -90, -91)), None
            )
        },
        "account_id band invoices debtors",
        [
            (account_id, band, invoice_count, 1)
            for account_id in (None, 1)
            for band, invoice_count in zip(
                ("0-30", "31-60", "61-90", "all", "over_90", "unknown"),
                (2, 2, 2, 8, 1, 1),
            )
        ],
    ),
    "audience_funnel": (
        {
            "users": [
                {},
                {"user_status_id": 2, "flag": 2},
                *make_rows_for_values("flag", None, 1, 0, email="0"),
            ],
            "auction": [{}, {}],
            "auction_bidder": make_rows_for_values("user_id", 1, 1, 2, 3, 4, 5, 9),
        },
        "registrations unknown_user inactive_user null_flag flagged missing_email repeat_messages",
        [(0, 0, 0, 0, 0, 0, 0), (7, 1, 1, 1, 1, 1, 1)],
    ),
    "late_registrations": (
        {
            "users": [{}] * 4,
            "auction": [{}],
            "reminder_run": [{"run_at": hours(-2)}],
            "auction_bidder": [
                *make_rows_for_values("registered_on", hours(-2), hours(1), user_id=1),
                *make_rows_for_values("registered_on", hours(12), user_id=2),
                *make_rows_for_values("registered_on", hours(12.5), user_id=3),
                *make_rows_for_values("registered_on", None, hours(1), user_id=4),
            ],
        },
        "user_id last_reminded_at",
        [(2, hours(-2))],
    ),
    "registration_conversion": (
        {
            "auction": make_rows_for_values("start_date_gmt", days(-20), days(0)),
            "auction_bidder": [
                *make_rows_for_values("user_id", 1, 1, 2, 3, 4, 5),
                {"auction_id": 2},
            ],
            "invoice": [
                *make_rows_for_values("bidder_id", 1, 2, 3, 4, auction_id=1, **PAID),
                {"auction_id": 1},
            ],
            "invoice_item": [{"invoice_id": 2}, {"invoice_id": 3, "lot_item_id": 2}],
            "auction_lot_item": make_rows_for_values("lot_status_id", 2, 3),
        },
        "start_month registered invoiced paid collected",
        [(date(2023, 12, 1), 5, 4, 3, 2)],
    ),
    "registration_backfill": (
        {
            "auction": [{}],
            "auction_bidder": make_rows_for_values(
                "registered_on", None, hours(-2), hours(-1)
            ),
            "reminder_run": [
                {"run_id": "007", "run_at": hours(-2)},
                {"run_id": "7", "run_at": hours(-1)},
                {"run_id": "8", "run_at": hours(-1), "script_interval_hours": None},
            ],
        },
        "run_id auctions_due messages_queued auctions_reminded",
        [("007", 1, 2, 1), ("7", 1, 3, 1), ("8", 0, 0, 0)],
    ),
    "payment_exclusion_reasons": (
        {
            "accounts": [{}, {"active": None}, {}, disabled("payment")],
            "reminder_state": [make_recent_cursor("payment", 3)],
            "users": [{}, {"user_status_id": 2}, {"email": ""}],
            "invoice": [
                *make_rows_for_values("bidder_id", 9, 2, 1, account_id=2, tax=None),
                *make_rows_for_values("tax", None, 0, account_id=3, cash_discount=True),
                *make_rows_for_values(
                    "total_payment", 100, 99.99, account_id=3, bidder_id=3
                ),
                *make_rows_for_values("bidder_id", 3, 1, account_id=4),
                {},
            ],
        },
        "invoice_id reason",
        enumerate_words(
            "unknown_bidder inactive_bidder inactive_account missing_amount missing_parameters "
            "nothing_owed gate missing_email template_disabled"
        ),
    ),
    "pickup_exclusion_reasons": (
        {
            "reminder_state": [make_recent_cursor("pickup", 2)],
            "users": [{}, {"user_status_id": 2}, {"email": None}],
            "invoice": [
                *make_rows_for_values("bidder_id", 9, 2, 3, 3, account_id=2, **PAID),
                *make_rows_for_values("bidder_id", 3, 1, **PAID),
            ],
            "invoice_item": [
                *make_rows_for_values("invoice_id", 1, 2, 3, lot_item_id=9),
                *make_rows_for_values("invoice_id", 4, 5, 6),
            ],
            "lot_item": [{}],
            "auction_lot_item": [{}],
        },
        "invoice_id reason",
        enumerate_words(
            "unknown_bidder inactive_bidder lot_not_tracked gate missing_email"
        ),
    ),
    "unremindable_auctions": (
        {
            "accounts": [{}, {"active": None}, {}, {}, {}],
            "auction_parameters": [
                *make_rows_for_values("account_id", 1, 5),
                {"account_id": 4, "reg_reminder_email": 0},
            ],
            "reminder_state": [make_recent_cursor("registration", 5)],
            "users": [{}, {"flag": None}],
            "auction": [
                *make_rows_for_values("account_id", 2, 3, 4, 5, auction_type="Live"),
                *make_rows_for_values(
                    "auction_type",
                    "hybrid",
                    "timed",
                    start_date_gmt=None,
                    has_cache=None,
                ),
                *make_rows_for_values("auction_type", "timed", "live", account_id=5),
                {},
                {"account_id": 2, "auction_status_id": 3},
            ],
            "auction_bidder": make_rows_for_values("user_id", 1, 1, 2),
        },
        "auction_id reason bidders",
        [
            (auction_id, reason, int(auction_id == 1))
            for auction_id, reason in enumerate_words(
                "inactive_account missing_parameters no_lead unknown_type no_start no_cache "
                "no_lot_end unusable_cursor"
            )
        ],
    ),
    "reminder_outcome_cube": (
        {"invoice": [{}], "auction": [{}], "auction_bidder": [{}, {}]},
        "kind decisions users invoices auctions",
        [
            *[(None, 3, 1, 1, 1)] * 4,
            *[("payment", 1, 1, 1, 0)] * 4,
            *[("registration", 2, 1, 0, 1)] * 4,
        ],
    ),
    "blocked_bidder_aliases": (
        {
            "users": [
                {"flag": 2, "user_status_id": 2},
                {"flag": None, "phone": "555 010 0001"},
                {"email": "b@example.com", "phone": "(555) 010-0001"},
                {"email": "c@example.com"},
            ],
            "invoice": [{}, PAID, {"bidder_id": 3}],
            "auction": [{}],
            "auction_bidder": make_rows_for_values("user_id", 1, 2, 3, 3, 4),
        },
        "user_id cluster_id blocked_logins pending_invoices",
        [(3, 1, 1, 1)],
    ),
    "linked_bidder_debts": (
        {
            "users": make_rows_for_values(
                "email", None, "no address", "c@example.com", phone="555 010 0001"
            ),
            "invoice": [
                {},
                *make_rows_for_values("total_payment", 70, 100, bidder_id=3),
            ],
        },
        "cluster_size debtors invoices owed unreachable contact_id",
        [(3, 2, 2, 130, 100, 3)],
    ),
    "invoice_status_mismatch": (
        {
            "invoice": [
                *make_rows_for_values("total_payment", 99.99, 100, 100.01),
                *make_rows_for_values("total_payment", 99.99, 100, 100.01, **PAID),
                *make_rows_for_values("invoice_status_id", 2, 3, tax=None),
            ]
        },
        "invoice_id balance finding",
        [
            (2, 0, "pending_settled"),
            (3, -CENT, "pending_overpaid"),
            (4, CENT, "paid_short"),
            (6, -CENT, "paid_overpaid"),
            (7, None, "not_computable"),
        ],
    ),
    "invoice_line_reconciliation": (
        {
            "invoice": [{}] * 4,
            "invoice_item": [
                *make_rows_for_values("hammer_price", 49.995, 50.005),
                *make_rows_for_values("hammer_price", 50, 50.005, invoice_id=2),
                *make_rows_for_values("hammer_price", 100, None, invoice_id=3),
                *make_rows_for_values("active", False, None, invoice_id=4),
            ],
        },
        "invoice_id line_count difference finding",
        [
            (2, 2, -CENT, "mismatch"),
            (3, 2, 0, "missing_amount"),
            (4, 0, 100, "no_lines"),
        ],
    ),
    "double_billed_lots": (
        {
            "invoice": [{}, PAID, {"bidder_id": 2}, {"invoice_status_id": 3}],
            "invoice_item": [
                line
                for n in (1, 2, 3, 4)
                for line in make_rows_for_values("invoice_id", n, 1, lot_item_id=n)
            ],
        },
        "lot_item_id invoice_ids paid_invoices finding",
        [
            (1, [1], 0, "repeated_line"),
            (2, [1, 2], 1, "same_bidder"),
            (3, [1, 3], 0, "different_bidders"),
        ],
    ),
    "payment_runs_until_paid": (
        {
            "reminder_run": make_rows_for_values(
                "run_at", *map(days, (-10, -5, -5, -2, 0)), kind="payment"
            ),
            "invoice": [
                {},
                *make_rows_for_values("paid_on", days(-2), days(-11), None, **PAID),
            ],
        },
        "invoice_id runs last_run_at hours_to_payment",
        [(1, 4, days(-2), None), (2, 3, days(-5), 72), (3, 0, None, None)],
    ),
    "debtor_email_reachability": (
        {
            "users": make_rows_for_values(
                "email", "A@example.com", " a@example.com", "a@example.com\n", " ", "0"
            ),
            "invoice": make_rows_for_values("bidder_id", 1, 1, 2, 3, 4, 5),
        },
        "email_class debtors invoices",
        [("malformed", 2, 2), ("missing", 1, 1), ("padded", 1, 1), ("valid", 1, 2)],
    ),
    "cash_discount_cost": (
        {
            "invoice": [
                {},
                *make_rows_for_values(
                    "bid_total", 100, 1, 0.1, None, cash_discount=True
                ),
            ]
        },
        "invoices billed discounted discount_cost rounding_sensitive",
        [(4, Decimal("198.58"), 2, Decimal("2.53"), 1)],
    ),
    "upcoming_reminder_load": (
        {
            "auction": make_rows_for_values(
                "start_date_gmt", *map(hours, (24, 25, 25.5, 48, 49))
            ),
            "auction_bidder": make_rows_for_values("auction_id", 1, 2, 2, 3, 5),
        },
        "hour_start auctions messages largest_auction messages_24h",
        [(hours(1), 2, 3, 2, 3), (hours(24), 1, 0, 0, 3), (hours(25), 1, 1, 1, 1)],
    ),
    "lead_time_comparison": (
        {
            "auction": make_rows_for_values("start_date_gmt", hours(-1)),
            "auction_bidder": [
                *make_rows_for_values("registered_on", hours(-1), hours(-25)),
                *make_rows_for_values("registered_on", hours(-6.5), None, user_id=2),
                *make_rows_for_values("registered_on", None, user_id=3),
            ],
        },
        "trial_lead_hours reached_share",
        [
            (1, 1),
            (6, 0.5),
            (12, 0.5),
            (24, 0.5),
            *((lead_hours, 0) for lead_hours in (48, 72, 96, 120, 168)),
        ],
    ),
    "approx_heavy_recipients": (
        {
            "users": [
                {},
                *make_rows_for_values(
                    "email", " ADA@example.com", "b@example.com", "c@d", "x"
                ),
            ],
            "auction_bidder": make_rows_for_values(
                "user_id", *[1] * 9000, *[2] * 994, *[3] * 4, 4, 4, *[5] * 99
            ),
        },
        "mailbox registrations",
        [("ada@example.com", 9994), ("b@example.com", 4)],
    ),
    "legacy_reminder_cycle": (
        {
            "accounts": [{}, disabled("registration")],
            "auction_parameters": [{"pickup_frequency_hours": None}, {}],
            "invoice": [{}],
            "auction": make_rows_for_values("account_id", 1, 2),
            "auction_bidder": make_rows_for_values("auction_id", 1, 2),
        },
        "kind account_id legacy_only",
        [("payment", 1, True), ("registration", 1, False), ("registration", 2, True)],
    ),
    "with_last_run": (
        {
            "reminder_state": [
                {"kind": "registration", "script_interval_hours": 0},
                make_recent_cursor("registration", 2),
            ],
            "auction": make_rows_for_values("account_id", 1, 2, 3),
        },
        "account_id effective_last_run",
        [(2, hours(-1)), (3, hours(-72))],
    ),
    "stream_first_lot_close": (
        {
            "auction": make_rows_for_values(
                "has_cache", True, None, auction_type="timed"
            ),
            "auction_lot_item": [
                *make_rows_for_values("end_date_gmt", hours(30), None, hours(26)),
                {"end_date_gmt": hours(1), "lot_status_id": 3},
                {"end_date_gmt": hours(1), "auction_id": 2},
            ],
        },
        "auction_id listings first_close last_close remind_at",
        [(1, 2, hours(26), hours(30), hours(2))],
    ),
    "stream_invoice_balances": (
        {
            "invoice_change": [
                *make_rows_for_values("total_payment", 10, 20),
                {"invoice_id": 2, "op": "delete"},
                {"invoice_id": 2, "changed_on": hours(0)},
                {"invoice_id": 3, "op": "DELETE"},
            ]
        },
        "invoice_id change_id is_deleted balance",
        [(1, 2, False, 80), (2, 3, True, None), (3, 5, False, 100)],
    ),
    "stream_registration_dedup": (
        {
            "auction": [{}],
            "auction_bidder": [
                *make_rows_for_values("registered_on", days(-9), None, days(0)),
                {"auction_id": 9},
            ],
        },
        "auction_id user_id account_id",
        [(1, 1, 1), (9, 1, None)],
    ),
    "stream_registration_invoice_match": (
        {
            "invoice": make_rows_for_values("invoice_status_id", 2, 3, auction_id=1),
            "auction_bidder": make_rows_for_values(
                "registered_on", *map(days, (-40.5, -40, -10, -10, -9.5)), None
            ),
        },
        "invoice_id hours_between",
        [(1, 0), (1, 720)],
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    """Return a future of each case's rows. Cases run concurrently because small queries underuse the cores."""
    queries = all_queries()

    def run_case(name):
        input_rows, columns, _ = CASES[name]
        return values(
            queries[name](spark, make_tables(spark, **input_rows)), *columns.split()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][-1]


def test_audience_is_sorted_by_auction_and_user(spread_spark):
    pairs = [(3 - n % 3, 7 - n % 7) for n in range(25)]
    rows = [
        {"auction_id": auction_id, "user_id": user_id} for auction_id, user_id in pairs
    ]
    tables = make_tables(
        spread_spark, users=[{}] * 7, auction=[{}] * 3, auction_bidder=rows
    )
    assert [
        row[:2] for row in audience_by_auction(spread_spark, tables).collect()
    ] == sorted(pairs)
