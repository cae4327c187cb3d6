"""Tests for decision outcomes, labels, audit messages and counts."""

from dataclasses import replace

import pytest

from gavelpost.domain import DEFAULT_RUN, LEGACY_RULES, PAYMENT, PICKUP, REGISTRATION
from gavelpost.operators.decisions import audit_rows, label_decisions, reminder_counts
from gavelpost.plans.reminders import plan_decisions
from tests.support import make_df, make_tables, values


def make_templates(*entries):
    return {
        "email_templates": [
            {"template_key": key, "disabled": disabled} for key, disabled in entries
        ]
    }


def collect_outcomes(decisions_df):
    return [outcome for _, outcome in values(decisions_df, "invoice_id", "outcome")]


def test_email_is_missing_only_if_null_empty_or_zero(spark):
    emails = [None, "", "0", " ", "00", "not-an-address"]
    tables = make_tables(
        spark,
        users=[{"email": email} for email in emails],
        invoice=[{"bidder_id": i + 1} for i in range(len(emails))],
    )
    decisions_df = plan_decisions(tables, PAYMENT, DEFAULT_RUN)
    assert collect_outcomes(decisions_df) == ["missing_email"] * 3 + ["queued"] * 3


def test_template_is_disabled_only_on_exact_key_match(spark):
    accounts = [
        make_templates(("payment_reminder", False), ("payment_reminder", True)),
        make_templates(
            ("Payment_Reminder", True), ("pickup_reminder", True), (None, True)
        ),
        make_templates(("payment_reminder", None)),
        {"email_templates": None},
    ]
    tables = make_tables(
        spark,
        accounts=accounts,
        users=[{}, {"email": None}],
        invoice=[
            {"bidder_id": 2},
            *({"account_id": account_id} for account_id in (1, 2, 3, 4)),
        ],
    )
    decisions_df = plan_decisions(tables, PAYMENT, DEFAULT_RUN)
    assert (
        collect_outcomes(decisions_df)
        == ["missing_email", "template_disabled"] + ["queued"] * 3
    )


def test_legacy_rules_ignore_disabled_registration_template(spark):
    account = make_templates(("registration_reminder", True))
    tables = make_tables(spark, accounts=[account], auction=[{}], auction_bidder=[{}])
    legacy_run = replace(DEFAULT_RUN, rules=LEGACY_RULES)
    assert collect_outcomes(plan_decisions(tables, REGISTRATION, DEFAULT_RUN)) == [
        "template_disabled"
    ]
    assert collect_outcomes(plan_decisions(tables, REGISTRATION, legacy_run)) == [
        "queued"
    ]


def test_every_reminder_kind_accepts_id_only_batch(spark):
    tables = make_tables(
        spark, invoice=[{}, {"auction_id": 1}], auction=[{"auction_status_id": 3}]
    )
    invoice_ids_df = make_df(spark, [(2,), (2,), (99,)], "invoice_id bigint")
    registrations_df = make_df(
        spark, [(1, 1), (1, 1), (1, 99), (99, 1)], "auction_id bigint, user_id bigint"
    )
    subject_columns = ("invoice_id", "auction_id", "subject_no", "balance")

    def collect_decisions(kind, batch_df):
        return values(
            plan_decisions(tables, kind, DEFAULT_RUN, batch_df), *subject_columns
        )

    assert collect_decisions(PAYMENT, invoice_ids_df) == [(2, None, "1001", 100)] * 2
    assert collect_decisions(PICKUP, invoice_ids_df) == [(2, None, "1001", None)] * 2
    assert (
        collect_decisions(REGISTRATION, registrations_df)
        == [(None, 1, "042", None)] * 2
    )


@pytest.mark.parametrize(
    ("name", "labels"),
    [
        (None, ["", "late", "plain"]),
        ("0", ["", "late", "plain"]),
        ("Dunning", ["Dunning"] * 3),
    ],
)
def test_label_uses_name_or_falls_back_to_template_key_prefix(spark, name, labels):
    keys_df = make_df(
        spark, [("Late_Notice_2",), ("Plain",), ("_x",)], "template_key string"
    )
    assert values(label_decisions(keys_df, name), "label") == labels


def test_audit_message_renders_nulls_as_empty_strings(spark):
    tables = make_tables(
        spark, users=[{"username": None}], invoice=[{"invoice_no": None}]
    )
    audit_df = audit_rows(plan_decisions(tables, PAYMENT, DEFAULT_RUN), "1")
    assert values(audit_df, "message") == [
        'Outcome queued for the payment reminder to "" (user 1) about invoice "" of account 1.'
    ]


def test_counts_messages_and_distinct_auctions_with_queued_messages(spark):
    rows = [
        (1, "queued"),
        (1, "queued"),
        (2, "missing_email"),
        (3, "template_disabled"),
    ]
    decisions_df = make_df(
        spark, [*rows, (None, "queued")], "auction_id bigint, outcome string"
    )
    assert values(reminder_counts(decisions_df)) == [(5, 3, 1, 1, 1)]
    assert values(reminder_counts(decisions_df.limit(0))) == [(0, 0, 0, 0, 0)]
