"""Tests for message publishing, digests, limits, scheduling, export, rendering and retraction."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from gavelpost.domain import PAYMENT, REGISTRATION
from gavelpost.jobs import delivery
from gavelpost.jobs.catch_up import registration_catch_up
from gavelpost.jobs.cycle import run_cycle
from gavelpost.jobs.dispatch import DISPATCH, deferred_reminder_dispatch
from gavelpost.jobs.invoice_feed import stale_reminder_retraction
from gavelpost.jobs.rendering import (
    EMAIL,
    reminder_email_rendering,
    wording_placeholder_check,
)
from gavelpost.sources.schemas import SourceError
from gavelpost.storage.runs import (
    DEFERRED,
    DISPATCHED,
    EMAILS,
    OUTBOX,
    RETRACTIONS,
    STATE,
    RunConflictError,
    RunStore,
)
from tests.support import NOW, RUN, days, get_file_mtimes, hours, make_tables, values


@pytest.fixture
def store(spark, out):
    return RunStore(spark, out)


@pytest.fixture(scope="module")
def shared_mailbox(spark):
    """Return tables where two users share a fake mailbox and an auction, and owe three invoices."""
    return make_tables(
        spark,
        accounts=[{}, {}],
        users=[{}, {"email": " ADA@example.com"}],
        invoice=[{}, {"bidder_id": 2}, {"account_id": 2}],
        auction=[{}],
        auction_bidder=[{}, {}, {"user_id": 2}],
    )


def test_republishing_overwrites_only_that_run(spark, store, out):
    two_invoices = make_tables(spark, invoice=[{}, {}])
    one_invoice = make_tables(spark, invoice=[{}])
    delivery.reminder_outbox_publish(spark, two_invoices, RUN, out)
    delivery.reminder_outbox_publish(spark, two_invoices, replace(RUN, run_id="7"), out)
    delivery.reminder_outbox_publish(spark, one_invoice, RUN, out)
    assert values(store.read(OUTBOX), "run_id") == ["007", "7", "7"]
    assert store.read(STATE).isEmpty()


def test_digest_is_built_from_audit_log_of_committed_run(
    spark, shared_mailbox, store, out
):
    run_cycle(shared_mailbox, store, RUN)
    digests_df = delivery.user_reminder_digest(spark, make_tables(spark), RUN, out)
    assert values(digests_df.drop("email")) == [
        (1, 1, [1], [], [1], 100, 3),
        (1, 2, [2], [], [1], 100, 2),
        (2, 1, [3], [], [], 100, 1),
    ]
    assert values(store.read(OUTBOX, delivery.DIGEST), "priority") == ["low"] * 3


def test_mailbox_limit_sends_most_urgent_reminders_and_defers_rest(
    spark, shared_mailbox, store, out
):
    limited_df = delivery.recipient_message_limit(
        spark, shared_mailbox, RUN, out, limit=2
    )
    assert values(limited_df, "place", "kind", "subject_id", "copies", "action") == [
        (1, "registration", 1, 3, "send"),
        (2, "payment", 1, 1, "send"),
        (3, "payment", 2, 1, "defer"),
        (4, "payment", 3, 1, "defer"),
    ]
    assert values(store.read(OUTBOX), "kind") == ["payment", "registration"]
    assert values(store.read(DEFERRED), "context.invoice_id", "queue.place") == [
        (2, 3),
        (3, 4),
    ]


def test_incremental_read_after_republish_returns_only_new_messages(spark, store, out):
    def publish_and_read_since(registration_count, offset):
        tables = make_tables(
            spark, auction=[{}], auction_bidder=[{}] * registration_count
        )
        delivery.reminder_outbox_publish(spark, tables, RUN, out)
        messages_df, offset = store.read_since(OUTBOX, REGISTRATION, offset)
        return values(messages_df, "message_id"), offset

    first_ids, offset = publish_and_read_since(2, 0)
    assert first_ids == ["007/registration/1/1/1", "007/registration/1/1/2"]
    assert publish_and_read_since(3, offset)[0] == ["007/registration/1/1/3"]


def test_reruns_and_downstream_jobs_respect_mailbox_limit(
    spark, shared_mailbox, store, out
):
    run_cycle(shared_mailbox, store, replace(RUN, mailbox_limit=3))
    committed_mtimes = get_file_mtimes(out)
    delivery.recipient_message_limit(spark, shared_mailbox, RUN, out)
    run_cycle(shared_mailbox, store, RUN)
    assert (
        delivery.reminder_outbox_publish(spark, shared_mailbox, RUN, out).count() == 3
    )
    assert get_file_mtimes(out) == committed_mtimes

    assert delivery.outbox_send_schedule(spark, shared_mailbox, RUN, out).count() == 3
    emails_df = reminder_email_rendering(spark, shared_mailbox, RUN, out)
    assert values(emails_df, "message_id") == values(store.read(OUTBOX), "message_id")
    _, offset = store.read_since(EMAILS, EMAIL)
    reminder_email_rendering(spark, shared_mailbox, RUN, out)
    assert store.read_since(EMAILS, EMAIL, offset)[0].isEmpty()


def test_kind_committed_later_gets_only_remaining_mailbox_quota(shared_mailbox, store):
    run_cycle(shared_mailbox, store, replace(RUN, mailbox_limit=3), [PAYMENT])
    run_cycle(shared_mailbox, store, RUN, [REGISTRATION])
    assert values(store.read(OUTBOX), "kind") == [PAYMENT] * 3
    assert values(store.read(DEFERRED), "kind") == [REGISTRATION]


def test_rejects_mailbox_limit_after_run_is_published(
    spark, shared_mailbox, store, out
):
    run_cycle(shared_mailbox, store, RUN, [PAYMENT])
    with pytest.raises(RunConflictError, match="mailbox limit"):
        delivery.recipient_message_limit(spark, shared_mailbox, RUN, out)


def test_deferred_messages_are_dispatched_or_withdrawn_daily(spark, store, out):
    def make_change(invoice_id, hour, **columns):
        return {"invoice_id": invoice_id, "changed_on": hours(hour), **columns}

    tables = make_tables(
        spark,
        auction=[{}, {}],
        auction_bidder=[{}, {"auction_id": 2}],
        invoice=[{}] * 4,
        invoice_change=[
            make_change(1, 24, invoice_status_id=2),
            make_change(2, 25, op="delete"),
            make_change(3, 1, total_payment=100),
            make_change(3, 30, total_payment=60),
            make_change(4, 72, bidder_id=2),
        ],
    )
    offset = 0
    for expected_count in (3, 0):
        handled_df = deferred_reminder_dispatch(spark, tables, RUN, out, limit=1)
        assert values(
            handled_df, "kind", "subject_id", "handled_at", "result", "balance"
        ) == [
            (PAYMENT, 1, days(1), "status_changed", None),
            (PAYMENT, 2, days(1), "sent", 100),
            (PAYMENT, 3, days(2), "sent", 40),
            (PAYMENT, 4, days(3), "reassigned", None),
            (REGISTRATION, 1, days(0), "sent", None),
            (REGISTRATION, 2, days(1), "expired", None),
        ]
        new_messages_df, offset = store.read_since(DISPATCHED, DISPATCH, offset)
        assert new_messages_df.count() == expected_count


def test_send_schedule_is_round_robin_across_accounts(spark, shared_mailbox):
    schedule_df = delivery.outbox_send_schedule(spark, shared_mailbox, per_minute=4)
    rows = values(schedule_df, "send_no", "account_id", "send_at")
    assert [account_id for _, account_id, _ in rows] == [1, 2, 1, 1, 1, 1]
    assert [time for *_, time in rows] == [NOW] * 4 + [hours(1 / 60)] * 2


def test_export_is_globally_sorted_across_files(spread_spark, out):
    tables = make_tables(
        spread_spark,
        users=[{}] * 20,
        auction=[{}] * 3,
        auction_bidder=[
            {"auction_id": 3 - n % 3, "user_id": 20 - n % 20} for n in range(70)
        ],
    )
    delivery.audience_export(spread_spark, tables, out=out)
    files = sorted(Path(out).rglob("*.csv"))
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [(int(row["auction_id"]), int(row["user_id"])) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert [int(row["row_no"]) for row in rows] == list(range(1, 71))


def test_emails_use_account_wording_and_time_zone(spark):
    # A fake username that attempts placeholder and email header injection.
    malicious_username = "{email} %s\r\nBcc: x"
    tables = make_tables(
        spark,
        accounts=[{"time_zone": "Asia/Kolkata"}, {}],
        auction_parameters=[{}, {}],
        users=[{"username": malicious_username}, {"username": None}, {"email": "0"}],
        invoice=[
            {},
            {"account_id": 2, "bidder_id": 2, "invoice_no": None},
            {"bidder_id": 3},
        ],
        auction=[{}],
        auction_bidder=[{"user_id": 2}],
        account_wording=[
            {"subject": "{username}", "body": "100% of {balance}, {username} {other}"}
        ],
    )
    rendered_df = reminder_email_rendering(
        spark, tables, replace(RUN, main_account_id=2)
    )
    emails = dict(values(rendered_df, "subject", "body"))
    assert (
        emails.pop("{email} %s Bcc: x")
        == "100% of 100.00, " + malicious_username + " {other}"
    )
    assert emails.pop("Invoice 2: 100.00 still to pay").startswith("Hello bidder,")
    assert emails.pop("Sale 042: be ready by 2024-01-15 17:30 Asia/Kolkata")
    assert not emails


def test_wording_fields_fall_back_from_auction_to_account_to_main_account(spark):
    template = {"template_key": "registration_reminder"}
    tables = make_tables(
        spark,
        accounts=[{}, {}],
        auction_parameters=[{}, {}],
        invoice=[{}],
        auction=[{"account_id": 2}] * 2,
        auction_bidder=[{}, {"auction_id": 2}],
        account_wording=[
            template | {"subject": "main", "body": "main"},
            template | {"subject": ""},
        ],
        auction_wording=[
            {"subject": "auction"},
            {"auction_id": 1, "subject": "auction"},
        ],
    )
    campaign_run = replace(RUN, template_keys={PAYMENT: "Late_Notice"})
    emails_df = reminder_email_rendering(spark, tables, campaign_run)
    late_notice, *registration_emails = values(
        emails_df, "auction_id", "subject", "body"
    )
    assert late_notice[1] == "Invoice 1001 is overdue"
    assert registration_emails == [(1, "auction", "main"), (2, "", "main")]


def test_rejects_conflicting_wording_for_same_template(spark):
    wording = [{"subject": "one"}, {"account_id": 1, "subject": "other"}]
    with pytest.raises(SourceError, match="account 1 has several texts"):
        reminder_email_rendering(spark, make_tables(spark, account_wording=wording))


def test_retractions_are_idempotent_and_leave_outbox_unchanged(spark, store, out):
    tables = make_tables(
        spark,
        invoice=[{}, {}, {}],
        invoice_change=[
            {"invoice_id": 1, "total_payment": 40},
            {"invoice_id": 2, "op": "delete"},
            {"invoice_id": 3, "note": "nothing that matters"},
        ],
    )
    run_cycle(tables, store, RUN, [PAYMENT])
    outbox_mtimes = get_file_mtimes(f"{out}/outbox")
    for _ in range(2):
        stale_reminder_retraction(spark, tables, RUN, out)
    retractions = values(store.read(RETRACTIONS), "invoice_id", "action", "new_balance")
    assert retractions == [(1, "correct", 60), (2, "withdraw", None)]
    assert (
        get_file_mtimes(f"{out}/outbox") == outbox_mtimes
        and store.read(OUTBOX).count() == 3
    )
    assert values(
        reminder_email_rendering(spark, tables, RUN, out), "invoice_id", "subject"
    ) == [
        (1, "Invoice 1001: 60.00 still to pay"),
        (3, "Invoice 1001: 100.00 still to pay"),
    ]


def test_catch_up_reminds_each_missed_bidder_exactly_once(spark, store, out):
    reminded, missed, due_now, started = (
        {"start_date_gmt": hours(n)} for n in (3, 10, 23, 0)
    )
    tables = make_tables(
        spark,
        users=[{}, {}],
        reminder_run=[{"run_at": hours(-20), "script_interval_hours": 2}],
        reminder_state=[{"kind": "registration", "script_interval_hours": 2}],
        auction=[reminded, missed, due_now, started],
        auction_bidder=[
            {"user_id": 2, "registered_on": hours(-19)},
            *({"auction_id": auction_id} for auction_id in (1, 2, 2, 3, 4)),
        ],
    )
    catch_up_df = registration_catch_up(spark, tables, RUN, out)
    assert values(catch_up_df, "auction_id", "user_id") == [(1, 2), (2, 1)]
    assert registration_catch_up(
        spark, tables, replace(RUN, run_id="next"), out
    ).isEmpty()
    assert store.read(OUTBOX).count() == 2 and store.read(STATE).isEmpty()
    with pytest.raises(RunConflictError, match="run_at"):
        registration_catch_up(spark, tables, replace(RUN, now=hours(1)), out)


def test_placeholder_check_counts_nested_placeholders_fallbacks_and_duplicates(
    spark, shared_mailbox
):
    wording_tables = make_tables(
        spark,
        account_wording=[
            {"subject": "{{name}} {name} {balance}", "body": "{lots} {unclosed"}
        ],
        auction_wording=[{"body": "{ username} {deadline}"}, {"subject": "{balance}"}],
    )
    tables = shared_mailbox.replace(
        account_wording=wording_tables.account_wording,
        auction_wording=wording_tables.auction_wording,
    )
    assert values(wording_placeholder_check(spark, tables).drop("template_key")) == [
        ("account", 1, "body", "{lots}", "other_kind", 1, 3),
        ("account", 1, "subject", "{name}", "unknown", 2, 3),
        ("auction", 1, "body", "{ username}", "unknown", 1, 3),
        ("auction", 2, "subject", "{balance}", "other_kind", 1, 0),
    ]
