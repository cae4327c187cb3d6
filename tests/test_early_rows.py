"""Early-arriving rows are buffered, then processed exactly once when their referenced rows arrive."""

import pytest

from gavelpost.storage.runs import OUTBOX, RunAttempt, RunStore
from gavelpost.streaming.decisions import (
    read_early_arrivals,
    stream_payment_decisions,
    stream_pickup_decisions,
    stream_registration_decisions,
)
from tests.support import RUN, make_tables, values

PENDING, PAID, CANCELLED = ({"invoice_status_id": status} for status in (1, 2, 3))


def held(spark, output_dir):
    return values(read_early_arrivals(spark, output_dir), "subject_id", "reason")


def test_invoice_items_are_buffered_until_invoice_payment_and_lot_arrive(
    spark, deliver, update, out
):
    listings = [{}, {"lot_item_id": 2}]
    invoices = [PENDING, PENDING, PAID]
    tables = make_tables(
        spark, invoice=invoices, lot_item=[{}], auction_lot_item=listings
    )
    invoice_items = [{"invoice_id": invoice_id} for invoice_id in (1, 1, 2, 4, 5)]
    inactive_item = {"active": False}
    missing_lot_item = {"invoice_id": 3, "lot_item_id": 2}
    feed = deliver("invoice_item", *invoice_items, inactive_item, missing_lot_item)
    assert not values(stream_pickup_decisions(spark, tables, RUN, out, feed))
    assert held(spark, out) == [
        *[(1, "awaiting_payment")] * 2,
        (2, "awaiting_payment"),
        (3, "awaiting_lot"),
        (4, "awaiting_invoice"),
        (5, "awaiting_invoice"),
    ]

    update("invoice", PAID, CANCELLED, PAID, PAID, PENDING)
    update("lot_item", {}, {})
    stream_pickup_decisions(spark, tables, RUN, out, deliver("invoice_item", {"id": 9}))
    assert values(RunStore(spark, out).read(OUTBOX), "context.invoice_id") == [1, 3, 4]
    assert held(spark, out) == [(5, "awaiting_payment")]


def test_invoice_is_deferred_until_account_and_then_bidder_arrive(
    spark, deliver, update, out
):
    tables = make_tables(spark)
    feed = deliver("invoice", {"account_id": 2, "bidder_id": 2})
    stream_payment_decisions(spark, tables, RUN, out, feed)
    assert held(spark, out) == [(1, "awaiting_account")]
    update("accounts", {}, {})
    assert not values(stream_payment_decisions(spark, tables, RUN, out, feed)) + held(
        spark, out
    )
    update("users", {}, {})
    assert values(
        stream_payment_decisions(spark, tables, RUN, out, feed), "outcome"
    ) == ["queued"]


@pytest.mark.parametrize("committed", [False, True])
def test_buffered_registrations_are_processed_exactly_once_after_crash(
    spark, deliver, update, out, monkeypatch, committed
):
    tables = make_tables(spark)
    original_commit = RunAttempt.commit
    feed = deliver("auction_bidder", {}, {}, {"auction_id": 2})
    stream_registration_decisions(spark, tables, RUN, out, feed)
    update("auction", {})

    def failing_commit(attempt):
        if committed:
            original_commit(attempt)
        raise ConnectionError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunAttempt, "commit", failing_commit)
        stream_registration_decisions(spark, tables, RUN, out, feed)
    decisions_df = stream_registration_decisions(spark, tables, RUN, out, feed)
    assert values(decisions_df, "auction_id", "outcome") == [(1, "queued")] * 2
    assert held(spark, out) == [(2, "awaiting_auction")]
