"""Stream-maintained tables are refreshed when auctions, lead times or discount rates change."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gavelpost.storage.journal import Journal
from gavelpost.streaming.catalogue import read_lot_closes, stream_first_lot_close
from gavelpost.streaming.derived import find_changed_keys
from gavelpost.streaming.invoices import read_balances, stream_invoice_balances
from tests.support import get_file_mtimes, make_df, hours, make_tables, running, values

TIMED_AUCTION = {"auction_type": "timed"}
CLOSED_AUCTION = TIMED_AUCTION | {"auction_status_id": 3}


def make_listing(auction_id, end_hour):
    return {"auction_id": auction_id, "end_date_gmt": hours(end_hour)}


def discounted(invoice_id, account_id, **overrides):
    return {
        "invoice_id": invoice_id,
        "account_id": account_id,
        "cash_discount": True,
        **overrides,
    }


def test_find_changed_keys_counts_duplicates_and_is_null_safe(spark):
    before_df = make_df(
        spark, [(1, None), (2, 5), (3, 5), (4, 5), (5, None)], "id int, value int"
    )
    after_df = make_df(
        spark, [(1, None), (2, 5), (2, 5), (4, 5), (5, 0), (6, 5)], "id int, value int"
    )
    assert values(find_changed_keys(before_df, after_df, "id"), "id") == [2, 3, 5, 6]


def test_lot_close_stream_applies_auction_changes_without_new_listings(
    spark, deliver, update, out, monkeypatch
):
    def read_reminder_times():
        return values(read_lot_closes(spark, out), "auction_id", "remind_at")

    # A streaming query can only be stopped through the session it runs in.
    monkeypatch.setattr(
        "gavelpost.streaming.feeds._stream_session", lambda session, _: session
    )
    tables = make_tables(spark, auction=[TIMED_AUCTION, TIMED_AUCTION])
    feed = deliver(
        "auction_lot_item",
        make_listing(1, 30),
        make_listing(2, 40),
        make_listing(3, 50),
    )
    live_feed = replace(feed, every="1 second", idle_seconds=0.5)
    with running(spark, stream_first_lot_close, tables, out, live_feed) as wait_until:
        wait_until(lambda: read_reminder_times() == [(1, hours(6)), (2, hours(16))])
        update("auction", CLOSED_AUCTION, TIMED_AUCTION, TIMED_AUCTION)
        wait_until(lambda: read_reminder_times() == [(2, hours(16)), (3, hours(26))])
        update("auction_parameters", {"reg_reminder_email": 4})
        wait_until(lambda: read_reminder_times() == [(2, hours(36)), (3, hours(46))])

    update("auction", TIMED_AUCTION, CLOSED_AUCTION, TIMED_AUCTION)
    stream_first_lot_close(
        spark, tables, out, deliver("auction_lot_item", make_listing(1, 10))
    )
    assert read_reminder_times() == [(1, hours(6)), (3, hours(46))]


def test_rate_change_rewrites_only_current_invoices_of_that_account(
    spark, deliver, update, out
):
    def update_and_get_rewritten_ids(*parameter_rows):
        mtimes_before = get_file_mtimes(Path(out, "invoice_balances", "table"))
        update("auction_parameters", *parameter_rows)
        stream_invoice_balances(spark, tables, out, feed)
        new_files = (
            get_file_mtimes(Path(out, "invoice_balances", "table")).keys()
            - mtimes_before.keys()
        )
        parts = (pq.read_table(path) for path in new_files if path.suffix == ".parquet")
        return {
            invoice_id
            for part in parts
            for invoice_id in part["invoice_id"].to_pylist()
        }

    tables = make_tables(spark, auction_parameters=[{}, {}])
    deliver("invoice_change", discounted(1, 1), discounted(2, 2), discounted(3, 2))
    account_change = discounted(3, 1, change_id=4)
    feed = replace(deliver("invoice_change", account_change), bytes_per_batch=1)
    stream_invoice_balances(spark, tables, out, feed)

    assert update_and_get_rewritten_ids({"reg_reminder_email": 1}, {}) == set()
    assert update_and_get_rewritten_ids({}, {"cash_discount": 10}) == {2}
    balances = values(read_balances(spark, out), "invoice_id", "account_id", "balance")
    assert balances == [(1, 1, 97.5), (2, 2, 90), (3, 1, 97.5)]


@pytest.mark.parametrize("committed", [False, True])
def test_rate_change_between_crash_and_restart_applies_to_all_invoices(
    spark, deliver, update, out, monkeypatch, committed
):
    tables = make_tables(spark)
    original_claim = Journal.claim
    feed = deliver("invoice_change", discounted(1, 1))

    def failing_claim(journal, number, entry):
        if "facts" not in entry:
            return original_claim(journal, number, entry)
        if committed:
            original_claim(journal, number, entry)
        raise ConnectionError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(Journal, "claim", failing_claim)
        stream_invoice_balances(spark, tables, out, feed)
    assert values(read_balances(spark, out), "balance") == [97.5] * committed
    update("auction_parameters", {"cash_discount": 10})
    assert values(stream_invoice_balances(spark, tables, out, feed), "balance") == [90]
