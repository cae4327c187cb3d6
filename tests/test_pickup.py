"""Tests for the rules that select paid invoices awaiting pickup."""

from gavelpost.plans import selection
from gavelpost.reports.pickup import (
    outstanding_lots,
    pickup_backlog,
    pickup_false_alarms,
)
from tests.support import days, make_tables, values

SOLD, RECEIVED, REMOVED = 2, 3, 4
INACTIVE, BLOCKED = 2, 3
PAID = {"invoice_status_id": 2}


def make_case(expect_reminder, lots=((SOLD,),), invoice=None, line=None, lot=None):
    """Build a test case for a paid invoice with one line item per lot.

    Each entry in `lots` holds the statuses of that lot's listings.
    """
    return expect_reminder, lots, invoice or {}, line or {}, lot or {}


CASES = {
    "one sold lot": make_case(True),
    "three waiting lots": make_case(True, lots=[[SOLD], [SOLD, SOLD], [REMOVED]]),
    "one received, one waiting": make_case(True, lots=[[RECEIVED], [SOLD]]),
    "received, but listed before": make_case(True, lots=[[1, RECEIVED]]),
    "invoice's account inactive": make_case(True, invoice={"account_id": INACTIVE}),
    "invoice's account unknown": make_case(True, invoice={"account_id": 99}),
    "bidder blocked": make_case(True, invoice={"bidder_id": BLOCKED}),
    "received": make_case(False, lots=[[RECEIVED]]),
    "status unknown": make_case(False, lots=[[None]]),
    "never listed": make_case(False, lots=[[]]),
    "no lines": make_case(False, lots=[]),
    "line struck off": make_case(False, line={"active": False}),
    "lot inactive": make_case(False, lot={"active": None}),
    "lot's account inactive": make_case(False, lot={"account_id": INACTIVE}),
    "bidder inactive": make_case(False, invoice={"bidder_id": INACTIVE}),
    "not paid": make_case(False, invoice={"invoice_status_id": 1}),
}


def test_pickup_rules(spark):
    invoices, lines, lots, listings = [], [], [], []
    for name, (_, statuses_by_lot, invoice, line, lot) in CASES.items():
        invoices.append(PAID | {"invoice_no": name} | invoice)
        for statuses in statuses_by_lot:
            lots.append(lot)
            lines.append({"invoice_id": len(invoices), "lot_item_id": len(lots)} | line)
            listings += [
                {"lot_item_id": len(lots), "lot_status_id": status}
                for status in statuses
            ]
    tables = make_tables(
        spark,
        accounts=[{}, {"active": False}],
        users=[{}, {"user_status_id": 2}, {"flag": 2}],
        invoice=invoices,
        invoice_item=lines,
        lot_item=lots,
        auction_lot_item=listings,
    )
    expected = sorted(
        name for name, (expect_reminder, *_) in CASES.items() if expect_reminder
    )
    assert values(selection.get_pickup_invoices(tables), "invoice_no") == expected


def test_stale_listings_fan_out_in_outstanding_lots_but_count_once_in_backlog(spark):
    tables = make_tables(
        spark,
        invoice=[PAID | {"paid_on": days(-8)}],
        invoice_item=[{"hammer_price": 10.005}],
        lot_item=[{}],
        auction_lot_item=[
            {"lot_status_id": status} for status in (1, REMOVED, RECEIVED)
        ],
    )
    assert values(outstanding_lots(spark, tables), "listing_id") == [1, 2]
    [(band, lot_count, hammer_value)] = values(
        pickup_backlog(spark, tables), "band", "lots", "hammer_value"
    )
    assert (band, lot_count, str(hammer_value)) == ("8-30", 1, "10.01")
    false_alarms_df = pickup_false_alarms(spark, tables)
    assert values(false_alarms_df, "stale_listings", "false_alarm") == [(2, True)]
