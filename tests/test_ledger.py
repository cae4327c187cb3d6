"""Tests for invoice totals and balances against hand-calculated values."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gavelpost import Codes, Tables
from gavelpost.plans import selection
from gavelpost.reports.receivables import invoice_ledger
from gavelpost.sources.schemas import SPECS
from tests.support import make_tables, values

INVOICE = {
    "bid_total": 100,
    "buyers_premium": 15,
    "tax": 8.05,
    "shipping_fees": 10,
    "extra_charges": 2,
    "total_payment": 50,
    "cash_discount": False,
}
NO_EXTRAS = {"shipping_fees": None, "extra_charges": None, "total_payment": None}
HALF_CENTS = {"bid_total": 0.005, "buyers_premium": 0.005, "tax": 0.005}
NULL_RATE, NO_PARAMETERS = 2, 3

CASES = {
    "plain": ({}, "135.05", "85.05"),
    "discount stays unrounded": ({"cash_discount": True}, "132.18", "82.18"),
    "optional parts missing": (NO_EXTRAS, "123.05", "123.05"),
    "required part missing": ({"tax": None}, None, None),
    "null rate": ({"cash_discount": True, "account_id": NULL_RATE}, "135.05", "85.05"),
    "null claim": ({"cash_discount": None}, "135.05", "85.05"),
    "claim, no parameters": (
        {"cash_discount": True, "account_id": NO_PARAMETERS},
        None,
        None,
    ),
    "no claim, no parameters": ({"account_id": NO_PARAMETERS}, "135.05", "85.05"),
    "settled": ({"total_payment": 135.05}, "135.05", "0.00"),
    "overpaid": ({"total_payment": 200}, "135.05", "-64.95"),
    "parts are rounded first": (HALF_CENTS | NO_EXTRAS, "0.03", "0.03"),
    "negative half goes away from zero": ({"extra_charges": -0.005}, "133.04", "83.04"),
}


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(
        spark,
        accounts=[{}, {}, {}],
        auction_parameters=[{}, {"cash_discount": None}],
        invoice=[
            INVOICE | overrides | {"invoice_no": name}
            for name, (overrides, *_) in CASES.items()
        ],
    )


def test_totals_and_balances(tables):
    ledger_rows = values(
        selection.build_pending_ledger(tables), "invoice_no", "total", "balance"
    )
    actual = {
        name: [a if a is None else str(a) for a in amounts]
        for name, *amounts in ledger_rows
    }
    assert actual == {name: amounts for name, (_, *amounts) in CASES.items()}


def test_debts_exclude_null_and_non_positive_balances(tables):
    excluded_cases = set(CASES) - set(values(selection.debts(tables), "invoice_no"))
    assert excluded_cases == {
        "required part missing",
        "claim, no parameters",
        "settled",
        "overpaid",
    }


def test_ledger_requires_pending_status_and_active_bidder_and_account(spark):
    tables = make_tables(
        spark,
        accounts=[{}, {"active": False}, {"active": None}],
        users=[{}, {"user_status_id": 2}, {"user_status_id": None}, {"flag": 2}],
        invoice=[
            {},
            {"bidder_id": 4},
            *({"bidder_id": bidder_id} for bidder_id in (2, 3, 99)),
            *({"account_id": account_id} for account_id in (2, 3, 99)),
            *({"invoice_status_id": status} for status in (2, 3, None)),
        ],
    )
    assert values(invoice_ledger(spark, tables), "invoice_id") == [1, 2]


def test_ledger_supports_custom_status_codes(spark):
    default_tables = make_tables(spark, invoice=[{}, {"invoice_status_id": 7}])
    frames = {name: default_tables[name] for name in SPECS}
    tables = Tables(spark, frames=frames, codes=Codes(invoice_pending=7))
    assert values(invoice_ledger(spark, tables), "invoice_id") == [2]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_overflow_raises_even_if_balance_is_in_range(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    overflow_invoice = {
        "bid_total": 9_000_000_000,
        "buyers_premium": 1_000_000_000,
        "total_payment": 5,
    }
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        values(
            selection.debts(make_tables(session, invoice=[overflow_invoice])),
            "invoice_id",
        )


def test_overflow_in_filtered_out_invoice_does_not_raise(spark):
    overflow_invoice = {
        "bid_total": 9_000_000_000,
        "buyers_premium": 9_000_000_000,
        "bidder_id": 99,
    }
    assert values(
        selection.debts(make_tables(spark, invoice=[{}, overflow_invoice])),
        "invoice_id",
    ) == [1]


def test_conflicting_rates_raise_only_for_discounted_invoices(spark):
    conflicting_rates = [{"account_id": 1}, {"account_id": 1, "cash_discount": 5}]
    undiscounted_tables = make_tables(
        spark, auction_parameters=conflicting_rates, invoice=[{}]
    )
    assert values(invoice_ledger(spark, undiscounted_tables), "balance") == [100]

    discounted_tables = make_tables(
        spark, auction_parameters=conflicting_rates, invoice=[{"cash_discount": True}]
    )
    with pytest.raises(
        PySparkException, match="account 1 has more than one discount rate"
    ):
        invoice_ledger(spark, discounted_tables).collect()


AMOUNTS = st.decimals(min_value=-1_000_000, max_value=1_000_000_000, places=4)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    invoices=st.lists(
        st.tuples(AMOUNTS, AMOUNTS, AMOUNTS, AMOUNTS), min_size=20, max_size=40
    ),
    rate=st.decimals(min_value=0, max_value=100, places=4),
)
def test_balances_are_exact(spark, invoices, rate):
    def round_to_cents(amount):
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    def compute_balance(bid, premium, tax, paid):
        return round_to_cents(
            (round_to_cents(bid) + round_to_cents(premium)) * (1 - rate / 100)
            + round_to_cents(tax)
        ) - round_to_cents(paid)

    amount_columns = ("bid_total", "buyers_premium", "tax", "total_payment")
    tables = make_tables(
        spark,
        auction_parameters=[{"cash_discount": rate}],
        invoice=[
            dict(zip(amount_columns, amounts), cash_discount=True)
            for amounts in invoices
        ],
    )
    expected = [
        (invoice_id, compute_balance(*amounts))
        for invoice_id, amounts in enumerate(invoices, start=1)
    ]
    assert values(invoice_ledger(spark, tables), "invoice_id", "balance") == expected
