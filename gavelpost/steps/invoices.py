"""Steps that derive the payment and pickup jobs' candidates from invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavelpost.operators import changes, eligibility, ledger
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables

__all__ = [
    "replace_by_key",
    "invoices_with_status",
    "with_active_bidder",
    "in_active_account",
    "with_discount_rate",
    "round_money",
    "money_or_zero",
    "discount_amount",
    "invoice_total",
    "invoice_balance",
    "unpaid_invoices",
    "active_rows",
    "unreceived_listings",
    "invoices_awaiting_pickup",
]

_CUSTOMER_KEYS = ("account_id", "bidder_id")


def replace_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest account, bidder and status of every invoice, including deleted ones."""
    tables = read_tables(spark, source)
    columns = ("invoice_id", *_CUSTOMER_KEYS, "invoice_status_id")
    snapshot_df = tables.invoice.withColumnRenamed("id", "invoice_id").select(*columns)
    changes_df = changes.get_latest_changes(tables.invoice_change).select(*columns)
    return changes.replace_by_key(snapshot_df, changes_df, ["invoice_id"])


def invoices_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pending and paid invoices, the inputs to the payment and pickup jobs."""
    tables = read_tables(spark, source)
    billed_df = eligibility.filter_billed_invoices(tables.invoice, tables.codes)
    return billed_df.select("invoice_id", *_CUSTOMER_KEYS, "invoice_status_id")


def with_active_bidder(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoices whose bidder exists and is active, with the bidder's contact details."""
    tables = read_tables(spark, source)
    eligible_df = eligibility.with_active_bidder(
        tables.invoice, tables.users, tables.codes
    )
    return eligible_df.select("id", *_CUSTOMER_KEYS, "username", "email")


def in_active_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoices whose account exists and is active."""
    tables = read_tables(spark, source)
    return eligibility.in_active_account(tables.invoice, tables.accounts).select(
        "id", *_CUSTOMER_KEYS
    )


def with_discount_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's cash discount flag and its account's discount rate."""
    tables = read_tables(spark, source)
    discount_df = ledger.with_discount_rate(tables.invoice, tables.auction_parameters)
    return discount_df.select("id", "account_id", "cash_discount", "discount_pct")


def round_money(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amounts required to compute an invoice total, rounded to cents."""
    return _select_invoice_amounts(spark, source, "bid_total", "premium", "tax")


def money_or_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Return the optional amounts, rounded to cents, with nulls replaced by zero."""
    return _select_invoice_amounts(
        spark, source, "shipping_fees", "extra_charges", "total_payment"
    )


def discount_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's cash discount with its rate and base amounts."""
    return _select_invoice_amounts(
        spark, source, "bid_total", "premium", "discount_pct", "discount_amount"
    )


def invoice_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's total with its component charges and discount."""
    return _select_invoice_amounts(
        spark, source, *ledger.CHARGE_COLUMNS, "discount_amount", "total"
    )


def invoice_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice's balance, regardless of status."""
    return _select_invoice_amounts(
        spark, source, "invoice_status_id", "total", "total_payment", "balance"
    )


def unpaid_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment job's candidates before the frequency gate is applied."""
    return selection.debts(read_tables(spark, source)).select(
        "invoice_id", *_CUSTOMER_KEYS, "balance"
    )


def active_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active invoice line items."""
    return eligibility.active_rows(read_tables(spark, source).invoice_item)


def unreceived_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings not yet received, which can trigger a pickup reminder."""
    tables = read_tables(spark, source)
    return eligibility.unreceived_listings(tables.auction_lot_item, tables.codes)


def invoices_awaiting_pickup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pickup job's candidates before the frequency gate is applied."""
    return selection.get_pickup_invoices(read_tables(spark, source)).select(
        "invoice_id", *_CUSTOMER_KEYS
    )


def _select_invoice_amounts(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    tables = read_tables(spark, source)
    priced_df = ledger.price_invoices(tables.invoice, tables.auction_parameters)
    return priced_df.select("invoice_id", *columns)
