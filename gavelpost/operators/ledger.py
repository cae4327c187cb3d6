"""Compute invoice totals and outstanding balances."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from gavelpost.functions import money

_FEE_COLUMNS = ("tax", "shipping_fees", "extra_charges")
PRICING_INPUTS = (
    "bid_total",
    "buyers_premium",
    *_FEE_COLUMNS,
    "total_payment",
    "cash_discount",
)
CHARGE_COLUMNS = ("bid_total", "premium", *_FEE_COLUMNS)
AMOUNT_COLUMNS = (
    *CHARGE_COLUMNS,
    "total_payment",
    "discount_amount",
    "total",
    "balance",
)
LEDGER_COLUMNS = {
    **dict.fromkeys(("invoice_id", "account_id", "bidder_id"), "bigint"),
    **dict.fromkeys(AMOUNT_COLUMNS, money.AMOUNT_TYPE.simpleString()),
}


def with_discount_rate(invoices: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add the account's cash discount rate as ``discount_pct``.

    A null rate defaults to zero, while an account with no parameter row gets null. Multiple
    parameter rows for an account fail the job, but only if an invoice claims the discount.
    """
    rates_df = parameters.groupBy("account_id").agg(
        coalesce(F.max("cash_discount"), lit(0).cast("decimal(7,4)")).alias(
            "discount_pct"
        ),
        count("*").alias("_rates"),
    )
    is_ambiguous = col("cash_discount") & (col("_rates") > 1)
    error_message = format_string(
        "account %d has more than one discount rate", "account_id"
    )
    rate = when(is_ambiguous, raise_error(error_message)).otherwise(col("discount_pct"))
    joined_df = invoices.join(rates_df, "account_id", "left")
    return joined_df.withColumn("discount_pct", rate).drop("_rates")


def gross_charges() -> Column:
    """Return the sum of a priced invoice's charges before the discount."""
    return reduce(add, map(col, CHARGE_COLUMNS))


def price_invoices(invoices: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute ``AMOUNT_COLUMNS`` for invoices, or for change records with invoice columns.

    Each component is rounded to cents before summing. A null bid, premium or tax makes the total
    null; null fees and payments count as zero. Any ``id`` column is renamed to ``invoice_id``.
    """
    with_rate_df = with_discount_rate(
        invoices.withColumnRenamed("id", "invoice_id"), parameters
    )
    rounded_df = _with_money_columns(
        with_rate_df,
        bid_total=money.round_money("bid_total"),
        premium=money.round_money("buyers_premium"),
        tax=money.round_money("tax"),
        shipping_fees=money.money_or_zero("shipping_fees"),
        extra_charges=money.money_or_zero("extra_charges"),
        total_payment=money.money_or_zero("total_payment"),
    )
    discount = money.discount_amount(
        col("cash_discount"), col("bid_total"), col("premium"), col("discount_pct")
    )
    totals_df = _with_money_columns(
        rounded_df,
        discount_amount=money.round_money(discount),
        total=money.invoice_total(gross_charges(), discount),
    )
    balance = money.invoice_balance(col("total"), col("total_payment"))
    return _with_money_columns(totals_df, balance=balance)


def unpaid_invoices(ledger: DataFrame) -> DataFrame:
    """Keep priced invoices with a positive balance. Null balances are excluded."""
    return ledger.where(col("balance") > 0)


def _with_money_columns(rows: DataFrame, **amounts: Column) -> DataFrame:
    """Add columns converted to the ledger's money type.

    Unlike a cast, ``DataFrame.to`` fails on overflow even with ANSI mode off. Overflowing to null
    would silently drop the largest balances.
    """
    df = rows.withColumns(amounts)
    fields = [
        StructField(f.name, money.AMOUNT_TYPE) if f.name in amounts else f
        for f in df.schema
    ]
    return df.to(StructType(fields))
