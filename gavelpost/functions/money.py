"""Exact decimal arithmetic for invoices. Rounds half away from zero and never uses floats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(12, 2)
AMOUNT_SUM_TYPE = DecimalType(22, 2)

ONE_HUNDREDTH = Decimal("0.01")


def round_money(amount: Column | str) -> Column:
    """Round an amount to two decimal places, preserving nulls."""
    return F.round(amount, 2)


def money_or_zero(amount: Column | str) -> Column:
    """Round an amount to two decimal places, replacing null with zero."""
    return coalesce(round_money(amount), lit(0))


def discount_amount(
    is_eligible: Column, bid: Column, premium: Column, percent: Column
) -> Column:
    """Return the unrounded cash discount: a percentage of bid plus premium, or 0 if ineligible."""
    return when(is_eligible, (bid + premium) * percent * lit(ONE_HUNDREDTH)).otherwise(
        0
    )


def invoice_total(charges: Column, discount: Column) -> Column:
    """Return charges minus discount. Only the result is rounded, never the discount."""
    return round_money(charges - discount)


def invoice_balance(total: Column, paid: Column) -> Column:
    """Return the outstanding balance, which is negative for an overpaid invoice."""
    return total - paid


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, then round to two decimal places. Empty or all-null input gives zero."""
    return money_or_zero(F.sum(amount)).cast(AMOUNT_SUM_TYPE)
