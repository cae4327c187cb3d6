"""Eligibility filters for the users, accounts, invoices, auctions and listings in reminder jobs.

A null status, flag or ``active`` value never qualifies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gavelpost.domain import Codes
from gavelpost.operators.joins import lookup_join


def is_pending(codes: Codes) -> Column:
    """Return whether an invoice is pending payment."""
    return col("invoice_status_id") == codes.invoice_pending


def is_paid(codes: Codes) -> Column:
    """Return whether an invoice is marked as paid."""
    return col("invoice_status_id") == codes.invoice_paid


def is_open(codes: Codes) -> Column:
    """Return whether an auction is open."""
    return col("auction_status_id").isin(*codes.auction_open)


def is_active_user(codes: Codes) -> Column:
    """Return whether a user is active; never null."""
    return col("user_status_id").eqNullSafe(codes.user_active)


def is_flagged(codes: Codes) -> Column:
    """Return whether a user is blocked or barred from approval; null if the flag is null."""
    return col("flag").isin(codes.flag_no_approval, codes.flag_blocked)


def invoices_with_status(invoices: DataFrame, *statuses: int) -> DataFrame:
    """Keep invoices that have one of the given statuses."""
    return invoices.where(col("invoice_status_id").isin(*statuses))


def filter_billed_invoices(invoices: DataFrame, codes: Codes) -> DataFrame:
    """Keep pending or paid invoices and rename ``id`` to ``invoice_id``."""
    billed_df = invoices_with_status(
        invoices, codes.invoice_pending, codes.invoice_paid
    )
    return billed_df.withColumnRenamed("id", "invoice_id")


def active_rows(rows: DataFrame) -> DataFrame:
    """Keep active accounts, lots or invoice lines."""
    return rows.where(col("active"))


def active_users(users: DataFrame, codes: Codes) -> DataFrame:
    """Keep users with the active status."""
    return users.where(is_active_user(codes))


def unflagged_users(users: DataFrame, codes: Codes) -> DataFrame:
    """Drop users who are blocked or barred from approval, and those whose flag is null."""
    return users.where(~is_flagged(codes))


def filter_eligible_bidders(users: DataFrame, codes: Codes) -> DataFrame:
    """Keep users eligible for auction reminders: active and not flagged."""
    return unflagged_users(active_users(users, codes), codes)


def open_auctions(auctions: DataFrame, codes: Codes) -> DataFrame:
    """Keep auctions with an open status."""
    return auctions.where(is_open(codes))


def auctions_of_type(auctions: DataFrame, types: Sequence[str]) -> DataFrame:
    """Keep auctions whose type exactly matches one of ``types``."""
    return auctions.where(col("auction_type").isin(*types))


def listings_in_auction(listings: DataFrame, codes: Codes) -> DataFrame:
    """Keep listings that are still part of their auction, whether offered or sold."""
    return listings.where(col("lot_status_id").isin(*codes.listing_in_auction))


def unreceived_listings(listings: DataFrame, codes: Codes) -> DataFrame:
    """Keep listings with a non-null status other than received."""
    return listings.where(col("lot_status_id") != codes.listing_received)


def with_contact(
    rows: DataFrame, users: DataFrame, user_column: str = "user_id"
) -> DataFrame:
    """Inner join to ``users`` to add ``username`` and ``email``, dropping unmatched rows."""
    contacts_df = users.select(col("id").alias(user_column), "username", "email")
    return lookup_join(rows, contacts_df, user_column)


def with_active_bidder(
    invoices: DataFrame, users: DataFrame, codes: Codes
) -> DataFrame:
    """Keep invoices of active bidders and add their contact details in the same join."""
    return with_contact(invoices, active_users(users, codes), "bidder_id")


def with_user_state(
    rows: DataFrame, users: DataFrame, user_column: str = "user_id"
) -> DataFrame:
    """Left join to ``users`` to add ``user_exists`` and the user's status, flag and email."""
    user_states_df = users.select(
        col("id").alias(user_column), "user_status_id", "flag", "email"
    ).withColumn("user_exists", lit(True))
    return lookup_join(rows, user_states_df, user_column, "left").fillna(
        False, ["user_exists"]
    )


def select_account_ids(accounts: DataFrame) -> DataFrame:
    """Select account IDs as a single ``account_id`` column."""
    return accounts.select(col("id").alias("account_id"))


def in_active_account(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep invoices, lots or auctions whose ``account_id`` references an active account."""
    return rows.join(
        select_account_ids(active_rows(accounts)), "account_id", "left_semi"
    )
