"""Find sold lots that are awaiting pickup by their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavelpost.domain import Codes
from gavelpost.operators.eligibility import (
    active_rows,
    in_active_account,
    unreceived_listings,
)
from gavelpost.operators.joins import lookup_join


def filter_active_lots(lots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``lot_item_id`` and ``lot_account_id`` for active lots of active accounts."""
    return in_active_account(active_rows(lots), accounts).select(
        col("id").alias("lot_item_id"), col("account_id").alias("lot_account_id")
    )


def filter_unreceived_lots(
    lots: DataFrame, listings: DataFrame, codes: Codes
) -> DataFrame:
    """Keep lots with at least one listing, in any auction, that is not marked received.

    An old unreceived listing qualifies a lot even if a later listing was received. Lots with no
    listings are dropped.
    """
    unreceived_df = (
        unreceived_listings(listings, codes).select("lot_item_id").distinct()
    )
    return lots.join(unreceived_df, "lot_item_id", "left_semi")


def join_invoice_lines_to_lots(invoice_items: DataFrame, lots: DataFrame) -> DataFrame:
    """Inner join active invoice lines to ``lots`` on ``lot_item_id``."""
    lines_df = active_rows(invoice_items).select(
        col("id").alias("invoice_item_id"), "invoice_id", "lot_item_id", "hammer_price"
    )
    return lookup_join(lines_df, lots, "lot_item_id")


def invoices_awaiting_pickup(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep invoices with at least one row in ``lines``, without duplicating them."""
    return invoices.join(
        lines.select("invoice_id").distinct(), "invoice_id", "left_semi"
    )


def get_uncollected_invoice_ids(
    invoice_items: DataFrame, listings: DataFrame, codes: Codes
) -> DataFrame:
    """Return distinct IDs of invoices with an active line whose lot has no received listing."""
    received_df = listings.where(col("lot_status_id") == codes.listing_received)
    received_lots_df = received_df.select("lot_item_id").distinct()
    uncollected_df = lookup_join(
        active_rows(invoice_items), received_lots_df, "lot_item_id", "left_anti"
    )
    return uncollected_df.select("invoice_id").distinct()
