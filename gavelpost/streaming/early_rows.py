"""Buffer streamed rows that arrive before the records they reference.

Tables are delivered independently, so an invoice line can arrive before its invoice, or a
registration before its auction. Lines also arrive while their invoice is still pending, long before
their lots can be picked up. Such rows do not produce a candidate yet. They are stored unchanged and
reprocessed whenever one of the tables they depend on changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gavelpost.operators.eligibility import active_rows
from gavelpost.operators.joins import lookup_join
from gavelpost.sources.schemas import SPECS
from gavelpost.sources.tables import Tables
from gavelpost.storage.batches import Manifest, SegmentStore
from gavelpost.storage.files import StoragePath
from gavelpost.streaming.feeds import StaticSnapshot

AWAITING_ACCOUNT = "awaiting_account"
AWAITING_AUCTION = "awaiting_auction"
AWAITING_INVOICE = "awaiting_invoice"
AWAITING_LOT = "awaiting_lot"
AWAITING_PAYMENT = "awaiting_payment"


def early_invoices(invoices: DataFrame, tables: Tables) -> DataFrame:
    """Return pending invoices with no matching account, tagged with a ``reason``."""
    pending = invoices.where(col("invoice_status_id") == tables.codes.invoice_pending)
    account_ids = tables.accounts.select(col("id").alias("account_id"))
    unmatched = lookup_join(pending, account_ids, "account_id", "left_anti")
    return unmatched.withColumn("reason", lit(AWAITING_ACCOUNT))


def early_lines(items: DataFrame, tables: Tables) -> DataFrame:
    """Return active lines whose invoice is missing or pending, or is paid but the lot is missing."""
    lines, codes = active_rows(items), tables.codes
    invoices = tables.matching("invoice", lines.select("invoice_id")).select(
        col("id").alias("invoice_id"),
        "invoice_status_id",
        lit(True).alias("has_invoice"),
    )
    lots = tables.matching("lot_item", lines.select("lot_item_id")).select(
        col("id").alias("lot_item_id"), lit(True).alias("has_lot")
    )
    with_invoice = lookup_join(lines, invoices, "invoice_id", "left")
    status = col("invoice_status_id")
    reason = (
        when(col("has_invoice").isNull(), AWAITING_INVOICE)
        .when(status == codes.invoice_pending, AWAITING_PAYMENT)
        .when((status == codes.invoice_paid) & col("has_lot").isNull(), AWAITING_LOT)
    )
    with_reason = lookup_join(with_invoice, lots, "lot_item_id", "left").withColumn(
        "reason", reason
    )
    return with_reason.where("reason IS NOT NULL").select(*items.columns, "reason")


def early_registrations(registrations: DataFrame, tables: Tables) -> DataFrame:
    """Return registrations with no matching auction, tagged with a ``reason``. Keeps duplicates."""
    auctions = tables.matching("auction", registrations.select("auction_id"))
    auction_ids = auctions.select(col("id").alias("auction_id"))
    unmatched = lookup_join(registrations, auction_ids, "auction_id", "left_anti")
    return unmatched.withColumn("reason", lit(AWAITING_AUCTION))


class _EarlyRowRule(NamedTuple):
    """The function that finds a table's early-arriving rows, and the tables it depends on."""

    find: Callable[[DataFrame, Tables], DataFrame]
    awaited: tuple[str, ...]


_EARLY_ROW_RULES = {
    "invoice": _EarlyRowRule(early_invoices, ("accounts",)),
    "invoice_item": _EarlyRowRule(early_lines, ("invoice", "lot_item")),
    "auction_bidder": _EarlyRowRule(early_registrations, ("auction",)),
}


class StepInput(NamedTuple):
    """The input rows of one step, with the write callbacks and state updates for its commit."""

    rows: DataFrame | None
    held: dict[str, Callable[[int], Manifest]]
    notes: dict[str, str]


class EarlyRowBuffer:
    """Buffer for one streamed table's early rows. The stream's committed state lists its files."""

    def __init__(self, folder: StoragePath, table: str) -> None:
        self._rule = _EARLY_ROW_RULES[table]
        self._columns = list(SPECS[table].columns)
        self._segments = SegmentStore(folder, f"{SPECS[table].ddl}, reason string")

    def read(self, state: Mapping) -> DataFrame:
        """Return the buffered rows, each with its ``reason``."""
        return self._segments.open(state.get("early", {}))

    def intake(
        self, state: Mapping, snapshot: StaticSnapshot, batch: DataFrame | None
    ) -> StepInput:
        """Union the batch with any buffered rows to retry. ``rows`` is None if there are neither."""
        manifest = state.get("early", {})
        version = snapshot.stamp(*self._rule.awaited)
        retry_manifest = manifest if version != state.get("awaited") else {}
        if batch is None and not retry_manifest:
            return StepInput(None, {}, {})
        rows = self._segments.open(retry_manifest).select(self._columns)
        if batch is not None:
            rows = rows.unionByName(batch)

        def write_early_rows(step_number: int) -> Manifest:
            early_rows = self._rule.find(rows, snapshot.tables).select(
                *self._columns, "reason"
            )
            return self._segments.add(
                {} if retry_manifest else manifest, step_number, early_rows
            )

        return StepInput(rows, {"early": write_early_rows}, {"awaited": version})
