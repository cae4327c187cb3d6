"""Candidate selection for reminders: unpaid invoices, lots awaiting pickup and due auctions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from gavelpost.domain import LISTED_END, REGISTRATION, Run
from gavelpost.functions.times import moment
from gavelpost.operators import cadence, deadlines, eligibility, fulfilment, ledger
from gavelpost.operators.joins import lookup_join
from gavelpost.sources.schemas import SPECS
from gavelpost.sources.tables import Tables
from gavelpost.storage.scratch import stage

_LINE_INPUTS = ("accounts", "invoice_item", "lot_item", "auction_lot_item")


def build_pending_ledger(tables: Tables) -> DataFrame:
    """Return pending invoices of active bidders and accounts, with amounts and contact details."""
    pending_invoices = eligibility.invoices_with_status(
        tables.invoice, tables.codes.invoice_pending
    )
    return (
        pending_invoices.transform(eligibility.in_active_account, tables.accounts)
        .transform(eligibility.with_active_bidder, tables.users, tables.codes)
        .transform(ledger.price_invoices, tables.auction_parameters)
    )


def debts(tables: Tables) -> DataFrame:
    """Return the invoices in the pending ledger that have an outstanding balance."""
    return ledger.unpaid_invoices(build_pending_ledger(tables))


def build_billed_ledger(tables: Tables) -> DataFrame:
    """Return all pending and paid invoices with amounts, regardless of bidder or account status."""
    billed_invoices = eligibility.filter_billed_invoices(tables.invoice, tables.codes)
    return ledger.price_invoices(billed_invoices, tables.auction_parameters)


def paid_invoices(tables: Tables) -> DataFrame:
    """Return paid invoices of active bidders with contact details, regardless of account status."""
    paid_df = eligibility.invoices_with_status(
        tables.invoice, tables.codes.invoice_paid
    )
    renamed_df = paid_df.withColumnRenamed("id", "invoice_id")
    return eligibility.with_active_bidder(renamed_df, tables.users, tables.codes)


def waiting_lots(tables: Tables) -> DataFrame:
    """Return active lots of active accounts that have at least one listing not marked received."""
    if colocated := tables.colocated_lots():
        unreceived = eligibility.unreceived_listings(colocated.listings, tables.codes)
        return fulfilment.filter_active_lots(
            colocated.lots_with_status_of(unreceived), tables.accounts
        )
    active_lots = fulfilment.filter_active_lots(tables.lot_item, tables.accounts)
    return fulfilment.filter_unreceived_lots(
        active_lots, tables.auction_lot_item, tables.codes
    )


def get_unreceived_listings(tables: Tables) -> DataFrame:
    """Return the unreceived listings of lots awaiting pickup, each with its ``lot_account_id``."""
    if colocated := tables.colocated_lots():
        listings_with_lots = colocated.with_lot(
            eligibility.unreceived_listings(colocated.listings, tables.codes)
        )
        # Use an inner join: Spark would push a semi join below the bucketed join, which could
        # shuffle the lots.
        active_account_ids = eligibility.select_account_ids(
            eligibility.active_rows(tables.accounts)
        )
        active_lots = eligibility.active_rows(listings_with_lots).join(
            active_account_ids, "account_id"
        )
        lot_account_id = col("account_id").alias("lot_account_id")
        return active_lots.select(*SPECS["auction_lot_item"].columns, lot_account_id)
    listings = eligibility.unreceived_listings(tables.auction_lot_item, tables.codes)
    active_lots = fulfilment.filter_active_lots(tables.lot_item, tables.accounts)
    return lookup_join(listings, active_lots, "lot_item_id")


def get_paid_invoice_lines(tables: Tables, lots: DataFrame) -> DataFrame:
    """Return the active invoice lines for the given lots on paid invoices of active bidders."""
    invoices = paid_invoices(tables).select(
        "invoice_id", "account_id", "bidder_id", "paid_on"
    )
    return lookup_join(
        fulfilment.join_invoice_lines_to_lots(tables.invoice_item, lots),
        invoices,
        "invoice_id",
    )


def get_pickup_invoices(tables: Tables) -> DataFrame:
    """Return paid invoices with at least one lot awaiting pickup."""

    def build_waiting_invoice_ids() -> DataFrame:
        lines = fulfilment.join_invoice_lines_to_lots(
            tables.invoice_item, waiting_lots(tables)
        )
        return lines.select("invoice_id").distinct()

    waiting_invoice_ids = tables.derived(
        "billing_waiting_lots", _LINE_INPUTS, build_waiting_invoice_ids
    )
    return fulfilment.invoices_awaiting_pickup(
        paid_invoices(tables), waiting_invoice_ids
    )


def waiting_lot_counts(tables: Tables) -> DataFrame:
    """Count the ``lots`` awaiting pickup per invoice, omitting invoices that have none."""

    def count_lots_per_invoice() -> DataFrame:
        lines = fulfilment.join_invoice_lines_to_lots(
            tables.invoice_item, waiting_lots(tables)
        )
        return lines.groupBy("invoice_id").agg(
            count_distinct("lot_item_id").alias("lots")
        )

    return tables.derived("waiting_lot_counts", _LINE_INPUTS, count_lots_per_invoice)


def stage_lot_counts(tables: Tables, also_steady: Iterable[str] = ()) -> Tables:
    """Return the tables with ``waiting_lot_counts`` staged, for ``get_pickup_invoices`` to reuse too.

    Results derived from the tables named in ``also_steady`` are staged on first use.
    """
    tables.validate(_LINE_INPUTS)
    counts = stage(waiting_lot_counts(tables))
    precomputed = {
        "waiting_lot_counts": counts,
        "billing_waiting_lots": counts.select("invoice_id"),
    }
    return tables.knowing(precomputed, [*_LINE_INPUTS, *also_steady])


def get_scheduled_auctions(tables: Tables) -> DataFrame:
    """Return auctions of active accounts that have parameters, with ``lead_hours`` and ``is_open``."""
    return (
        tables.auction.withColumnRenamed("id", "auction_id")
        .transform(eligibility.in_active_account, tables.accounts)
        .transform(deadlines.with_lead_time, tables.auction_parameters)
        .withColumn("is_open", eligibility.is_open(tables.codes).eqNullSafe(True))
    )


def build_auction_calendar(tables: Tables) -> DataFrame:
    """Return scheduled auctions of any status that have an ``anchor``, with their ``remind_at``."""
    close_times = deadlines.first_lot_close(tables.auction_lot_item, tables.codes)
    return _with_anchor_times(tables, get_scheduled_auctions(tables), close_times)


def build_open_auction_calendar(tables: Tables, run: Run) -> DataFrame:
    """Return the calendar of open auctions, using the run's rule for lot end times."""
    auctions = eligibility.open_auctions(get_scheduled_auctions(tables), tables.codes)
    return _with_anchor_times(tables, auctions, get_open_lot_close_times(tables, run))


def get_open_lot_close_times(tables: Tables, run: Run) -> DataFrame:
    """Return the first lot close time for each open timed auction.

    These are a small fraction of all auctions. They are materialized first so that Spark knows
    their size and can filter out all other listings before any shuffle.
    """
    codes = tables.codes
    all_auctions = tables.auction.withColumnRenamed("id", "auction_id")
    auctions = eligibility.open_auctions(all_auctions, codes)
    projection = "auction_id" if run.lot_end == LISTED_END else "*"
    timed_auctions = stage(
        eligibility.auctions_of_type(auctions, codes.timed_types).select(projection)
    )
    listings = lookup_join(tables.auction_lot_item, timed_auctions, "auction_id")
    return deadlines.first_lot_close(listings, codes, expr(run.lot_end))


def _with_anchor_times(
    tables: Tables, auctions: DataFrame, close_times: DataFrame
) -> DataFrame:
    live_anchors = deadlines.get_live_anchors(auctions, tables.codes)
    timed_anchors = deadlines.get_timed_anchors(auctions, close_times, tables.codes)
    return live_anchors.unionByName(timed_anchors).withColumn(
        "remind_at", deadlines.remind_at()
    )


def auctions_due(tables: Tables, run: Run) -> DataFrame:
    """Return open auctions whose anchor is in their account's reminder window as of ``run.now``."""
    return (
        build_open_auction_calendar(tables, run)
        .transform(cadence.with_last_run, tables.reminder_state, REGISTRATION, run)
        .transform(deadlines.in_reminder_window, moment(run.now))
    )


def stage_due_auctions(tables: Tables, run: Run) -> DataFrame:
    """Eagerly materialize the due auctions, keeping only the columns that messages need.

    Spark cannot estimate how small this result is. Once it knows the size, it can broadcast the
    auctions and avoid shuffling the registrations, which are the largest table.
    """
    return stage(
        auctions_due(tables, run).select(
            "auction_id", "account_id", "sale_no", "anchor"
        )
    )


def audience(tables: Tables, auctions: DataFrame) -> DataFrame:
    """Return eligible bidders' registrations for the given auctions, with contact details."""
    return deadlines.auction_audience(
        auctions, tables.auction_bidder, tables.users, tables.codes
    )


def get_past_runs(tables: Tables, kind: str) -> DataFrame:
    """Return the logged runs of one job."""
    return tables.reminder_run.where(col("kind") == kind)


def find_auctions_due_in_past_runs(tables: Tables) -> DataFrame:
    """Return the auctions due in each logged registration run, regardless of current status."""
    return deadlines.find_due_auctions_by_run(
        build_auction_calendar(tables), get_past_runs(tables, REGISTRATION)
    )


def get_auction_accounts(tables: Tables) -> DataFrame:
    """Return the ``auction_id`` and ``account_id`` of every auction."""
    return tables.auction.select(col("id").alias("auction_id"), "account_id")
