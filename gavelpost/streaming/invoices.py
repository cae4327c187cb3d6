"""Streaming jobs over the invoice change feed that tolerate late and duplicate changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from gavelpost.functions.times import add_hours
from gavelpost.operators.changes import CHANGE_ORDER, is_delete
from gavelpost.operators.joins import lookup_join
from gavelpost.operators.ledger import PRICING_INPUTS, price_invoices
from gavelpost.operators.spacing import throttle_events
from gavelpost.plans import selection
from gavelpost.plans.payment_history import get_payment_frequencies
from gavelpost.sources.tables import Source, Tables
from gavelpost.storage.batches import AppendTable, KeyedTable
from gavelpost.storage.files import StoragePath
from gavelpost.storage.scratch import stage
from gavelpost.streaming.derived import (
    DerivedTableSpec,
    maintain_derived_table,
    read_derived_table,
)
from gavelpost.streaming.feeds import FeedConfig, StreamJob, get_time_range

__all__ = ["stream_invoice_balances", "stream_reminder_cooldown"]

BALANCE_SCHEMA = """
    invoice_id bigint, change_id bigint, changed_on timestamp_ntz, account_id bigint,
    bidder_id bigint, invoice_status_id int, is_deleted boolean, balance decimal(12,2)
"""
TRIGGER_SCHEMA = """
    change_id bigint, account_id bigint, bidder_id bigint, invoice_id bigint,
    changed_on timestamp_ntz, balance decimal(12,2)
"""

_BALANCE_JOB = "invoice_balances"
_CUSTOMER_KEYS = ["account_id", "bidder_id"]
_CUSTOMER_STATUS_COLUMNS = [*_CUSTOMER_KEYS, "invoice_status_id"]
_TRIGGER_COLUMNS = ["change_id", *_CUSTOMER_KEYS, "invoice_id", "changed_on", "balance"]


def stream_invoice_balances(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Maintain the balance of each invoice in the feed as of its latest change.

    A deleted invoice keeps a tombstone row, so a late-arriving older change cannot restore it.
    An account's invoices are repriced when its discount rate changes.
    """
    job = StreamJob(
        spark, source, out, feed, _BALANCE_JOB, ["auction_parameters"], stateful=True
    )
    amount_cols = (when(~is_delete(), col(name)).alias(name) for name in PRICING_INPUTS)
    change = struct(
        *CHANGE_ORDER,
        *_CUSTOMER_STATUS_COLUMNS,
        is_delete().alias("is_deleted"),
        *amount_cols,
    )
    latest_df = (
        job.read("invoice_change")
        .groupBy("invoice_id")
        .agg(F.max(change).alias("latest"))
    )
    return maintain_derived_table(
        job, latest_df.select("invoice_id", "latest.*"), _BALANCE_DERIVATION
    )


def read_balances(spark: SparkSession, out: str) -> DataFrame:
    """Read the output table of ``stream_invoice_balances``. Safe to call while the job runs."""
    return read_derived_table(
        StoragePath(spark, out) / _BALANCE_JOB, _BALANCE_DERIVATION
    )


def stream_reminder_cooldown(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Accept reminder triggers for changes that leave a balance due, throttled per bidder.

    A bidder's accepted changes within an account must be at least that account's payment frequency
    apart in event time. A late change can invalidate later ones, so each batch recomputes the
    affected bidders from their last accepted trigger before their earliest new change.
    Bidders, accounts and frequencies are read as of the time the batch arrives.
    """
    static_tables = "accounts", "auction_parameters", "users"
    job = StreamJob(spark, source, out, feed, "reminder_cooldown", static_tables)
    time_col = "changed_on"
    triggers_table = AppendTable(job.folder / "triggers", TRIGGER_SCHEMA, time_col)
    accepted_table = KeyedTable(
        job.folder / "table", TRIGGER_SCHEMA, [*_CUSTOMER_KEYS, time_col], time_col
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        tables = job.tables_of(batch_id)
        frequencies_df = get_payment_frequencies(tables)
        outstanding_df = selection.debts(
            tables.replace(invoice=changes.where(~is_delete()))
        )
        incoming_df = stage(
            outstanding_df.select(_TRIGGER_COLUMNS).join(frequencies_df, "account_id")
        )
        triggers_table.append(batch_id, incoming_df.select(_TRIGGER_COLUMNS))
        affected_range = get_time_range(
            incoming_df, add_hours(time_col, -col("frequency"))
        )
        previous_df = accepted_table.read(batch_id - 1, affected_range)
        restart_points_df = stage(_find_restart_points(incoming_df, previous_df))

        def filter_since_restart(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(df, restart_points_df, _CUSTOMER_KEYS)
            return joined_df.where(col(time_col) >= col("restart")).drop("restart")

        triggers_df = filter_since_restart(
            triggers_table.read(batch_id, affected_range)
        ).join(frequencies_df, "account_id")
        throttled_df = throttle_events(
            triggers_df, _CUSTOMER_KEYS, CHANGE_ORDER, "frequency"
        )
        accepted_table.upsert(
            batch_id,
            throttled_df.select(_TRIGGER_COLUMNS),
            removed=filter_since_restart(previous_df),
        )

    job.run(job.read("invoice_change"), process_batch)
    return accepted_table.read()


def _find_restart_points(incoming_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the time to recompute from for each account and bidder with new triggers.

    This is the last accepted trigger before the earliest new one or, if there is none, the
    earliest new trigger itself.
    """
    prior_accepted_at = when(col("changed_on") < col("since"), col("changed_on"))
    return (
        incoming_df.groupBy(_CUSTOMER_KEYS)
        .agg(F.min("changed_on").alias("since"))
        .join(accepted_df, _CUSTOMER_KEYS, "left")
        .groupBy(_CUSTOMER_KEYS)
        .agg(coalesce(F.max(prior_accepted_at), F.min("since")).alias("restart"))
    )


def _get_discount_rates(tables: Tables) -> DataFrame:
    return tables.auction_parameters.select("account_id", "cash_discount")


def _compute_balances(changes: DataFrame, rates: DataFrame) -> DataFrame:
    priced_df = price_invoices(changes, rates)
    return priced_df.select(
        "invoice_id", *CHANGE_ORDER, *_CUSTOMER_STATUS_COLUMNS, "is_deleted", "balance"
    )


_BALANCE_DERIVATION = DerivedTableSpec(
    BALANCE_SCHEMA, "invoice_id", "account_id", _get_discount_rates, _compute_balances
)
