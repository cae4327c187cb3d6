"""Historical replay of the payment job: open invoice intervals and the runs that pass the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, when

from gavelpost.domain import PAYMENT, PAYMENT_FREQUENCY
from gavelpost.functions.times import truncate_to_seconds
from gavelpost.operators.eligibility import (
    filter_billed_invoices,
    in_active_account,
    is_paid,
    is_pending,
)
from gavelpost.operators.joins import lookup_join
from gavelpost.operators.spacing import throttle_events
from gavelpost.plans import selection
from gavelpost.sources.tables import Tables
from gavelpost.storage.scratch import stage


def get_open_invoice_intervals(tables: Tables) -> DataFrame:
    """Return invoices with a known open interval, ``invoice_date`` to ``paid_on`` (null if pending)."""
    codes = tables.codes
    has_known_dates = col("invoice_date").isNotNull() & (
        is_pending(codes) | col("paid_on").isNotNull()
    )
    return (
        filter_billed_invoices(tables.invoice, codes)
        .where(has_known_dates)
        .withColumn("is_paid", is_paid(codes))
        .withColumn("paid_on", when(col("is_paid"), col("paid_on")))
    )


def get_payment_runs(tables: Tables) -> DataFrame:
    """Return the ``run_id`` eligible to pass a gate for each ``run_at`` second in the payment log.

    No run can pass before the first one with a script interval, which is the fallback for the
    missing cursor. If several runs share the same second, only the first can pass.
    """
    run_at = col("run_at")
    run_log = selection.get_past_runs(tables, PAYMENT).withColumn(
        "run_at", truncate_to_seconds(run_at)
    )
    has_interval = col("script_interval_hours") != 0
    first_eligible_at = run_log.where(has_interval).agg(F.min(run_at)).scalar()
    eligible_runs = run_log.where(has_interval | (run_at > first_eligible_at))
    return stage(eligible_runs.groupBy(run_at).agg(F.min("run_id").alias("run_id")))


def get_payment_frequencies(tables: Tables) -> DataFrame:
    """Return the active accounts that have payment reminders enabled, with their ``frequency``."""
    return (
        in_active_account(tables.auction_parameters, tables.accounts)
        .where(col(PAYMENT_FREQUENCY) > 0)
        .select("account_id", col(PAYMENT_FREQUENCY).alias("frequency"))
    )


def replay_frequency_gate(tables: Tables, runs: DataFrame) -> DataFrame:
    """Return the runs that pass each account's gate, replaying once per distinct frequency."""
    accounts = get_payment_frequencies(tables)
    frequencies = accounts.agg(collect_set("frequency")).scalar()
    runs_by_frequency = runs.withColumn("frequencies", frequencies).select(
        *runs.columns, explode("frequencies").alias("frequency")
    )
    passed_runs = throttle_events(runs_by_frequency, [], ["run_at"], "frequency")
    return lookup_join(accounts, passed_runs, "frequency").select(
        "account_id", "run_id", "run_at"
    )
