"""Entry points for the reminder jobs.

Each job takes the source tables, a run and an output folder. It commits the outbox, audit log,
cursors and counters to that folder and returns rows read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, lit, nvl, when

from gavelpost.domain import (
    CURRENT_RULES,
    DEFAULT_RUN,
    INVOICE_KINDS,
    KINDS,
    LEGACY_RULES,
    LISTED_END,
    PAYMENT,
    PICKUP,
    REGISTRATION,
    TENANT_RULES,
    Run,
)
from gavelpost.functions.times import add_days, moment
from gavelpost.jobs.cycle import run_cycle, with_stored_cursors
from gavelpost.operators.cadence import PASS
from gavelpost.operators.decisions import queued, with_template
from gavelpost.operators.eligibility import (
    select_account_ids,
    active_rows,
    is_paid,
    open_auctions,
)
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.plans import selection
from gavelpost.plans.reminders import with_verdict
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.runs import (
    AUDIT,
    COUNTERS,
    GATE_VERDICTS,
    OUTBOX,
    STATE,
    RunAttempt,
    RunStore,
)
from gavelpost.storage.scratch import stage

__all__ = [
    "payment_reminders",
    "pickup_reminders",
    "registration_reminders",
    "reminder_cycle",
    "cycle_gate_log",
    "legacy_reminder_cycle",
    "tenant_invoice_reminders",
    "lot_end_rule_reminders",
    "late_notice_campaign",
    "supplied_batch_reminders",
    "scheduled_reminder_runs",
    "reminder_cycle_restart",
]

# A lot stays open an hour beyond its listed end, and for at least a week from the auction's start.
EXTENDED_END = """
    CASE WHEN end_date_gmt IS NOT NULL
    THEN greatest(end_date_gmt + INTERVAL 1 HOUR, start_date_gmt + INTERVAL 168 HOURS) END
"""

_RECIPIENT_COLUMNS = ("account_id", "user_id", "subject_no", "username", "email")


def payment_reminders(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Remind bidders of pending invoices with an outstanding balance.

    Each such invoice gets a reminder on every run in which its account passes the frequency gate.
    """
    decisions = _run_single_kind(spark, source, PAYMENT, run, out)
    return decisions.select("invoice_id", *_RECIPIENT_COLUMNS, "balance", "outcome")


def pickup_reminders(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Remind bidders, once per paid invoice, of lots that they have not yet collected."""
    return _run_single_kind(spark, source, PICKUP, run, out).select(
        "invoice_id", *_RECIPIENT_COLUMNS, "outcome"
    )


def registration_reminders(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Remind registered bidders of auctions that are about to start or close their first lot.

    Accounts with a last run but no script interval are skipped and recorded as run errors.
    """
    decisions = _run_single_kind(spark, source, REGISTRATION, run, out)
    return decisions.select("auction_id", *_RECIPIENT_COLUMNS, "outcome")


def reminder_cycle(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Run the reminder jobs with a shared run time and return each job's counters."""
    store = RunStore.for_run(spark, out, run)
    run_cycle(read_tables(spark, source), store, run, kinds)
    counters = store.read(COUNTERS, run_id=run.run_id)
    return counters.where(col("kind").isin(*kinds)).drop("run_id", "run_at")


def cycle_gate_log(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Return why each job processed or skipped each account, with the skipped candidate count.

    Every cycle stores these verdicts. The run is executed first if not yet committed in ``out``.
    """
    store = RunStore.for_run(spark, out, run)
    run_cycle(read_tables(spark, source), store, run)
    return store.read(GATE_VERDICTS, run_id=run.run_id)


def legacy_reminder_cycle(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Run the jobs under the legacy rules and flag messages the current rules would suppress."""
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    run_cycle(tables, store, replace(run, rules=LEGACY_RULES))

    messages = queued(store.read(AUDIT, run_id=run.run_id))
    pre_run_tables = with_stored_cursors(tables, store, PAYMENT, run)
    gated = with_verdict(
        messages, pre_run_tables, PAYMENT, replace(run, rules=CURRENT_RULES)
    )
    enriched = with_template(gated, tables.accounts, run.template_key(REGISTRATION))
    legacy_only = (
        when(col("kind") == PAYMENT, col("verdict") != PASS)
        .when(col("kind") == REGISTRATION, col("template_off"))
        .otherwise(False)
    )
    key_cols = ("kind", "account_id", "user_id", "invoice_id", "auction_id")
    return enriched.select(*key_cols, legacy_only.alias("legacy_only"))


def tenant_invoice_reminders(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Run the payment and pickup jobs using each account's own frequency setting for each job."""
    store = RunStore.for_run(spark, out, run)
    run_cycle(
        read_tables(spark, source),
        store,
        replace(run, rules=TENANT_RULES),
        INVOICE_KINDS,
    )
    decisions = union_all(store.read(AUDIT, kind, run.run_id) for kind in INVOICE_KINDS)
    return decisions.select("kind", "invoice_id", "account_id", "user_id", "outcome")


def lot_end_rule_reminders(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    rule: str = EXTENDED_END,
) -> DataFrame:
    """Run the registration job with a custom end-time rule for timed lots (see ``Run.lot_end``).

    ``rule_only`` flags reminders whose auction would not be due based on the listed end times.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    run_cycle(tables, store, replace(run, lot_end=rule), [REGISTRATION])
    pre_run_tables = with_stored_cursors(tables, store, REGISTRATION, run)
    baseline_due = selection.auctions_due(
        pre_run_tables, replace(run, lot_end=LISTED_END)
    )
    baseline_flags = baseline_due.select("auction_id", lit(False).alias("rule_only"))
    flagged = lookup_join(
        store.read(AUDIT, REGISTRATION, run.run_id),
        baseline_flags,
        "auction_id",
        "left",
    )
    decision_cols = "auction_id", "account_id", "user_id", "anchor", "outcome"
    return flagged.select(
        *decision_cols, nvl("rule_only", lit(True)).alias("rule_only")
    )


def late_notice_campaign(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    invoice_ids: DataFrame | None = None,
    template_key: str = "Late_Notice",
    overdue_days: int = 60,
) -> DataFrame:
    """Run the payment job on a batch of invoices with a different template.

    ``invoice_ids`` is any DataFrame with an ``invoice_id`` column and defaults to outstanding
    invoices at least ``overdue_days`` old. Invoice ids are deduplicated. The campaign respects and
    advances the payment job's cursors, and a different batch with the same run id is rejected.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    if invoice_ids is None:
        is_overdue = col("invoice_date") <= add_days(moment(run.now), -overdue_days)
        invoice_ids = selection.debts(tables).where(is_overdue)
    batch = stage(invoice_ids.select("invoice_id").distinct())
    campaign_run = replace(run, template_keys={PAYMENT: template_key})
    run_cycle(tables, store, campaign_run, [PAYMENT], {PAYMENT: batch})
    return store.read(AUDIT, PAYMENT, run.run_id).select(
        "invoice_id",
        "account_id",
        "user_id",
        "balance",
        "kind",
        "template_key",
        "label",
        "outcome",
    )


def supplied_batch_reminders(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    invoice_ids: DataFrame | None = None,
    registrations: DataFrame | None = None,
) -> DataFrame:
    """Run the pickup and registration jobs on supplied batches, bypassing candidate selection.

    ``invoice_ids`` is any DataFrame with an ``invoice_id`` column, and ``registrations`` any with
    ``auction_id`` and ``user_id``; each job runs only if its batch is provided. If neither is, the
    batches default to paid lots with no listing and all bidders of open auctions. Duplicates are
    preserved, and rows with an unknown id are quarantined in ``set_aside``. Cursors and counters
    are shared with the two regular jobs.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    inputs = {PICKUP: invoice_ids, REGISTRATION: registrations}
    batches = {kind: df for kind, df in inputs.items() if df is not None}
    batches = batches or _build_supplied_batches(tables)
    run_cycle(tables, store, run, list(batches), batches)
    decisions = union_all(store.read(AUDIT, kind, run.run_id) for kind in batches)
    subject_id = coalesce("invoice_id", "auction_id").alias("subject_id")
    return decisions.select(
        "kind", subject_id, "account_id", "user_id", "subject_no", "outcome"
    )


def _build_supplied_batches(tables: Tables) -> dict[str, DataFrame]:
    """Build default batches that the jobs' own candidate selection would not produce."""
    listed_lot_ids = tables.auction_lot_item.select("lot_item_id").distinct()
    unlisted_items = lookup_join(
        active_rows(tables.invoice_item), listed_lot_ids, "lot_item_id", "left_anti"
    )
    paid_ids = tables.invoice.where(is_paid(tables.codes)).select(
        col("id").alias("invoice_id")
    )
    open_auction_ids = open_auctions(tables.auction, tables.codes).select(
        col("id").alias("auction_id")
    )
    return {
        PICKUP: stage(
            lookup_join(unlisted_items.select("invoice_id"), paid_ids, "invoice_id")
        ),
        REGISTRATION: stage(
            lookup_join(tables.auction_bidder, open_auction_ids, "auction_id")
        ),
    }


def scheduled_reminder_runs(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    days: int = 4,
) -> DataFrame:
    """Run the cycle daily from ``run.now``, starting each day from the previous day's cursors.

    Committed days are skipped, so an interrupted series resumes at its first incomplete day.
    """
    tables = read_tables(spark, source).for_series()
    store = RunStore.for_run(spark, out, run)
    run_times = [run.now + timedelta(days=day) for day in range(days)]
    series = [
        replace(run, run_id=f"{run.run_id}-{now:%Y%m%d}", now=now) for now in run_times
    ]
    for daily_run in series:
        run_cycle(tables, store, daily_run)
    counters = store.read(COUNTERS).where(
        col("run_id").isin([daily_run.run_id for daily_run in series])
    )
    return counters.select(
        "run_at", "kind", "messages_queued", "auctions_reminded", "accounts_advanced"
    )


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of the recovery test."""


def reminder_cycle_restart(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Test a cycle's failure recovery on the target storage and summarize the stored output.

    The first attempt fails between the outbox and cursor writes, the second completes the run, and
    the third is a no-op. The result for each kind and account must match that of a single
    uninterrupted cycle.
    """

    def inject_failure(attempt: RunAttempt) -> None:
        raise _SimulatedFailure(attempt.kind)

    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    with suppress(_SimulatedFailure):
        run_cycle(tables, store, run, after_outbox=inject_failure)
    run_cycle(tables, store, run)
    run_cycle(tables, store, run)

    keys = ["kind", "account_id"]
    report = select_account_ids(tables.accounts).withColumn(
        "kind", explode(lit(list(KINDS)))
    )
    for table, count_col in ((OUTBOX, "outbox_messages"), (AUDIT, "audit_rows")):
        counts = (
            store.read(table, run_id=run.run_id)
            .groupBy(keys)
            .agg(count("*").alias(count_col))
        )
        report = report.join(counts, keys, "left").fillna(0, [count_col])
    cursors = store.read(STATE, run_id=run.run_id).select(*keys, "last_run")
    return report.join(cursors, keys, "left")


def _run_single_kind(
    spark: SparkSession, source: Source, kind: str, run: Run, out: str | None
) -> DataFrame:
    store = RunStore.for_run(spark, out, run)
    run_cycle(read_tables(spark, source), store, run, [kind])
    return store.read(AUDIT, kind, run.run_id)
