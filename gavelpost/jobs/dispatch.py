"""Dispatch a run's messages day by day, subject to a daily limit per mailbox.

Every 24 hours from the run time, each mailbox's messages are sent in queue order until the daily
limit is reached. A message is withdrawn if by its send day the auction has started, or the change
feed shows that its invoice was deleted, changed status, was reassigned or was settled.

Each call commits the days up to its cutoff time as one *part*: the sent messages and their emails,
the withdrawn messages and the remaining backlog. Mail workers consume ``emails`` or ``dispatched``
with kind 'dispatch' instead of the outbox.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from gavelpost.domain import (
    DEFAULT_RUN,
    INVOICE_KINDS,
    KINDS,
    PAYMENT,
    PICKUP,
    REGISTRATION,
    Run,
)
from gavelpost.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    add_hours,
    as_utc,
    moment,
    seconds_between,
    time_of_day,
)
from gavelpost.jobs.cycle import run_cycle
from gavelpost.jobs.rendering import TEMPLATE_TABLES, render_emails
from gavelpost.operators.changes import CHANGE_ORDER, is_delete, get_latest_by_key
from gavelpost.operators.eligibility import is_paid, is_pending
from gavelpost.operators.joins import shuffle_hash_lookup_join, lookup_join, union_all
from gavelpost.operators.ledger import price_invoices
from gavelpost.operators.mailboxes import subject_id
from gavelpost.operators.quotas import schedule_under_daily_quota
from gavelpost.plans.selection import stage_lot_counts
from gavelpost.session import run_concurrently
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.runs import (
    AUDIT,
    COUNTERS,
    DEFERRED,
    DISPATCH_PROGRESS,
    DISPATCHED,
    DISPATCHED_EMAILS,
    OUTBOX,
    UNDISPATCHED,
    WITHDRAWN,
    RunConflictError,
    RunStore,
    RunTable,
)
from gavelpost.storage.scratch import stage_and_count

__all__ = ["deferred_reminder_dispatch", "dispatched_reminder_emails"]

DISPATCH = "dispatch"
SENT = "sent"


def deferred_reminder_dispatch(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    limit: int = 3,
    until: datetime | None = None,
) -> DataFrame:
    """Assign each message of a rate-limited run a send day, withdrawing any that become stale.

    Executes the run first if it is not yet in ``out``, then appends the days up to ``until`` and
    returns the messages of all stored days. ``until`` defaults to the current time; a dry run
    (no ``out``), which mail workers never see, continues until the backlog is empty.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    dispatch_until(tables, store, run, _resolve_cutoff_time(until, out), limit)
    processed = read_dispatch(store, run, DISPATCHED, WITHDRAWN)
    message_cols = (
        "queue.mailbox",
        "kind",
        subject_id().alias("subject_id"),
        "context.user_id",
    )
    return processed.select(*message_cols, "handled_at", "result", "balance")


def dispatched_reminder_emails(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    limit: int = 3,
    until: datetime | None = None,
    first_days: int = 3,
    standard_wording: bool = False,
) -> DataFrame:
    """Dispatch a rate-limited run and return its emails, with invoice data as of each send day.

    The ``first_days``, which contain most messages, are committed before the remaining days up to
    ``until`` are computed. A subject or body that no template table defines is null, unless
    ``standard_wording`` enables the fallback to the default templates.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    final_cutoff = _resolve_cutoff_time(until, out)
    if not store.holds(OUTBOX, PICKUP, run.run_id):
        # Both parts reuse the templates and share the outstanding lot counts with the pickup job.
        tables = stage_lot_counts(tables, also_steady=TEMPLATE_TABLES)
    for cutoff in (
        min(run.now + timedelta(days=first_days - 1), final_cutoff),
        final_cutoff,
    ):
        dispatch_until(tables, store, run, cutoff, limit, standard_wording)
    subject_id_col = coalesce("invoice_id", "auction_id").alias("subject_id")
    return read_dispatch(store, run, DISPATCHED_EMAILS).select(
        "mailbox",
        "kind",
        subject_id_col,
        "user_id",
        "account_id",
        "email",
        "sent_at",
        "subject",
        "body",
    )


def dispatch_until(
    tables: Tables,
    store: RunStore,
    run: Run,
    until: datetime,
    limit: int = 3,
    standard_wording: bool = False,
) -> None:
    """Dispatch and commit a run's unprocessed days that start at or before ``until``.

    Each day uses only the changes made by its start, so the same messages are sent regardless of
    how the days are split across calls or whether the feed already contains later changes.
    """
    tables.validate(["invoice_change"])
    run_cycle(tables, store, replace(run, mailbox_limit=limit))
    part_ids, progress = _load_dispatch_progress(store, run)
    first_day = progress["next_day"]
    num_days = (as_utc(until) - run.now) // timedelta(days=1) + 1 - first_day
    if num_days < 1 or progress["waiting"] == 0:
        return
    attempt = store.begin(DISPATCH, _part_id(run, first_day))
    if store.holds(DISPATCH_PROGRESS, DISPATCH, attempt.run_id):
        raise RunConflictError(
            f"the dispatch of run {run.run_id} was overtaken; start it again"
        )

    start = run.now + timedelta(days=first_day)
    if part_ids:
        backlog = requests = store.read(UNDISPATCHED, DISPATCH, part_ids[-1])
        count = progress["waiting"]
    else:
        backlog = _read_queued_messages(store, run)
        requests = _read_mailbox_queue(store, run)
        count = _get_max_queued_count(store, run)
    changes = _get_invoice_outcome_changes(requests, tables, start, num_days)
    quota_intervals = transform(
        "fates", lambda x: _day_counts_struct(x.day, x.result == SENT)
    )
    with_outcomes = _with_dispatch_outcomes(backlog, changes, run, start)
    queue = col("queue")
    scheduled = schedule_under_daily_quota(
        with_outcomes,
        queue.mailbox,
        queue.place,
        quota_intervals,
        limit,
        num_days,
        count=count,
    )
    outcome = try_element_at(F.filter("fates", lambda x: x.day <= col("day")), lit(-1))
    is_unscheduled = col("day").isNull()
    scheduled, remaining_count = stage_and_count(
        scheduled.withColumn("fate", outcome).drop("fates"), is_unscheduled
    )

    processed = _apply_dispatch_outcome(scheduled.where(~is_unscheduled), start)
    sent = processed.where(col("result") == SENT)
    withdrawn = processed.where(col("result") != SENT)
    flattened = sent.select(
        "*", "context.*", "queue.mailbox", subject_id().alias("subject_id")
    )
    flattened = flattened.withColumnRenamed("handled_at", "sent_at")
    passthrough_cols = ("mailbox", "sent_at")
    emails = render_emails(
        flattened, tables, run, *passthrough_cols, standard_wording=standard_wording
    )
    outputs = {
        DISPATCHED_EMAILS: emails,
        DISPATCHED: sent.drop("anchor"),
        WITHDRAWN: withdrawn.drop("anchor"),
        UNDISPATCHED: scheduled.where(is_unscheduled).select(backlog.columns),
    }
    run_concurrently(
        tables.spark, [partial(attempt.write, *output) for output in outputs.items()]
    )
    attempt.write_record(
        DISPATCH_PROGRESS,
        {"next_day": first_day + num_days, "waiting": remaining_count},
    )
    attempt.commit()


def read_dispatch(store: RunStore, run: Run, *tables: RunTable) -> DataFrame:
    """Return the union of the given tables across all dispatched days of a run."""
    part_ids, _ = _load_dispatch_progress(store, run)
    part_dfs = (
        store.read(table, DISPATCH, part_id) for table in tables for part_id in part_ids
    )
    return union_all([tables[0].read(store.spark), *part_dfs])


def _resolve_cutoff_time(until: datetime | None, out: str | None) -> datetime:
    return as_utc(until or (datetime.max if out is None else time_of_day()))


def _part_id(run: Run, first_day: int) -> str:
    return f"{run.run_id}-from-day-{first_day}"


def _load_dispatch_progress(store: RunStore, run: Run) -> tuple[list[str], dict]:
    """Return a run's part ids and its latest progress record (``next_day`` and ``waiting``)."""
    part_ids = []
    progress = {"next_day": 0, "waiting": None}
    while True:
        part_id = _part_id(run, progress["next_day"])
        if not (record := store.read_record(DISPATCH_PROGRESS, DISPATCH, part_id)):
            return part_ids, progress
        part_ids, progress = [*part_ids, part_id], record


def _read_mailbox_queue(store: RunStore, run: Run) -> DataFrame:
    """Read a run's outbox and deferred messages that have a mailbox queue position."""
    messages = union_all(
        store.read(table, run_id=run.run_id) for table in (OUTBOX, DEFERRED)
    )
    return messages.where("queue IS NOT NULL")


def _get_max_queued_count(store: RunStore, run: Run) -> int:
    """Return an upper bound on a run's queued messages; its counters precede deduplication."""
    return sum(
        store.read_record(COUNTERS, kind, run.run_id)["messages_queued"]
        for kind in KINDS
    )


def _read_queued_messages(store: RunStore, run: Run) -> DataFrame:
    """Read a rate-limited run's messages, with ``balance`` and ``anchor`` from its audit log."""
    queued_messages = _read_mailbox_queue(store, run)
    messages = queued_messages.withColumn("subject_id", subject_id())
    decisions = store.read(AUDIT, run_id=run.run_id).select(
        coalesce("invoice_id", "auction_id").alias("subject_id"),
        "kind",
        "balance",
        "anchor",
    )
    enriched = shuffle_hash_lookup_join(
        messages, decisions.distinct(), ["subject_id", "kind"]
    )
    return enriched.select(*queued_messages.columns, "balance", "anchor")


def _with_dispatch_outcomes(
    messages: DataFrame, changes: DataFrame, run: Run, start: datetime
) -> DataFrame:
    """Add ``fates``: each message's outcomes, with their effective day relative to ``start``."""
    subject_no = col("context.subject_no")
    # A due reminder can always be sent on the day of the run, even if its auction has started.
    expiry_day = _days_after(start, greatest("anchor", moment(run.now)), floor) + 1
    expiry_outcomes = array(_outcome_struct(expiry_day, lit("expired"), subject_no))
    later_outcomes = coalesce(
        when(col("kind") == REGISTRATION, expiry_outcomes), "changes", array()
    )
    outcomes = concat(
        array(_outcome_struct(lit(0), lit(SENT), subject_no)), later_outcomes
    )
    # Few messages have changes, so use a shuffle hash join to avoid sorting all the wide rows.
    joined = messages.join(changes.hint("shuffle_hash"), "message_id", "left")
    return joined.select(*messages.columns, outcomes.alias("fates"))


def _get_invoice_outcome_changes(
    messages: DataFrame, tables: Tables, start: datetime, num_days: int
) -> DataFrame:
    """Return each message's outcome ``changes`` from the invoice feed, at most one per day."""
    day = greatest(_days_after(start, col("changed_on"), ceil), lit(0))
    changes_in_range = tables.invoice_change.withColumn("day", day).where(
        col("day") < num_days
    )
    latest_per_day = get_latest_by_key(
        changes_in_range, ["invoice_id", "day"], CHANGE_ORDER
    )
    original_recipient = struct("account_id", "context.user_id").alias("queued")
    invoice_messages = messages.where(col("kind").isin(*INVOICE_KINDS))
    message_lookup = invoice_messages.select(
        "message_id", "kind", "context.invoice_id", original_recipient
    )
    changes = lookup_join(latest_per_day, message_lookup, "invoice_id")

    is_payment = col("kind") == PAYMENT
    codes = tables.codes
    same_status = when(is_payment, is_pending(codes)).otherwise(is_paid(codes))
    same_bidder = col("bidder_id") == col("queued.user_id")
    result = (
        when(is_delete(), "deleted")
        .when(~same_status.eqNullSafe(True), "status_changed")
        .when(
            ~same_bidder | (col("account_id") != col("queued.account_id")), "reassigned"
        )
        .when(is_payment & ~(col("balance") > 0).eqNullSafe(True), "nothing_owed")
        .otherwise(SENT)
    )
    by_message = price_invoices(changes, tables.auction_parameters).groupBy(
        "message_id"
    )
    outcomes = collect_list(_outcome_struct(col("day"), result, col("invoice_no")))
    return by_message.agg(sort_array(outcomes).alias("changes"))


def _apply_dispatch_outcome(scheduled: DataFrame, start: datetime) -> DataFrame:
    """Derive ``handled_at`` from ``day`` and copy the outcome in ``fate`` into each message."""
    outcome = col("fate")
    updated_cols = {
        "handled_at": add_hours(moment(start), col("day") * HOURS_PER_DAY),
        "result": outcome.result,
        "balance": outcome.balance,
        "context": col("context").withField("subject_no", outcome.subject_no),
    }
    return scheduled.withColumns(updated_cols).drop("day", "fate")


def _outcome_struct(day: Column, result: Column, subject_no: Column) -> Column:
    balance = when((result == SENT) & (col("kind") == PAYMENT), col("balance"))
    template_fields = balance.alias("balance"), subject_no.alias("subject_no")
    return struct(
        day.cast("long").alias("day"), result.alias("result"), *template_fields
    )


def _day_counts_struct(day: Column, counts_toward_quota: Column) -> Column:
    return struct(day.alias("day"), counts_toward_quota.alias("counts"))


def _days_after(
    start: datetime, timestamp: Column, round_fn: Callable[[Column], Column]
) -> Column:
    seconds = round_fn(seconds_between(moment(start), timestamp)).cast("long")
    return round_fn(seconds / (HOURS_PER_DAY * SECONDS_PER_HOUR))
