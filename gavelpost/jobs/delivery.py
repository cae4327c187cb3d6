"""Publish a run's reminders to mail workers: individually, as digests, rate-limited or scheduled.

These jobs read a run's decisions from the audit log in ``out`` if present, and otherwise compute
them from the input tables. Only the mailbox limit, which runs as part of a cycle, advances cursors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from gavelpost.domain import DEFAULT_RUN, KINDS, PAYMENT, PICKUP, REGISTRATION, Run
from gavelpost.functions.money import sum_money
from gavelpost.functions.times import add_minutes, moment
from gavelpost.jobs.cycle import (
    get_run_decisions,
    get_run_messages,
    run_cycle,
    with_stored_mailbox_limit,
    write_audit,
    write_outbox,
)
from gavelpost.operators.decisions import (
    LOW_PRIORITY,
    flatten_requests,
    message_id,
    queued,
)
from gavelpost.operators.joins import union_all
from gavelpost.operators.mailboxes import subject_id, urgency
from gavelpost.operators.ordered import add_row_numbers_with_duplicates, add_row_numbers
from gavelpost.plans import selection
from gavelpost.session import run_concurrently
from gavelpost.sources.tables import Source, read_tables
from gavelpost.storage.runs import (
    AUDIT,
    DEFERRED,
    OUTBOX,
    SEND_SCHEDULE,
    RunAttempt,
    RunStore,
)
from gavelpost.storage.scratch import resolve_output_folder
from gavelpost.storage.versions import new_version

__all__ = [
    "reminder_outbox_publish",
    "reminder_audit_log",
    "user_reminder_digest",
    "recipient_message_limit",
    "outbox_send_schedule",
    "audience_export",
]

DIGEST = "digest"
SCHEDULE = "schedule"

_EXPORT_SCHEMA = "row_no bigint, auction_id bigint, user_id bigint, account_id bigint"


def reminder_outbox_publish(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Publish one message request per queued reminder. Republishing overwrites only this run.

    After a republish, mail workers receive only new messages. A run with a mailbox limit is
    published by its cycle, and only once, since any additional message could exceed the limit.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)

    def write(attempt: RunAttempt) -> None:
        write_outbox(attempt, get_run_decisions(tables, store, run, [attempt.kind]))

    if with_stored_mailbox_limit(store, run).mailbox_limit is None:
        _commit_each_kind(store, run, write)
    else:
        run_cycle(tables, store, run)
    return flatten_requests(
        store.read(OUTBOX, run_id=run.run_id).where(col("kind") != DIGEST)
    )


def reminder_audit_log(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write every decision of a run, sent or skipped, with a searchable log message."""
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)

    def write(attempt: RunAttempt) -> None:
        write_audit(attempt, get_run_decisions(tables, store, run, [attempt.kind]), run)

    _commit_each_kind(store, run, write)
    subject_cols = ("account_id", "user_id", "invoice_id", "auction_id", "subject_no")
    audit_log = store.read(AUDIT, run_id=run.run_id)
    return audit_log.select(
        "run_id", "kind", "label", *subject_cols, "outcome", "message"
    )


def user_reminder_digest(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Aggregate a run's reminders into one message of kind 'digest' per account and bidder.

    Mail workers that send digests read that kind from the outbox instead of the other three.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)

    def collect_subject_ids(kind: str) -> Column:
        return sort_array(collect_list(when(col("kind") == kind, col("subject_id"))))

    recipient_cols = ("account_id", "user_id", "username", "email")
    digest_struct = struct(
        collect_subject_ids(PAYMENT).alias("payment_invoice_ids"),
        collect_subject_ids(PICKUP).alias("pickup_invoice_ids"),
        collect_subject_ids(REGISTRATION).alias("auction_ids"),
        sum_money("balance").alias("amount_due"),
        F.sum("count").alias("messages_replaced"),
    )
    # Pre-aggregate duplicates into counts, so that the collected lists hold only distinct ids.
    digests = (
        queued(get_run_decisions(tables, store, run))
        .withColumn("subject_id", coalesce("invoice_id", "auction_id"))
        .groupBy(*recipient_cols, "kind", "subject_id", "balance")
        .count()
        .groupBy(*recipient_cols)
        .agg(digest_struct.alias("digest"))
    )
    null_id = lit(None).cast("bigint")
    requests = digests.select(
        lit(run.run_id).alias("run_id"),
        lit(DIGEST).alias("kind"),
        lit(run.template_key(DIGEST)).alias("template_key"),
        lit(LOW_PRIORITY).alias("priority"),
        "account_id",
        null_id.alias("auction_id"),
        struct("user_id", "username", "email", null_id.alias("invoice_id")).alias(
            "context"
        ),
        "digest",
    ).withColumn("message_id", message_id(lit(1)))
    attempt = store.begin(DIGEST, run.run_id)
    stored = attempt.write(OUTBOX, requests)
    attempt.commit()
    return stored.select("account_id", "context.user_id", "context.email", "digest.*")


def recipient_message_limit(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    limit: int = 3,
) -> DataFrame:
    """Run the cycle, limiting each mailbox to its most urgent reminders across all accounts.

    Reminders are deduplicated by mailbox and subject, keeping the one for the oldest login. The
    first ``limit`` per mailbox go to the run's outbox and the rest to the ``deferred`` table, in
    the same commit. A run that has already been published without this limit is rejected.
    """
    store = RunStore.for_run(spark, out, run)
    run_cycle(read_tables(spark, source), store, replace(run, mailbox_limit=limit))
    messages = union_all(
        store.read(table, run_id=run.run_id).withColumn("action", lit(action))
        for table, action in ((OUTBOX, "send"), (DEFERRED, "defer"))
    )
    message_cols = (
        "queue.mailbox",
        "kind",
        subject_id().alias("subject_id"),
        "context.user_id",
    )
    rate_limited = messages.where("queue IS NOT NULL")
    return rate_limited.select(*message_cols, "queue.copies", "queue.place", "action")


def outbox_send_schedule(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    per_minute: int = 1000,
) -> DataFrame:
    """Assign each message a send time at a fixed rate, round-robin across accounts.

    Every account's first message is sent before any account's second, so a large account cannot
    starve the small ones. Deferred messages are not scheduled. The schedule is stored as the run's
    ``send_schedule``, with kind 'schedule'.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    messages = get_run_messages(
        store, run, get_run_decisions(tables, store, run)
    ).select(
        "account_id",
        urgency().alias("urgency"),
        "kind",
        subject_id().alias("subject_id"),
        "context.user_id",
    )
    order_cols = ["urgency", "subject_id", "user_id"]
    ranked = add_row_numbers_with_duplicates(
        messages, ["account_id"], order_cols, "turn"
    )
    numbered = add_row_numbers(ranked, [], ["turn", "account_id"], "send_no")
    minute_offset = floor((col("send_no") - 1) / per_minute)
    send_at = add_minutes(moment(run.now), minute_offset).alias("send_at")
    schedule = numbered.select(
        "send_no", "account_id", "turn", "kind", "subject_id", "user_id", send_at
    )
    attempt = store.begin(SCHEDULE, run.run_id)
    stored = attempt.write(
        SEND_SCHEDULE, schedule.withColumn("run_id", lit(run.run_id))
    )
    attempt.commit()
    return stored.drop("run_id")


def audience_export(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Export the audiences of all due auctions as CSV files sorted by auction and user.

    ``row_no`` is contiguous across the files when they are read in filename order, so a
    mailing service can process one auction at a time.
    """
    tables = read_tables(spark, source)
    audience = selection.audience(tables, selection.stage_due_auctions(tables, run))
    recipients = audience.select("auction_id", "user_id", "account_id")
    numbered = add_row_numbers_with_duplicates(
        recipients, [], ["auction_id", "user_id"], "row_no"
    )
    with new_version(resolve_output_folder(spark, out) / "audience") as version:
        numbered.select("row_no", *recipients.columns).write.csv(
            version.path, header=True
        )
    return spark.read.csv(
        version.path, schema=_EXPORT_SCHEMA, header=True, mode="FAILFAST"
    )


def _commit_each_kind(
    store: RunStore, run: Run, write: Callable[[RunAttempt], None]
) -> None:
    def write_and_commit(kind: str) -> None:
        attempt = store.begin(kind, run.run_id)
        write(attempt)
        attempt.commit()

    run_concurrently(store.spark, [partial(write_and_commit, kind) for kind in KINDS])
