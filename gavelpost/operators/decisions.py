"""Classify reminder candidates and build message requests, audit rows and metrics.

A *candidate* is an invoice or a registration that is due a reminder. A *decision* is a
candidate with its outcome: queued, or skipped for a missing email or a disabled template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    explode,
    least,
    lit,
    lower,
    sequence,
    struct,
    substring_index,
    when,
)

from gavelpost.domain import MISSING_EMAIL, QUEUED, TEMPLATE_DISABLED
from gavelpost.functions.contacts import is_populated
from gavelpost.operators.eligibility import with_contact
from gavelpost.operators.joins import lookup_join

LOW_PRIORITY = "low"

_COPIES_PER_CHUNK = 10_000

# Columns that are only populated for some reminder kinds.
_SUBJECT_COLUMNS = {
    "invoice_id": "bigint",
    "auction_id": "bigint",
    "balance": "decimal(12,2)",
    "anchor": "timestamp_ntz",
    "registered_on": "timestamp_ntz",
}
_CANDIDATE_COLUMNS = ("account_id", "user_id", "username", "email", "subject_no")
DECISION_COLUMNS = (
    "kind",
    "template_key",
    *_CANDIDATE_COLUMNS,
    *_SUBJECT_COLUMNS,
    "outcome",
)


def invoice_candidates(invoices: DataFrame) -> DataFrame:
    """Convert invoices to candidates, dropping ``auction_id`` since the subject is the invoice."""
    renamed_df = invoices.withColumnsRenamed(
        {"bidder_id": "user_id", "invoice_no": "subject_no"}
    )
    return renamed_df.drop("auction_id")


def to_auction_candidates(registrations: DataFrame) -> DataFrame:
    """Convert registrations, already joined to their auction, to candidates."""
    return registrations.withColumnRenamed("sale_no", "subject_no")


def with_invoice_entities(
    batch: DataFrame, invoices: DataFrame, users: DataFrame
) -> DataFrame:
    """Build candidates from ``invoice_id`` values, regardless of status, keeping duplicates."""
    lookup_df = invoices.withColumnRenamed("id", "invoice_id")
    matched_df = lookup_join(batch.select("invoice_id"), lookup_df, "invoice_id")
    return with_contact(invoice_candidates(matched_df), users)


def with_auction_entities(
    batch: DataFrame, auctions: DataFrame, users: DataFrame
) -> DataFrame:
    """Build candidates from ``auction_id`` and ``user_id`` pairs, keeping duplicates."""
    lookup_df = auctions.select(col("id").alias("auction_id"), "account_id", "sale_no")
    matched_df = lookup_join(
        batch.select("auction_id", "user_id"), lookup_df, "auction_id"
    )
    return with_contact(to_auction_candidates(matched_df), users)


def has_email() -> Column:
    """Return whether ``email`` is populated; never null."""
    return is_populated(col("email"))


def with_email(candidates: DataFrame) -> DataFrame:
    """Keep candidates or users that have an email address."""
    return candidates.where(has_email())


def with_template(
    candidates: DataFrame, accounts: DataFrame, template_key: str
) -> DataFrame:
    """Add ``template_key`` and a ``template_off`` flag for accounts that disabled the template.

    Keys must match exactly. A template defaults to enabled if the account does not list it or
    the account is unknown.
    """
    is_disabled = exists(
        "email_templates",
        lambda entry: (entry.template_key == template_key) & entry.disabled,
    )
    disabled_df = accounts.where(is_disabled).select(
        col("id").alias("account_id"), lit(True).alias("template_off")
    )
    return candidates.join(disabled_df, "account_id", "left").withColumns(
        {
            "template_key": lit(template_key),
            "template_off": col("template_off").isNotNull(),
        }
    )


def outcome() -> Column:
    """Return a candidate's outcome. A missing email takes precedence over a disabled template."""
    return (
        when(~has_email(), MISSING_EMAIL)
        .when(col("template_off"), TEMPLATE_DISABLED)
        .otherwise(QUEUED)
    )


def classify_candidates(
    candidates: DataFrame, kind: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign outcomes to ``with_template`` output and conform any kind to ``DECISION_COLUMNS``."""
    existing_columns = set(candidates.columns)
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _SUBJECT_COLUMNS.items()
        if name not in existing_columns
    }
    decisions = candidates.withColumns(
        {**null_columns, "kind": lit(kind), "outcome": outcome()}
    )
    return decisions.select(*DECISION_COLUMNS, *extra_columns)


def queued(decisions: DataFrame) -> DataFrame:
    """Keep decisions with the queued outcome."""
    return decisions.where(col("outcome") == QUEUED)


def message_requests(decisions: DataFrame, run_id: str) -> DataFrame:
    """Build one low-priority outbox row per queued decision, with its template context."""
    return queued(decisions).select(
        lit(run_id).alias("run_id"),
        "kind",
        "template_key",
        lit(LOW_PRIORITY).alias("priority"),
        "account_id",
        "auction_id",
        struct("user_id", "username", "email", "invoice_id", "subject_no").alias(
            "context"
        ),
    )


def message_id(copy_number: Column) -> Column:
    """Build a deterministic message ID that stays the same when a run is republished."""
    subject_id = coalesce("context.invoice_id", "auction_id", "account_id")
    return concat_ws("/", "run_id", "kind", subject_id, "context.user_id", copy_number)


def with_message_ids(requests: DataFrame) -> DataFrame:
    """Add a ``message_id``. Duplicate requests are counted, then exploded with copy numbers."""
    first, count = col("first"), col("count")
    chunk_starts = explode(sequence(lit(1), count, lit(_COPIES_PER_CHUNK)))
    copy_numbers = explode(sequence(first, least(first + _COPIES_PER_CHUNK - 1, count)))
    counts_df = requests.groupBy(requests.columns).count()
    exploded_df = counts_df.withColumn("first", chunk_starts).withColumn(
        "copy", copy_numbers
    )
    return exploded_df.select(
        *requests.columns, message_id(col("copy")).alias("message_id")
    )


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Flatten the ``context`` struct of message requests into top-level columns."""
    return requests.select(
        "run_id",
        "kind",
        "template_key",
        "priority",
        "account_id",
        "auction_id",
        "context.*",
    )


def label_decisions(decisions: DataFrame, job_name: str | None = None) -> DataFrame:
    """Add a ``label``: the job name if set, otherwise the first word of the template key."""
    label = lit(job_name).cast("string")
    first_word = lower(substring_index("template_key", "_", 1))
    return decisions.withColumn(
        "label", when(is_populated(label), label).otherwise(first_word)
    )


def describe_decisions(decisions: DataFrame) -> DataFrame:
    """Add a one-sentence ``message`` describing each labelled decision, omitting null values."""
    message = concat_ws(
        "",
        lit("Outcome "),
        "outcome",
        lit(" for the "),
        "label",
        lit(' reminder to "'),
        "username",
        lit('" (user '),
        "user_id",
        when(col("invoice_id").isNull(), ') about sale "').otherwise(
            ') about invoice "'
        ),
        "subject_no",
        lit('" of account '),
        "account_id",
        lit("."),
    )
    return decisions.withColumn("message", message)


def audit_rows(
    decisions: DataFrame, run_id: str, job_name: str | None = None
) -> DataFrame:
    """Build audit log rows by adding the run ID, label and message to each decision."""
    return describe_decisions(label_decisions(decisions, job_name)).withColumn(
        "run_id", lit(run_id)
    )


def reminder_counts(decisions: DataFrame, *group_columns: str) -> DataFrame:
    """Count candidates, each outcome and auctions with a queued message, per group or overall.

    Counts are per message, not per recipient: two invoices for one bidder are two reminders.
    """
    outcome_column = col("outcome")
    counts = {
        "candidates": F.count("*"),
        "messages_queued": count_if(outcome_column == QUEUED),
        MISSING_EMAIL: count_if(outcome_column == MISSING_EMAIL),
        TEMPLATE_DISABLED: count_if(outcome_column == TEMPLATE_DISABLED),
    }
    per_auction_df = decisions.groupBy(*group_columns, "auction_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    is_reminded = col("auction_id").isNotNull() & (col("messages_queued") > 0)
    return per_auction_df.groupBy(*group_columns).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
        count_if(is_reminded).alias("auctions_reminded"),
    )
