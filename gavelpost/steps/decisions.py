"""Steps shared by all three jobs, from reading the source tables to counting messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays

from gavelpost.domain import DEFAULT_RUN, KINDS, PAYMENT, REGISTRATION, Run
from gavelpost.operators import cadence, decisions
from gavelpost.operators.joins import union_all
from gavelpost.plans import reminders
from gavelpost.sources.schemas import REQUIRED_TABLES, SPECS
from gavelpost.sources.tables import Source, read_tables

__all__ = [
    "source_columns",
    "account_settings",
    "with_last_run",
    "suppress_recent",
    "with_entities",
    "with_email",
    "with_template",
    "classify_candidates",
    "message_requests",
    "label_decisions",
    "describe_decisions",
    "reminder_counts",
    "reminded_auction_count",
]

_DECISION_KEY = ("kind", "account_id", "user_id", "invoice_id", "auction_id")


def source_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the required source tables and count the non-null values of each declared column."""
    tables = read_tables(spark, source)
    tables.validate(REQUIRED_TABLES)

    def profile_table(name: str) -> DataFrame:
        non_null_counts = map_from_arrays(
            lit(list(SPECS[name].columns)), array(*map(count, SPECS[name].columns))
        )
        counts_df = tables[name].agg(
            non_null_counts.alias("filled"), count("*").alias("row_count")
        )
        column_counts = explode("filled").alias("column_name", "filled")
        return counts_df.select(
            lit(name).alias("table_name"), column_counts, "row_count"
        )

    return union_all(map(profile_table, REQUIRED_TABLES))


def account_settings(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the reminder frequencies that apply to each invoice under the run's rules."""
    tables = read_tables(spark, source)
    return reminders.with_frequency_settings(
        tables.invoice.select("account_id", "id"), tables, run
    )


def with_last_run(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the auctions that have a last-run cursor for the reminder window, with that cursor."""
    tables = read_tables(spark, source)
    auctions_df = tables.auction.select("account_id", col("id").alias("auction_id"))
    last_run_df = cadence.with_last_run(
        auctions_df, tables.reminder_state, REGISTRATION, run
    )
    return last_run_df.where(col("effective_last_run").isNotNull())


def suppress_recent(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, kind: str = PAYMENT
) -> DataFrame:
    """Return the invoices, of any status, whose account passes an invoice job's frequency gate."""
    tables = read_tables(spark, source)
    gated_df = reminders.with_verdict(tables.invoice, tables, kind, run)
    return reminders.passing(gated_df).select("id", "account_id")


def with_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Inner-join registrations to their auction and user to add the fields a message needs."""
    tables = read_tables(spark, source)
    enriched_df = reminders.with_entities(tables.auction_bidder, tables, REGISTRATION)
    return enriched_df.select(
        "auction_id", "account_id", "user_id", "subject_no", "username", "email"
    )


def with_email(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users who have an email address that reminders can be queued for."""
    return decisions.with_email(read_tables(spark, source).users).select("id", "email")


def with_template(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, kind: str = PAYMENT
) -> DataFrame:
    """Flag whether each invoice's account has disabled the template of an invoice job."""
    tables = read_tables(spark, source)
    template_df = decisions.with_template(
        tables.invoice, tables.accounts, run.template_key(kind)
    )
    return template_df.select("id", "account_id", "template_key", "template_off")


def classify_candidates(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, kind: str = PAYMENT
) -> DataFrame:
    """Dry-run one job and return the outcome for each candidate."""
    return _load_and_plan_decisions(spark, source, run, kind).select(
        *_DECISION_KEY, "outcome"
    )


def message_requests(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, kind: str = PAYMENT
) -> DataFrame:
    """Return the rows that one job would write to the outbox."""
    requests_df = decisions.message_requests(
        _load_and_plan_decisions(spark, source, run, kind), run.run_id
    )
    return decisions.flatten_requests(requests_df)


def label_decisions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, kind: str = PAYMENT
) -> DataFrame:
    """Return the audit log label for each of one job's decisions."""
    labelled_df = decisions.label_decisions(
        _load_and_plan_decisions(spark, source, run, kind), run.names.get(kind)
    )
    return labelled_df.select(*_DECISION_KEY, "template_key", "label")


def describe_decisions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, kind: str = PAYMENT
) -> DataFrame:
    """Return the audit log messages for one job's decisions."""
    decisions_df = _load_and_plan_decisions(spark, source, run, kind)
    audit_df = decisions.audit_rows(decisions_df, run.run_id, run.names.get(kind))
    return audit_df.select(*_DECISION_KEY, "message")


def reminder_counts(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the candidates each job would select and the messages it would queue."""
    tables = read_tables(spark, source)

    def count_reminders(kind: str) -> DataFrame:
        counts_df = decisions.reminder_counts(
            reminders.plan_decisions(tables, kind, run)
        )
        return counts_df.select(
            lit(kind).alias("kind"), "candidates", "messages_queued"
        )

    return union_all(map(count_reminders, KINDS))


def reminded_auction_count(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the auctions that would get at least one message, per account with candidates."""
    counts_df = decisions.reminder_counts(
        _load_and_plan_decisions(spark, source, run, REGISTRATION), "account_id"
    )
    return counts_df.select("account_id", "auctions_reminded")


def _load_and_plan_decisions(
    spark: SparkSession, source: Source, run: Run, kind: str
) -> DataFrame:
    return reminders.plan_decisions(read_tables(spark, source), kind, run)
