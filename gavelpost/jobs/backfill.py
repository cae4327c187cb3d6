"""Backfill the reminder decisions of past registration runs from the scheduler's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gavelpost.domain import DEFAULT_RUN, REGISTRATION, Run
from gavelpost.operators.decisions import outcome, reminder_counts, with_template
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.scratch import resolve_output_folder, stage
from gavelpost.storage.versions import publish

__all__ = ["due_auctions_backfill", "registration_backfill"]


def due_auctions_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Return the auctions that were due in each logged registration run."""
    due_auctions = selection.find_auctions_due_in_past_runs(read_tables(spark, source))
    return due_auctions.select("run_id", "auction_id", "run_at", "account_id", "anchor")


def registration_backfill(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Backfill the decisions of all logged registration runs and return the counts per run.

    Each run uses registrations as of its run time, but current emails and templates. The
    decisions overwrite the ``registration_history`` table; the outbox and cursors are unchanged.
    """
    tables = read_tables(spark, source)
    due_auctions = stage(due_auctions_backfill(spark, tables).drop("anchor"))
    decisions = backfill_decisions(tables, run, due_auctions)
    history = publish(
        decisions, resolve_output_folder(spark, out) / "registration_history"
    )

    return (
        selection.get_past_runs(tables, REGISTRATION)
        .select("run_id")
        .join(
            due_auctions.groupBy("run_id").agg(count("*").alias("auctions_due")),
            "run_id",
            "left",
        )
        .join(reminder_counts(history, "run_id").drop("candidates"), "run_id", "left")
        .fillna(0)
    )


def backfill_decisions(tables: Tables, run: Run, due_auctions: DataFrame) -> DataFrame:
    """Compute the ``outcome`` for each bidder registered for a due auction as of the logged run."""
    auctions = with_template(
        due_auctions, tables.accounts, run.template_key(REGISTRATION)
    )
    registered_on = col("registered_on")
    return (
        selection.audience(tables, auctions)
        .where(registered_on.isNull() | (registered_on <= col("run_at")))
        .select(
            *due_auctions.columns, "user_id", registered_on, outcome().alias("outcome")
        )
    )
