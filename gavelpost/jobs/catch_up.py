"""Send catch-up reminders for upcoming auctions to bidders missed by the reminder window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, some

from gavelpost.domain import DEFAULT_RUN, REGISTRATION, Run
from gavelpost.functions.times import moment
from gavelpost.jobs.cycle import (
    build_run_identity,
    is_finished,
    with_stored_cursors,
    write_audit,
    write_outbox,
)
from gavelpost.operators.deadlines import find_due_auctions_by_run
from gavelpost.operators.decisions import to_auction_candidates, queued
from gavelpost.operators.eligibility import filter_eligible_bidders, with_contact
from gavelpost.operators.joins import lookup_join
from gavelpost.plans import selection
from gavelpost.plans.reminders import decide
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.runs import AUDIT, RUN_IDENTITY, RunStore
from gavelpost.storage.scratch import stage

__all__ = ["registration_catch_up"]

_AUCTION_USER_KEY = ["auction_id", "user_id"]


def registration_catch_up(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Remind bidders in upcoming auctions who are not covered by any regular registration run.

    A bidder is missed if the auction fell between reminder windows or they registered after its
    reminder was sent. Each gets one message, unless the audit log in ``out`` already records one.
    Outputs are committed as run ``<run id>-catch-up``, and cursors are not advanced.
    """
    store = RunStore.for_run(spark, out, run)
    run_id = f"{run.run_id}-catch-up"
    attempt = store.begin(REGISTRATION, run_id)
    identity = build_run_identity(REGISTRATION, run)
    if not is_finished(store, attempt, identity):
        tables = with_stored_cursors(
            read_tables(spark, source), store, REGISTRATION, run
        )
        already_queued = (
            queued(store.read(AUDIT, REGISTRATION)).select(_AUCTION_USER_KEY).distinct()
        )
        missed_bidders = _get_missed_bidders(
            tables, _get_auctions_past_reminder_time(tables, run)
        ).join(already_queued, _AUCTION_USER_KEY, "left_anti")
        eligible_bidders = filter_eligible_bidders(tables.users, tables.codes)
        candidates = to_auction_candidates(
            with_contact(missed_bidders, eligible_bidders)
        )
        decisions = decide(candidates, tables, REGISTRATION, run)
        write_outbox(attempt, write_audit(attempt, decisions, run))
        attempt.write_record(RUN_IDENTITY, identity)
        attempt.commit()
    return store.read(AUDIT, REGISTRATION, run_id).select(
        *_AUCTION_USER_KEY, "account_id", "anchor", "outcome"
    )


def _get_auctions_past_reminder_time(tables: Tables, run: Run) -> DataFrame:
    """Return open auctions with ``remind_at <= now < anchor`` that are not due in this run.

    ``reminded_at`` is the time of the latest past run in which the auction was due, or null.
    """
    now = moment(run.now)
    in_catch_up_window = (col("remind_at") <= now) & (now < col("anchor"))
    catch_up_auctions = stage(
        selection.build_open_auction_calendar(tables, run)
        .where(in_catch_up_window)
        .join(selection.auctions_due(tables, run), "auction_id", "left_anti")
    )
    last_reminders = (
        find_due_auctions_by_run(
            catch_up_auctions, selection.get_past_runs(tables, REGISTRATION)
        )
        .groupBy("auction_id")
        .agg(F.max("run_at").alias("reminded_at"))
    )
    auctions = catch_up_auctions.select("auction_id", "account_id", "sale_no", "anchor")
    return stage(auctions.join(last_reminders, "auction_id", "left"))


def _get_missed_bidders(tables: Tables, auctions: DataFrame) -> DataFrame:
    """Return bidders who registered after an auction's last reminder, or all if it had none."""
    registered_on = col("registered_on")
    reminded_at = col("reminded_at")
    was_reached = reminded_at.isNotNull() & (
        registered_on.isNull() | (registered_on <= reminded_at)
    )
    return (
        lookup_join(tables.auction_bidder, auctions, "auction_id")
        .groupBy("user_id", *auctions.columns)
        .agg(
            some(was_reached).alias("was_reached"),
            F.min(registered_on).alias("registered_on"),
        )
        .where(~col("was_reached"))
    )
