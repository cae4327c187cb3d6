"""Per-bidder history of sent and skipped reminders across all runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, lit, row_number, when

from gavelpost.domain import DEFAULT_RUN, QUEUED, REGISTRATION, Run
from gavelpost.jobs.backfill import due_auctions_backfill, backfill_decisions
from gavelpost.jobs.reminders import scheduled_reminder_runs
from gavelpost.operators.joins import union_all
from gavelpost.operators.ordered import scan_in_order
from gavelpost.sources.tables import Source, read_tables
from gavelpost.storage.files import StoragePath
from gavelpost.storage.history import DecisionHistory
from gavelpost.storage.runs import RunStore
from gavelpost.storage.scratch import stage, stage_and_count
from gavelpost.streaming.decisions import run_reminder_streams
from gavelpost.streaming.feeds import FeedConfig

__all__ = ["bidder_reminder_history", "streamed_reminder_history"]

_ENTRY_KEY_COLUMNS = ("kind", "subject_id", "account_id", "outcome")

# Skew threshold: the timeline of a bidder with more rows than this is split across several tasks.
_BUSY_ROWS = 100_000
_ROWS_PER_TASK = 250_000


def bidder_reminder_history(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    days: int = 4,
    user_ids: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Load decisions from past and daily runs into one history and return bidder timelines.

    Backfills the logged registration runs first, then runs the cycle for ``days`` days from the
    run time, skipping completed days, and ingests the audit log of every cycle in ``out``.
    Repeated calls do not add duplicates.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    due_auctions = stage(due_auctions_backfill(spark, tables).drop("anchor"))
    backfilled = backfill_decisions(tables, run, due_auctions).withColumnRenamed(
        "auction_id", "subject_id"
    )
    open_history(spark, store.root.path).add(
        backfilled.withColumn("kind", lit(REGISTRATION))
    )
    scheduled_reminder_runs(spark, tables, replace(run), store.root.path, days)
    update_history(spark, store.root.path)
    return read_bidder_timelines(spark, store.root.path, user_ids)


def streamed_reminder_history(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
    user_ids: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Process the reminder streams, add their decisions to the history and return the timelines.

    Cycles in ``out`` are also ingested, so a timeline covers both batch and streaming reminders.
    Later calls are incremental: they add only newly arrived data, at that call's run time.
    """
    output_path = run_reminder_streams(spark, source, run, out, feed)
    update_history(spark, output_path)
    return read_bidder_timelines(spark, output_path, user_ids)


def open_history(spark: SparkSession, out: str) -> DecisionHistory:
    """Open the decision history stored alongside the runs in ``out``."""
    return DecisionHistory(StoragePath(spark, out) / "reminder_history")


def update_history(spark: SparkSession, out: str) -> None:
    """Ingest the decisions committed in ``out`` since its history was last updated."""
    open_history(spark, out).add_audit(RunStore(spark, out))


def read_bidder_timelines(
    spark: SparkSession, out: str, user_ids: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """Read the history of the given bidders (default all), one row per run time, kind and subject.

    ``decisions`` counts duplicates, ``entry_no`` numbers a bidder's rows chronologically, and
    ``previous_queued_at`` is the latest earlier run time at which any message to them was queued.
    """
    history = open_history(spark, out).read(user_ids)
    user_counts = history.groupBy("user_id").count()
    skewed_users, skewed_count = stage_and_count(
        user_counts.where(col("count") > _BUSY_ROWS).select("user_id")
    )
    num_partitions = history.count() // _ROWS_PER_TASK + 1
    if not skewed_count:
        return _build_short_timelines(history, num_partitions)
    regular_rows, skewed_rows = (
        history.join(broadcast(skewed_users), "user_id", how)
        for how in ("anti", "semi")
    )
    return _build_short_timelines(regular_rows, num_partitions).unionByName(
        _build_long_timelines(skewed_rows)
    )


def _aggregate_entries(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("user_id", "run_at", *_ENTRY_KEY_COLUMNS)
    return grouped.agg(F.sum("decisions").alias("decisions"))


def _build_short_timelines(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Build timelines in a single shuffle, for bidders whose rows fit in one task."""
    user_window = Window.partitionBy("user_id").orderBy("run_at", *_ENTRY_KEY_COLUMNS)
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    run_window = Window.partitionBy("user_id", "run_at").orderBy(*_ENTRY_KEY_COLUMNS)
    queued_at = when(col("outcome") == QUEUED, col("run_at"))
    numbered = _aggregate_entries(rows.repartition(num_partitions, "user_id")).select(
        "*",
        row_number().over(user_window).cast("bigint").alias("entry_no"),
        F.max(queued_at).over(preceding_window).alias("previous_queued_at"),
    )
    # Use the first entry per run time: only its window frame contains strictly earlier run times.
    return numbered.withColumn(
        "previous_queued_at", first("previous_queued_at").over(run_window)
    )


def _build_long_timelines(rows: DataFrame) -> DataFrame:
    """Build timelines of any length, splitting skewed bidders across tasks."""
    entries = stage(_aggregate_entries(rows))
    # A marker row sorts after the entries for its run time, so it forward-fills only later runs.
    markers = (
        entries.where(col("outcome") == QUEUED).select("user_id", "run_at").distinct()
    )
    is_entry = col("queued_at").isNull()
    scanned = scan_in_order(
        union_all([entries, markers.withColumn("queued_at", col("run_at"))]),
        by=["user_id"],
        order=["run_at", "queued_at", *_ENTRY_KEY_COLUMNS],
        sums={"entry_no": is_entry.cast("int")},
        previous={"previous_queued_at": col("queued_at")},
    )
    return scanned.where(is_entry).drop("queued_at")
