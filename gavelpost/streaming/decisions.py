"""Streaming payment, pickup and registration reminders, decided on arrival instead of on a schedule.

Each micro-batch is evaluated against the current snapshot of users, templates and other static
tables. A candidate whose bidder is not in that snapshot is buffered and retried whenever the users
table changes, even if no new rows arrive. Rows that arrive before their account, auction, invoice,
payment or lot are buffered in the same way. No frequency limit is applied and no cursor is advanced.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gavelpost.domain import DEFAULT_RUN, KINDS, PAYMENT, PICKUP, REGISTRATION, Run
from gavelpost.functions.times import time_of_day
from gavelpost.operators import eligibility, fulfilment, ledger
from gavelpost.operators.decisions import to_auction_candidates, invoice_candidates
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.plans import selection
from gavelpost.plans.reminders import INPUTS, decide
from gavelpost.session import run_concurrently
from gavelpost.sources.tables import Source, Tables
from gavelpost.storage.batches import SegmentStore
from gavelpost.storage.runs import RunStore
from gavelpost.storage.scratch import StagedCache, stage
from gavelpost.streaming.early_rows import EarlyRowBuffer
from gavelpost.streaming.feeds import StaticSnapshot, FeedConfig, StreamJob
from gavelpost.streaming.progress import StreamProgress

__all__ = [
    "stream_payment_decisions",
    "stream_pickup_decisions",
    "stream_registration_decisions",
    "stream_early_arrivals",
]

STREAM_RUN_PREFIX = "stream-batch-"
AWAITING_USER = "awaiting_user"
STREAM_TABLE_BY_KIND = {
    PAYMENT: "invoice",
    PICKUP: "invoice_item",
    REGISTRATION: "auction_bidder",
}
CALENDAR_TABLES = ("accounts", "auction_parameters", "auction", "auction_lot_item")

_PENDING_SCHEMA = """
    account_id bigint, user_id bigint, subject_no string, invoice_id bigint, auction_id bigint,
    balance decimal(12,2), anchor timestamp_ntz, registered_on timestamp_ntz
"""


def stream_payment_decisions(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Price incoming invoices and queue a payment reminder for each with an outstanding balance."""

    def build_candidates(invoices: DataFrame, snapshot: StaticSnapshot) -> DataFrame:
        tables = snapshot.tables
        return (
            eligibility.invoices_with_status(invoices, tables.codes.invoice_pending)
            .transform(eligibility.in_active_account, tables.accounts)
            .transform(invoice_candidates)
            .transform(_join_bidders, tables, PAYMENT)
            .transform(ledger.price_invoices, tables.auction_parameters)
            .transform(ledger.unpaid_invoices)
        )

    decisions = _run_decision_stream(
        spark, source, run, out, feed, PAYMENT, build_candidates
    )
    return decisions.select(
        "invoice_id", "account_id", "user_id", "subject_no", "balance", "outcome"
    )


def stream_pickup_decisions(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Queue one pickup reminder per paid invoice, on its first line for a lot awaiting pickup."""

    def build_candidates(items: DataFrame, snapshot: StaticSnapshot) -> DataFrame:
        tables = snapshot.tables
        version = snapshot.stamp("accounts", "lot_item", "auction_lot_item")
        lots = lot_cache.get(
            version, lambda: selection.waiting_lots(tables).select("lot_item_id")
        )
        ids = stage(
            fulfilment.join_invoice_lines_to_lots(items, lots)
            .select("invoice_id")
            .distinct(),
            spark,
        )
        invoices = tables.matching("invoice", ids).withColumnRenamed("id", "invoice_id")
        paid_invoices = eligibility.invoices_with_status(
            invoices, tables.codes.invoice_paid
        )
        candidates = invoice_candidates(
            paid_invoices.join(ids, "invoice_id", "left_semi")
        )
        return _join_bidders(candidates, tables, PICKUP)

    with closing(StagedCache()) as lot_cache:
        decisions = _run_decision_stream(
            spark, source, run, out, feed, PICKUP, build_candidates
        )
    return decisions.select(
        "invoice_id", "account_id", "user_id", "subject_no", "outcome"
    )


def stream_registration_decisions(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Queue reminders for bidders as they register for auctions that are due at ``run.now``.

    That reference time is fixed. Use ``stream_moving_window_reminders`` for one that advances.
    """

    def build_candidates(
        registrations: DataFrame, snapshot: StaticSnapshot
    ) -> DataFrame:
        tables = snapshot.tables
        version = snapshot.stamp(*CALENDAR_TABLES, "reminder_state")
        auction_cols = "auction_id", "account_id", "sale_no", "anchor"
        auctions = auction_cache.get(
            version, lambda: selection.auctions_due(tables, run).select(*auction_cols)
        )
        candidates = to_auction_candidates(
            lookup_join(registrations, auctions, "auction_id")
        )
        return _join_bidders(candidates, tables, REGISTRATION)

    with closing(StagedCache()) as auction_cache:
        decisions = _run_decision_stream(
            spark, source, run, out, feed, REGISTRATION, build_candidates
        )
    return decisions.select(
        "auction_id", "user_id", "account_id", "registered_on", "outcome"
    )


def stream_early_arrivals(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Run the three reminder streams and return the early-arriving rows they have buffered."""
    return read_early_arrivals(
        spark, run_reminder_streams(spark, source, run, out, feed)
    )


def run_reminder_streams(
    spark: SparkSession, source: Source, run: Run, out: str | None, feed: FeedConfig
) -> str:
    """Run the three streams concurrently and return the path of their shared output directory."""
    out_dir = RunStore.for_run(spark, out, run).root.path
    run_copy = replace(run)
    streams = (
        stream_payment_decisions,
        stream_pickup_decisions,
        stream_registration_decisions,
    )
    run_concurrently(
        spark, [partial(job, spark, source, run_copy, out_dir, feed) for job in streams]
    )
    return out_dir


def read_early_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Read the early-arriving rows buffered in ``out``, with the ``reason`` each is undecided.

    ``subject_id`` is the invoice or auction ID. ``invoice_item_id`` and ``lot_item_id`` are set for
    invoice lines, and ``user_id`` is set for invoices and registrations.
    """
    store = RunStore(spark, out)
    columns_by_kind = {
        PAYMENT: ("id AS subject_id", "bidder_id AS user_id"),
        PICKUP: ("invoice_id AS subject_id", "id AS invoice_item_id", "lot_item_id"),
        REGISTRATION: ("auction_id AS subject_id", "user_id"),
    }
    return union_all(
        _StreamState(store, kind)
        .early()
        .selectExpr(f"'{kind}' AS kind", "reason", *columns_by_kind[kind])
        for kind in KINDS
    )


def read_streamed_reminders(spark: SparkSession, out: str) -> DataFrame:
    """Read the three streams' decisions from ``out``, plus the candidates still 'awaiting_user'.

    ``waited`` is true if the bidder was unknown when the row arrived. ``users_from`` identifies the
    version of the users table that the decision was based on.
    """
    store, dfs = RunStore(spark, out), []
    for kind in KINDS:
        stream = _StreamState(store, kind)
        pending_cols = {
            "kind": lit(kind),
            "waited": lit(True),
            "outcome": lit(AWAITING_USER),
        }
        dfs += [stream.progress.decisions(), stream.parked().withColumns(pending_cols)]
    subject_id = coalesce("invoice_id", "auction_id").alias("subject_id")
    return union_all(dfs).select(
        "kind", subject_id, "account_id", "user_id", "waited", "users_from", "outcome"
    )


def _run_decision_stream(
    spark: SparkSession,
    source: Source,
    run: Run,
    out: str | None,
    feed: FeedConfig,
    kind: str,
    build_candidates: Callable[[DataFrame, StaticSnapshot], DataFrame],
) -> DataFrame:
    """Decide and commit each micro-batch, then return all of this stream's audit log entries."""
    store = RunStore.for_run(spark, out, run)
    stream_table = STREAM_TABLE_BY_KIND[kind]
    # Streams apply no frequency limit, so only the registration reminder window needs cursors.
    excluded_tables = (
        {stream_table} if kind == REGISTRATION else {stream_table, "reminder_state"}
    )
    stream = _StreamState(store, kind)
    job = StreamJob(
        spark,
        source,
        store.root.path,
        feed,
        stream.name,
        set(INPUTS[kind]) - excluded_tables,
    )

    def process_batch(
        batch: DataFrame | None = None, batch_id: int | None = None
    ) -> bool:
        if batch is not None and stream.progress.has_taken(batch_id):
            return False
        now = time_of_day() if feed.every else run.now
        return stream.step(job.current(), run, now, build_candidates, batch, batch_id)

    job.run(job.read(stream_table), process_batch, idle=process_batch)
    return stream.progress.decisions()


def _join_bidders(rows: DataFrame, tables: Tables, kind: str) -> DataFrame:
    """Add contact details and a ``known`` user flag, dropping the rows of ineligible users."""
    codes = tables.codes
    users = tables.matching("users", rows.select("user_id"))
    is_eligible = eligibility.is_active_user(codes)
    if kind == REGISTRATION:
        is_eligible &= eligibility.is_flagged(codes).eqNullSafe(False)
    contact_cols = col("id").alias("user_id"), "username", "email"
    bidders = users.select(*contact_cols, is_eligible.alias("allowed"))
    joined = lookup_join(rows, bidders, "user_id", "left").where(
        ~col("allowed").eqNullSafe(False)
    )
    return joined.withColumn("known", col("allowed").isNotNull()).drop("allowed")


class _StreamState:
    """Persisted state of one reminder stream: its progress, buffered rows and seen invoice IDs."""

    def __init__(self, store: RunStore, kind: str) -> None:
        self.name = f"{kind}_stream"
        self.progress = StreamProgress(store, kind, STREAM_RUN_PREFIX)
        self._kind = kind
        self._parked = SegmentStore(store.root / self.name / "parked", _PENDING_SCHEMA)
        self._seen = SegmentStore(store.root / self.name / "seen", "invoice_id bigint")
        self._early = EarlyRowBuffer(
            store.root / self.name / "early", STREAM_TABLE_BY_KIND[kind]
        )

    def early(self) -> DataFrame:
        """Return the early-arriving rows, which are not candidates yet."""
        return self._early.read(self.progress.state)

    def parked(self) -> DataFrame:
        """Return the candidates whose bidder is not in the users table yet."""
        return self._parked.open(self.progress.state.get("parked", {}))

    def step(
        self,
        snapshot: StaticSnapshot,
        run: Run,
        now: datetime,
        build_candidates: Callable[[DataFrame, StaticSnapshot], DataFrame],
        batch: DataFrame | None,
        batch_id: int | None,
    ) -> bool:
        """Decide or buffer a batch's rows, and retry buffered rows whose lookup tables changed.

        Returns whether any progress was committed.
        """
        tables = snapshot.tables
        users_version = snapshot.stamp("users")
        state = self.progress.state
        parked_manifest = state.get("parked", {})
        empty_df = self._parked.open({})
        dfs = []
        input_rows, writers, state_updates = self._early.intake(state, snapshot, batch)

        def stage_candidates(candidates: DataFrame, waited: bool) -> DataFrame:
            rows = union_all([empty_df, candidates]).select(
                *empty_df.columns, "username", "email", "known"
            )
            return stage(rows, tables.spark).withColumn("waited", lit(waited))

        if parked_manifest and users_version != state["users"]:
            dfs.append(
                stage_candidates(
                    _join_bidders(self.parked(), tables, self._kind), waited=True
                )
            )
            parked_manifest = {}
        if input_rows is not None:
            new_candidates = stage_candidates(
                build_candidates(input_rows, snapshot), waited=False
            )
            if self._kind == PICKUP:
                new_candidates = self._unseen(new_candidates)
                ids = new_candidates.select("invoice_id")
                writers["seen"] = partial(
                    self._seen.add, state.get("seen", {}), rows=ids
                )
            dfs.append(new_candidates)
        if not dfs:
            return False

        rows = union_all(dfs).withColumn("users_from", lit(users_version))
        unmatched = rows.where(~col("known")).select(empty_df.columns)
        writers["parked"] = partial(self._parked.add, parked_manifest, rows=unmatched)
        decisions = decide(
            rows.where("known"), tables, self._kind, run, ["waited", "users_from"]
        )
        self.progress.commit(
            batch_id, run, now, decisions, writers, users=users_version, **state_updates
        )
        return True

    def _unseen(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate invoices against earlier batches, scanning only this batch's ID range."""
        seen_manifest = self.progress.state.get("seen")
        ids = candidates.select("invoice_id")
        if not seen_manifest:
            return candidates
        in_id_range = col("invoice_id").between(
            *ids.agg(F.min(ids[0]), F.max(ids[0])).first()
        )
        duplicates = (
            self._seen.open(seen_manifest)
            .where(in_id_range)
            .join(ids, "invoice_id", "left_semi")
        )
        return stage(candidates.join(duplicates, "invoice_id", "left_anti"))
