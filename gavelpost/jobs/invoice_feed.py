"""Jobs that consume the invoice change feed. Late and duplicate events do not affect results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gavelpost.domain import DEFAULT_RUN, INVOICE_KINDS, PAYMENT, QUEUED, Run
from gavelpost.functions.times import moment
from gavelpost.jobs.cycle import run_cycle
from gavelpost.operators.changes import (
    CHANGE_ORDER,
    is_delete,
    get_latest_changes,
    get_unapplied_changes,
    replace_by_key,
)
from gavelpost.operators.decisions import queued
from gavelpost.operators.eligibility import (
    active_users,
    filter_billed_invoices,
    is_paid,
    is_pending,
)
from gavelpost.operators.joins import union_all
from gavelpost.operators.ledger import LEDGER_COLUMNS, price_invoices
from gavelpost.operators.ordered import scan_in_order
from gavelpost.plans import selection
from gavelpost.sources.schemas import INVOICE_FIELDS, as_ddl
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.batches import KeyedTable
from gavelpost.storage.files import StoragePath
from gavelpost.storage.ranges import ROWS_PER_FILE, RangePartitionedTable
from gavelpost.storage.runs import AUDIT, RETRACTIONS, STATE, RunStore
from gavelpost.storage.scratch import (
    resolve_output_folder,
    stage,
    stage_and_count,
    stage_partitioned,
)
from gavelpost.storage.versions import publish

__all__ = [
    "invoice_upsert",
    "ledger_incremental_refresh",
    "change_feed_reminder_runs",
    "invoice_status_history",
    "stale_reminder_retraction",
]

_VERSION = "changed_on timestamp_ntz, change_id bigint"
_MERGED = f"invoice_id bigint, {as_ddl(INVOICE_FIELDS)}, origin string, deleted boolean, {_VERSION}"


def invoice_upsert(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Upsert the change feed into the stored invoices and write a new table version.

    The first call bootstraps from the source invoice table. Change batches may then arrive in any
    order, and each rewrites only the files whose id range it affects. ``origin`` is 'kept' or
    'replaced' for invoices from the initial snapshot, and 'added' for those inserted later.
    """
    tables = read_tables(spark, source)
    table_path = resolve_output_folder(spark, out) / "invoice"
    return merge_invoices(
        tables.invoice, tables.invoice_change, table_path, rows_per_file
    )


def merge_invoices(
    snapshot: DataFrame,
    changes: DataFrame,
    folder: StoragePath,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Apply changes newer than the stored rows and return the merged invoices.

    Each stored row records its last applied change. Deleted invoices are kept as tombstones so that
    an older, late-arriving change cannot restore them.
    """
    table = RangePartitionedTable(folder, _MERGED, "invoice_id", rows_per_file)
    if table.versions:
        existing = table.read(keys=changes.select("invoice_id"))
    else:
        metadata_cols = lit("kept").alias("origin"), lit(False).alias("deleted")
        initial = snapshot.select(
            col("id").alias("invoice_id"), *INVOICE_FIELDS, *metadata_cols
        )
        existing = union_all([table.read(), initial])

    origin = when(col("origin") != "added", "replaced").otherwise("added")
    updates = get_unapplied_changes(changes, existing, "origin").withColumn(
        "unseen", isnull("origin")
    )
    updates = updates.withColumns({"origin": origin, "deleted": is_delete()})
    updates, update_count = stage_and_count(updates.select(*existing.columns, "unseen"))
    if table.versions:
        table.upsert(updates, added="unseen")
    else:
        merged = replace_by_key(existing, updates.drop("unseen"), ["invoice_id"])
        table.fill(merged, snapshot.count() + update_count)
    return read_stored_invoices(folder, table.versions - 1)


def read_stored_invoices(folder: StoragePath, version: int | None = None) -> DataFrame:
    """Read the invoices written by ``merge_invoices`` at a zero-based version (default: latest)."""
    df = (
        RangePartitionedTable(folder, _MERGED, "invoice_id")
        .read(version)
        .where(~col("deleted"))
    )
    return df.select(col("invoice_id").alias("id"), *INVOICE_FIELDS, "origin")


def read_stored_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Read the ledger maintained by ``ledger_incremental_refresh``."""
    return _open_ledger_table(spark, out).read().where("listed").select(*LEDGER_COLUMNS)


def _open_ledger_table(spark: SparkSession, out: str | None) -> KeyedTable:
    """Open the ledger table. Removed invoices are not ``listed`` but retain their last change."""
    schema = f"{as_ddl(LEDGER_COLUMNS)}, listed boolean, {_VERSION}"
    return KeyedTable(
        resolve_output_folder(spark, out) / "ledger", schema, ["invoice_id"]
    )


def ledger_incremental_refresh(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored ledger from the change feed and return the balance changes.

    The first call builds the ledger from the invoice table. After that, only invoices with a change
    newer than their stored one are priced and written, so the feed may arrive in batches, out of
    order and with duplicates.
    """
    tables = read_tables(spark, source)
    ledger = _open_ledger_table(spark, out)

    def build_ledger_entries(invoices: DataFrame) -> DataFrame:
        priced = selection.build_pending_ledger(tables.replace(invoice=invoices))
        return priced.select(*LEDGER_COLUMNS, lit(True).alias("listed"))

    ledger.upsert(0, build_ledger_entries(tables.invoice))
    batch_id = ledger.batches()
    changes = tables.invoice_change.drop("note")
    existing = ledger.read(batch_id - 1, within=changes.select("invoice_id").distinct())
    unapplied = stage(get_unapplied_changes(changes, existing))
    versions = unapplied.select("invoice_id", *CHANGE_ORDER)
    updates = stage(
        versions.join(
            build_ledger_entries(unapplied.where(~is_delete())), "invoice_id", "left"
        )
    )
    ledger.upsert(batch_id, updates)

    def select_balance_struct(df: DataFrame, alias: str) -> DataFrame:
        entry = struct("account_id", "balance").alias(alias)
        return df.where("listed").select("invoice_id", entry)

    action = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~col("old.balance").eqNullSafe(col("new.balance")), "changed")
    )
    return (
        select_balance_struct(existing.join(versions, "invoice_id", "left_semi"), "old")
        .join(select_balance_struct(updates, "new"), "invoice_id", "full")
        .where(action.isNotNull())
        .select(
            "invoice_id",
            coalesce("new.account_id", "old.account_id").alias("account_id"),
            action.alias("action"),
            col("old.balance").alias("old_balance"),
            col("new.balance").alias("new_balance"),
        )
    )


def change_feed_reminder_runs(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    runs: int = 6,
    every_days: int = 7,
) -> DataFrame:
    """Run the invoice jobs at fixed intervals from ``run.now``, applying the change feed each time.

    Before each run, changes up to its run time are merged into the series' stored invoices.
    ``times_reminded`` is the running count of queued reminders per invoice and kind. An interrupted
    series resumes at its first incomplete run; the merge is idempotent, so it is safe to retry.
    """
    tables = read_tables(spark, source).for_series()
    store = RunStore.for_run(spark, out, run)
    tables.validate(["invoice", "invoice_change"])
    invoices_path = store.root / "series_invoices" / f"run={quote(run.run_id, safe='')}"
    run_times = (
        run.now + timedelta(days=run_no * every_days) for run_no in range(runs)
    )
    series = [
        replace(run, run_id=f"{run.run_id}-{now:%Y%m%d}", now=now) for now in run_times
    ]
    pending_runs = {
        run_no: scheduled_run
        for run_no, scheduled_run in enumerate(series)
        if not all(
            store.holds(STATE, kind, scheduled_run.run_id) for kind in INVOICE_KINDS
        )
    }
    feed = (
        _stage_changes_by_run(tables.invoice_change, pending_runs)
        if pending_runs
        else None
    )
    audit_logs, bidders = [], None
    for run_no, scheduled_run in enumerate(series):
        run_tables = tables
        if run_no in pending_runs:
            run_changes = feed.where(col("run_no") == run_no).drop("run_no")
            invoices = merge_invoices(tables.invoice, run_changes, invoices_path)
            if bidders is None:
                bidders = _stage_active_bidders(tables, invoices, feed)
            run_tables = tables.replace(invoice=invoices, users=bidders)
        run_cycle(run_tables, store, scheduled_run, INVOICE_KINDS)
        decisions = union_all(
            store.read(AUDIT, kind, scheduled_run.run_id) for kind in INVOICE_KINDS
        )
        audit_logs.append(decisions.withColumn("run_at", moment(scheduled_run.now)))

    window = Window.partitionBy("kind", "invoice_id").orderBy("run_at")
    times_reminded = (
        count_if(col("outcome") == QUEUED).over(window).alias("times_reminded")
    )
    decision_cols = "kind", "invoice_id", "account_id", "user_id", "balance", "outcome"
    return union_all(audit_logs).select("run_at", *decision_cols, times_reminded)


def _stage_changes_by_run(changes: DataFrame, runs: Mapping[int, Run]) -> DataFrame:
    """Stage changes partitioned by the ``run_no`` of the first run at or after ``changed_on``."""
    run_no_cases = (
        when(col("changed_on") <= moment(run.now), run_no)
        for run_no, run in runs.items()
    )
    assigned = changes.withColumn("run_no", coalesce(*run_no_cases))
    return stage_partitioned(assigned.where(isnotnull("run_no")), "run_no")


def _stage_active_bidders(
    tables: Tables, invoices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Stage the active users billed by the invoices or their changes, for reuse across a series."""
    tables.validate(["users"])
    billed_dfs = (
        filter_billed_invoices(df, tables.codes) for df in (invoices, changes)
    )
    bidder_ids = union_all(
        df.select(col("bidder_id").alias("id")) for df in billed_dfs
    ).distinct()
    return stage(
        active_users(tables.users, tables.codes).join(bidder_ids, "id", "left_semi")
    )


def invoice_status_history(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write each invoice's status history (pending, paid, deleted or other) as SCD Type 2 periods.

    ``valid_from`` is null for a period that starts with the invoice's snapshot row, and
    ``valid_to`` is null for its current period.
    """
    tables = read_tables(spark, source)
    codes = tables.codes
    status = (
        when(is_pending(codes), "pending")
        .when(is_paid(codes), "paid")
        .otherwise("other")
    )
    snapshot = tables.invoice.select(
        col("id").alias("invoice_id"), status.alias("state")
    )
    changes = tables.invoice_change.select(
        "invoice_id",
        *CHANGE_ORDER,
        when(is_delete(), "deleted").otherwise(status).alias("state"),
    ).distinct()
    changed_ids = tables.invoice_change.select("invoice_id").distinct()

    periods = _build_status_periods(
        snapshot.join(changed_ids, "invoice_id", "left_semi"), changes, changed_ids
    )
    unchanged = snapshot.join(changed_ids, "invoice_id", "left_anti").withColumns(
        {"period": lit(1), "versions": lit(1)}
    )
    history = union_all([periods, unchanged])
    return publish(
        history, resolve_output_folder(spark, out) / "invoice_status_history"
    )


def _build_status_periods(
    snapshot: DataFrame, changes: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Collapse each changed invoice's consecutive versions with the same state into periods.

    A state transition closes one period and opens the next. A sentinel row with a null state after
    the last version closes the final period.
    """
    inputs = (snapshot, changes, changed_ids)
    timeline = union_all(
        df.withColumn("part", lit(rank)) for rank, df in enumerate(inputs)
    )
    versions = scan_in_order(
        timeline,
        by=["invoice_id"],
        order=["part", *CHANGE_ORDER],
        sums={"position": lit(1)},
        previous={"closed_state": col("state")},
    )
    prev_state = col("closed_state")
    transitions = scan_in_order(
        versions.where(~prev_state.eqNullSafe(col("state"))),
        by=["invoice_id"],
        order=["position"],
        sums={"period": prev_state.isNotNull().cast("int")},
        previous={"opened": struct("position", "changed_on")},
    )
    return transitions.where(prev_state.isNotNull()).select(
        "invoice_id",
        col("period").cast("int"),
        prev_state.alias("state"),
        (col("position") - col("opened.position")).alias("versions"),
        col("opened.changed_on").alias("valid_from"),
        col("changed_on").alias("valid_to"),
    )


def stale_reminder_retraction(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Withdraw or correct a run's payment reminders whose invoice has since changed.

    The run is executed first if it is not yet committed in ``out``. Its outbox is not modified;
    retractions are stored alongside it, and each call overwrites the previous retractions.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    run_cycle(tables, store, run, [PAYMENT])
    reminders = queued(store.read(AUDIT, PAYMENT, run.run_id)).select(
        "run_id", "invoice_id", struct("account_id", "user_id", "balance").alias("sent")
    )
    changed_invoices = get_latest_changes(tables.invoice_change).join(
        reminders, "invoice_id"
    )

    balance = col("balance")
    same_bidder = col("bidder_id") == col("sent.user_id")
    same_account = col("account_id") == col("sent.account_id")
    reason = (
        when(is_delete(), "deleted")
        .when(~is_pending(tables.codes).eqNullSafe(True), "not_pending")
        .when(~(same_bidder & same_account), "reassigned")
        .when(balance.isNull() | (balance <= 0), "nothing_owed")
        .when(balance != col("sent.balance"), "amount_changed")
    )
    is_correctable = col("reason") == "amount_changed"
    retractions = (
        price_invoices(changed_invoices, tables.auction_parameters)
        .withColumn("reason", reason)
        .where(col("reason").isNotNull())
        .select(
            "run_id",
            "invoice_id",
            "sent.account_id",
            "sent.user_id",
            "reason",
            when(is_correctable, "correct").otherwise("withdraw").alias("action"),
            col("sent.balance").alias("queued_balance"),
            when(is_correctable, balance).alias("new_balance"),
        )
    )
    attempt = store.begin(PAYMENT, run.run_id)
    stored = attempt.write(RETRACTIONS, retractions)
    attempt.commit()
    return stored.drop("run_id")
