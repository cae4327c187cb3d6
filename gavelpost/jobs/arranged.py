"""Run the invoice jobs on a sorted and bucketed snapshot."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gavelpost.domain import DEFAULT_RUN, INVOICE_KINDS, PICKUP, Run
from gavelpost.jobs.cycle import run_cycle
from gavelpost.jobs.reminders import late_notice_campaign
from gavelpost.operators.joins import union_all
from gavelpost.session import run_concurrently
from gavelpost.sources.snapshot import ingest_snapshot
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.ranges import ROWS_PER_FILE
from gavelpost.storage.runs import AUDIT, STATE, RunStore
from gavelpost.storage.versions import require_latest_version

__all__ = ["arranged_snapshot_reminders"]


def arranged_snapshot_reminders(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    invoice_ids: DataFrame | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Ingest a sorted, bucketed snapshot, then send pickup reminders and late notices from it.

    The pickup job uses a bucketed join between lots and listings. Late notices cover
    ``invoice_ids``, or all long-overdue invoices by default, and use file skipping to read only
    the relevant invoices and bidders. Later jobs that read ``<out>/snapshot`` benefit from the
    same layout. Rerunning a completed run skips ingestion.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    if not all(store.holds(STATE, kind, run.run_id) for kind in INVOICE_KINDS):
        ingest_snapshot(tables, store.root / "snapshot", rows_per_file)
        tables = Tables(
            spark,
            require_latest_version(store.root / "snapshot").path,
            codes=tables.codes,
        )
    run, root = replace(run), store.root.path
    late_notice_job = partial(
        late_notice_campaign, spark, tables, run, root, invoice_ids
    )
    run_concurrently(
        spark, [partial(run_cycle, tables, store, run, [PICKUP]), late_notice_job]
    )
    audit_log = union_all(store.read(AUDIT, kind, run.run_id) for kind in INVOICE_KINDS)
    return audit_log.select(
        "template_key", "invoice_id", "account_id", "user_id", "balance", "outcome"
    )
