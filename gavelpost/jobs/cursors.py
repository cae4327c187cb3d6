"""Jobs that maintain the cursor table outside a reminder run."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gavelpost.domain import DEFAULT_RUN, KINDS, TENANT_RULES, Run
from gavelpost.operators import cadence
from gavelpost.operators.joins import union_all
from gavelpost.plans.reminders import get_advancing_cursors
from gavelpost.sources.tables import Source, read_tables
from gavelpost.sources.zones import resolve_account_time_zones
from gavelpost.storage.scratch import resolve_output_folder
from gavelpost.storage.versions import publish, publish_and_count

__all__ = ["reminder_state_advance", "last_run_import"]

log = logging.getLogger(__name__)


def reminder_state_advance(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Advance the cursors using each account's own frequencies and publish the cursor table.

    Cursors of accounts that are due are upserted with the run timestamp. Other rows are unchanged.
    """
    tables, run = read_tables(spark, source), replace(run, rules=TENANT_RULES)
    advancing_cursors = union_all(
        get_advancing_cursors(tables, kind, run) for kind in KINDS
    )
    state = cadence.advance_last_run(tables.reminder_state, advancing_cursors, run)
    return publish(state, resolve_output_folder(spark, out) / "reminder_state")


def last_run_import(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Convert cursors from each account's local time to UTC, truncated to seconds.

    The result is published as ``reminder_state``. Accounts with an unrecognised time zone default
    to UTC and are listed in ``unknown_zones``.
    """
    tables = read_tables(spark, source)
    output_dir = resolve_output_folder(spark, out)
    time_zones = resolve_account_time_zones(tables.accounts)
    utc_cursors = cadence.convert_last_runs_to_utc(tables.reminder_state, time_zones)
    published = publish(utc_cursors, output_dir / "reminder_state")

    configured_zones = tables.accounts.select(
        col("id").alias("account_id"), "time_zone"
    )
    unknown_zones = configured_zones.join(time_zones, "account_id", "left_anti")
    if count := publish_and_count(unknown_zones, output_dir / "unknown_zones"):
        log.warning("%d accounts have no known time zone and were read as UTC", count)
    return published.select(
        "account_id", "kind", "source_zone", col("last_run").alias("last_run_utc")
    )
