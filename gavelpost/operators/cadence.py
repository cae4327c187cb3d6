"""Per-account job scheduling: cursor lookup, the frequency gate and cursor updates.

A cursor is an account's ``last_run`` and ``script_interval_hours`` for one kind of reminder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, convert_timezone, lit, when

from gavelpost.domain import PAYMENT_FREQUENCY, PICKUP_FREQUENCY, REGISTRATION, Run
from gavelpost.functions.times import add_hours, moment, truncate_to_seconds
from gavelpost.operators.eligibility import select_account_ids

PASS = "pass"
KEPT = "kept"

_FREQUENCY_COLUMNS = (PAYMENT_FREQUENCY, PICKUP_FREQUENCY)


def main_account_id(accounts: DataFrame, run: Run) -> Column:
    """Return the id of the account with the global settings: from ``run``, or else the lowest."""
    if run.main_account_id is not None:
        return lit(run.main_account_id)
    return accounts.select("id").orderBy("id").limit(1).scalar()


def account_settings(
    rows: DataFrame, accounts: DataFrame, parameters: DataFrame, run: Run
) -> DataFrame:
    """Add the payment and pickup reminder frequencies for each row's account.

    All accounts use the main account's settings unless ``run.rules.per_account`` is set, in which
    case each known account uses its own. The frequencies are null if there is no parameter row.
    """
    settings = parameters.select("account_id", *_FREQUENCY_COLUMNS)
    if run.rules.per_account:
        per_account_settings = settings.join(
            select_account_ids(accounts), "account_id", "left_semi"
        )
        return rows.join(per_account_settings, "account_id", "left")
    main_settings = settings.where(col("account_id") == main_account_id(accounts, run))
    return rows.withColumns(
        {name: main_settings.select(name).scalar() for name in _FREQUENCY_COLUMNS}
    )


def effective_last_run(now: Column) -> Column:
    """Return ``last_run``, defaulting to one interval ago (null for a null or zero interval)."""
    interval = col("script_interval_hours")
    return coalesce("last_run", when(interval != 0, add_hours(now, -interval)))


def with_last_run(rows: DataFrame, state: DataFrame, kind: str, run: Run) -> DataFrame:
    """Add the cursor of each row's account, in whole seconds, and ``effective_last_run``.

    An account without a state row is on its first run, with the interval of ``run``.
    """
    cursors = state.where(col("kind") == kind).select(
        "account_id",
        truncate_to_seconds(col("last_run")).alias("last_run"),
        "script_interval_hours",
        lit(True).alias("_stored"),
    )
    stored_interval = when(col("_stored"), col("script_interval_hours"))
    return (
        rows.join(cursors, "account_id", "left")
        .withColumn(
            "script_interval_hours",
            stored_interval.otherwise(run.script_interval_hours),
        )
        .withColumn("effective_last_run", effective_last_run(moment(run.now)))
        .drop("_stored")
    )


def with_gate_verdict(
    rows: DataFrame, state: DataFrame, kind: str, run: Run
) -> DataFrame:
    """Evaluate the frequency gate for rows that already include their account's settings.

    Adds the cursor, ``next_run_at`` and a ``verdict``: the first match among 'no_cursor', 'off',
    'cooling' and 'pass'. The cooldown is measured from the stored last run only, so it never
    applies to a first run. A cooldown that ends exactly at ``run.now`` has expired.
    """
    enable_setting, cooldown_hours = run.rules.gate_settings(kind)
    is_enabled = coalesce(enable_setting, lit(0)) > 0
    next_run_at = when(
        is_enabled, add_hours("last_run", coalesce(cooldown_hours, lit(0)))
    )
    verdict = (
        when(col("effective_last_run").isNull(), "no_cursor")
        .when(~is_enabled, "off")
        .when(next_run_at > moment(run.now), "cooling")
        .otherwise(PASS)
    )
    with_cursor = with_last_run(rows, state, kind, run)
    return with_cursor.withColumns({"next_run_at": next_run_at, "verdict": verdict})


def suppress_recent(
    rows: DataFrame, state: DataFrame, kind: str, run: Run
) -> DataFrame:
    """Keep rows whose account passes the frequency gate; they must include account settings."""
    return with_gate_verdict(rows, state, kind, run).where(col("verdict") == PASS)


def has_usable_cursor() -> Column:
    """Return whether the cursor has the start time and interval needed for a reminder window."""
    return (
        col("effective_last_run").isNotNull() & col("script_interval_hours").isNotNull()
    )


def cursor_errors(state: DataFrame) -> DataFrame:
    """Return accounts whose registration reminders are blocked by a last run with no interval."""
    is_invalid = col("last_run").isNotNull() & col("script_interval_hours").isNull()
    return state.where((col("kind") == REGISTRATION) & is_invalid).select(
        "account_id",
        "last_run",
        lit("last run without a script interval").alias("error"),
    )


def advance_last_run(state: DataFrame, passed_keys: DataFrame, run: Run) -> DataFrame:
    """Upsert cursors to ``run.now`` for each ``account_id`` and ``kind`` in ``passed_keys``.

    ``action`` records whether a row was 'advanced', 'inserted' or 'kept' unchanged.
    """
    is_stored = col("_stored").isNotNull()
    should_advance = col("_moves").isNotNull()
    updates = passed_keys.select("account_id", "kind", lit(True).alias("_moves"))
    merged = state.withColumn("_stored", lit(True)).join(
        updates, ["account_id", "kind"], "full"
    )
    return merged.select(
        "account_id",
        "kind",
        when(should_advance, moment(run.now))
        .otherwise(col("last_run"))
        .alias("last_run"),
        when(is_stored, col("script_interval_hours"))
        .otherwise(run.script_interval_hours)
        .alias("script_interval_hours"),
        when(~should_advance, KEPT)
        .when(is_stored, "advanced")
        .otherwise("inserted")
        .alias("action"),
    )


def with_time_zone(rows: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Add the account's ``time_zone`` and ``zone_id``, defaulting to UTC if there is no match."""
    return rows.join(time_zones, "account_id", "left").fillna(
        "UTC", ["time_zone", "zone_id"]
    )


def convert_last_runs_to_utc(state: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Convert ``last_run`` from the account's local time to UTC, truncated to seconds.

    Adds the ``source_zone`` used. Times in a daylight saving gap or overlap use the offset from
    before the transition.
    """
    last_run_utc = convert_timezone(
        col("zone_id"), lit("UTC"), truncate_to_seconds(col("last_run"))
    )
    converted = with_time_zone(state, time_zones).withColumn("last_run", last_run_utc)
    return converted.withColumnRenamed("time_zone", "source_zone").drop("zone_id")
