"""Reports on the registration reminder schedule and its coverage by job runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from gavelpost.domain import DEFAULT_RUN_TIME, DEFAULT_RUN, REGISTRATION, Run
from gavelpost.functions.times import HOURS_PER_DAY, add_hours, hour_start, moment
from gavelpost.jobs.cycle import log_cursor_errors
from gavelpost.operators.cadence import cursor_errors, has_usable_cursor, with_last_run
from gavelpost.operators.deadlines import (
    find_due_auctions_by_run,
    get_first_registrations,
)
from gavelpost.operators.decisions import with_email, with_template
from gavelpost.operators.eligibility import (
    filter_eligible_bidders,
    open_auctions,
    with_contact,
)
from gavelpost.operators.joins import lookup_join
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables
from gavelpost.storage.scratch import resolve_output_folder, stage
from gavelpost.storage.versions import publish_and_count

__all__ = [
    "auction_anchors",
    "due_auctions",
    "unremindable_auctions",
    "reminder_window_coverage",
    "upcoming_reminder_load",
    "lead_time_comparison",
]

CANDIDATE_LEAD_HOURS = (1, 6, 12, 24, 48, 72, 96, 120, 168)


def auction_anchors(spark: SparkSession, source: Source) -> DataFrame:
    """List each auction's anchor time (its start or first lot close) and reminder time."""
    return selection.build_auction_calendar(read_tables(spark, source)).select(
        "auction_id",
        "account_id",
        "auction_type",
        "is_open",
        "anchor",
        "lead_hours",
        "remind_at",
    )


def due_auctions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """List the open auctions that have entered their account's reminder window.

    Accounts with no interval to compute a window from are written to ``cursor_errors``.
    """
    tables = read_tables(spark, source)
    errors_path = resolve_output_folder(spark, out) / "cursor_errors"
    log_cursor_errors(
        publish_and_count(cursor_errors(tables.reminder_state), errors_path),
        errors_path.path,
    )
    timing_columns = ("anchor", "lead_hours", "window_start", "window_end")
    due = selection.auctions_due(tables, run)
    return due.select("auction_id", "account_id", "auction_type", *timing_columns)


def unremindable_auctions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List open auctions that cannot become due, with the first failed check and bidder count.

    A lead time of zero is treated as missing, since it produces a zero-length window.
    """
    tables = read_tables(spark, source)
    codes = tables.codes
    auction_type = col("auction_type")
    is_live = auction_type.isin(*codes.live_types)
    is_timed = auction_type.isin(*codes.timed_types)
    checks = {
        "inactive_account": col("active"),
        "missing_parameters": col("has_parameters"),
        "no_lead": col("reg_reminder_email") > 0,
        "unknown_type": is_live | is_timed,
        "no_start": is_timed | col("start_date_gmt").isNotNull(),
        "no_cache": is_live | col("has_cache"),
        "no_lot_end": is_live | col("first_close").isNotNull(),
        "unusable_cursor": has_usable_cursor(),
    }
    reason = coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    parameters = tables.auction_parameters.withColumn("has_parameters", lit(True))
    blocked_auctions = stage(
        open_auctions(tables.auction.withColumnRenamed("id", "auction_id"), codes)
        .join(
            tables.accounts.withColumnRenamed("id", "account_id"), "account_id", "left"
        )
        .join(parameters, "account_id", "left")
        .join(selection.get_open_lot_close_times(tables, run), "auction_id", "left")
        .transform(with_last_run, tables.reminder_state, REGISTRATION, run)
        .select("auction_id", "account_id", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )
    registrations = lookup_join(
        tables.auction_bidder, blocked_auctions, "auction_id", "left_semi"
    )
    recipients = with_contact(
        registrations, filter_eligible_bidders(tables.users, codes)
    )
    bidder_counts = recipients.groupBy("auction_id").agg(
        count_distinct("user_id").alias("bidders")
    )
    return blocked_auctions.join(bidder_counts, "auction_id", "left").fillna(
        0, ["bidders"]
    )


def reminder_window_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the logged runs in which each auction was due; flag missed, repeated and late ones."""
    tables = read_tables(spark, source)
    runs = selection.get_past_runs(tables, REGISTRATION)
    in_log_range = col("remind_at").between(
        runs.agg(F.min("run_at")).scalar(), runs.agg(F.max("run_at")).scalar()
    )
    auctions = selection.build_auction_calendar(tables).where(
        (col("lead_hours") > 0) & in_log_range
    )
    coverage = (
        find_due_auctions_by_run(auctions, runs)
        .groupBy("auction_id")
        .agg(
            count("*").alias("times_due"),
            when(count("*") == 1, "once").otherwise("repeated").alias("verdict"),
            F.min("run_at").alias("first_due_at"),
            F.max("run_at").alias("last_due_at"),
            every(col("run_at") > col("anchor")).alias("too_late"),
        )
    )
    return (
        auctions.select("auction_id", "account_id", "lead_hours", "anchor")
        .join(coverage, "auction_id", "left")
        .fillna({"times_due": 0, "verdict": "missed", "too_late": False})
    )


def upcoming_reminder_load(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Forecast hourly registration reminder volume for email capacity planning."""
    tables = read_tables(spark, source)
    is_upcoming = (col("lead_hours") > 0) & (col("remind_at") > moment(run.now))
    calendar = selection.build_auction_calendar(tables).where(
        col("is_open") & is_upcoming
    )
    upcoming = stage(calendar.select("auction_id", "account_id", "remind_at"))
    templated = with_template(upcoming, tables.accounts, run.template_key(REGISTRATION))
    enabled_auctions = templated.where(~col("template_off")).select("auction_id")
    recipient_counts = (
        with_email(selection.audience(tables, enabled_auctions))
        .groupBy("auction_id")
        .count()
    )
    hourly_load = (
        upcoming.join(recipient_counts, "auction_id", "left")
        .fillna(0, ["count"])
        .groupBy(hour_start("remind_at").alias("hour_start"))
        .agg(
            count("*").alias("auctions"),
            count_distinct("account_id").alias("accounts"),
            F.sum("count").alias("messages"),
            F.max("count").alias("largest_auction"),
        )
    )
    # Rolling 24-hour sum: explode each hour over the next 23; offset 0 holds its own metrics.
    offset = col("offset")
    metric_columns = ("auctions", "accounts", "messages", "largest_auction")
    return (
        hourly_load.withColumn(
            "offset", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
        )
        .groupBy(add_hours("hour_start", offset).alias("hour_start"))
        .agg(
            *(
                F.max(when(offset == 0, col(name))).alias(name)
                for name in metric_columns
            ),
            F.sum("messages").alias("messages_24h"),
        )
        .where(col("auctions").isNotNull())
    )


def lead_time_comparison(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    candidate_lead_hours: tuple[int, ...] = CANDIDATE_LEAD_HOURS,
) -> DataFrame:
    """Compute the share of past registrations each candidate lead time would reach, per account."""
    tables = read_tables(spark, source)
    past_auctions = selection.build_auction_calendar(tables).where(
        col("anchor") < moment(now)
    )
    reach_aggs = [
        struct(
            lit(lead_hours).alias("trial_lead_hours"),
            count_if(col("registered_on") <= add_hours("anchor", -lead_hours)).alias(
                "reached"
            ),
        )
        for lead_hours in candidate_lead_hours
    ]
    return (
        lookup_join(
            get_first_registrations(tables.auction_bidder), past_auctions, "auction_id"
        )
        .groupBy("account_id")
        .agg(count("*").alias("registrations"), array(*reach_aggs).alias("trials"))
        .select("account_id", "registrations", inline("trials"))
        .select("account_id", "trial_lead_hours", "registrations", "reached")
        .withColumn("reached_share", col("reached") / col("registrations"))
    )
