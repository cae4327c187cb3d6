"""Find auctions that are due for a reminder and the bidders to notify.

An auction's ``anchor`` is the deadline its reminder refers to: the start of a live or hybrid
auction, or the first lot close of a timed one. An auction is due when its anchor falls within the
reminder window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from gavelpost.domain import Codes
from gavelpost.functions.times import add_hours, truncate_to_seconds
from gavelpost.operators.cadence import effective_last_run, has_usable_cursor
from gavelpost.operators.eligibility import (
    auctions_of_type,
    filter_eligible_bidders,
    listings_in_auction,
    with_contact,
)
from gavelpost.operators.joins import join_on_overlapping_days, lookup_join


def with_lead_time(auctions: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add the account's ``lead_hours``; auctions of accounts without parameters are dropped."""
    lead_times = parameters.select(
        "account_id", col("reg_reminder_email").alias("lead_hours")
    )
    return auctions.join(lead_times, "account_id")


def remind_at(anchor_column: str = "anchor") -> Column:
    """Return the reminder time: the anchor minus ``lead_hours``."""
    return add_hours(anchor_column, -col("lead_hours"))


def first_lot_close(
    listings: DataFrame, codes: Codes, lot_end: Column | None = None
) -> DataFrame:
    """Compute ``first_close`` and ``last_close`` per auction over listings with a known end time.

    ``lot_end`` overrides ``end_date_gmt`` for deployments that derive a lot's end time differently.
    """
    end_time = col("end_date_gmt") if lot_end is None else lot_end
    dated_listings = listings_in_auction(listings, codes).where(end_time.isNotNull())
    return dated_listings.groupBy("auction_id").agg(
        count("*").alias("listings"),
        F.min(end_time).alias("first_close"),
        F.max(end_time).alias("last_close"),
    )


def timed_auction_lots(auctions: DataFrame, lots: DataFrame, codes: Codes) -> DataFrame:
    """Join listings, or their per-auction aggregates, to timed auctions that have a cache row."""
    timed_auctions = auctions_of_type(auctions, codes.timed_types).where(
        col("has_cache")
    )
    return lots.join(timed_auctions, "auction_id")


def get_live_anchors(auctions: DataFrame, codes: Codes) -> DataFrame:
    """Return live and hybrid auctions with a non-null start time, added as ``anchor``."""
    live_auctions = auctions_of_type(auctions, codes.live_types)
    return live_auctions.withColumn("anchor", col("start_date_gmt")).where(
        col("anchor").isNotNull()
    )


def get_timed_anchors(
    auctions: DataFrame, close_times: DataFrame, codes: Codes
) -> DataFrame:
    """Return timed auctions with their first lot close as ``anchor``; later lots are ignored."""
    timed_auctions = timed_auction_lots(auctions, close_times, codes)
    return timed_auctions.select(*auctions.columns, col("first_close").alias("anchor"))


def in_reminder_window(anchors: DataFrame, now: Column) -> DataFrame:
    """Keep auctions, already joined to a cursor, whose anchor is in the window (bounds inclusive).

    The window ends at ``now`` plus the lead time. If the lead time exceeds the script interval, it
    starts where the previous run's window ended, however long ago; otherwise it starts at ``now``.
    """
    lead_hours = col("lead_hours")
    should_resume = lead_hours > col("script_interval_hours")
    window_bounds = {
        "window_start": when(
            should_resume, add_hours("effective_last_run", lead_hours)
        ).otherwise(now),
        "window_end": add_hours(now, lead_hours),
    }
    is_in_window = col("anchor").between(col("window_start"), col("window_end"))
    return anchors.withColumns(window_bounds).where(has_usable_cursor() & is_in_window)


def find_due_auctions_by_run(anchors: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply the reminder window to a log of runs, returning one row per run and due auction.

    An auction can only be due if the interval from its ``remind_at`` to its anchor overlaps the
    interval covered by the run, so only pairs that share a day are compared.
    """
    run_at = col("run_at")
    reminder_time = col("remind_at")
    cursors = runs.select(
        "run_id",
        truncate_to_seconds(run_at).alias("run_at"),
        truncate_to_seconds(col("last_run")).alias("last_run"),
        "script_interval_hours",
    ).withColumn("effective_last_run", effective_last_run(run_at))
    candidate_pairs = join_on_overlapping_days(
        anchors,
        (reminder_time, greatest(reminder_time, "anchor")),
        cursors,
        (least("effective_last_run", run_at), run_at),
    )
    return in_reminder_window(candidate_pairs, run_at)


def auction_audience(
    auctions: DataFrame, registrations: DataFrame, users: DataFrame, codes: Codes
) -> DataFrame:
    """Return eligible bidders' registrations for the given auctions, without deduplicating.

    Auctions are joined first because that join is selective and reduces the input to the user join.
    """
    auction_registrations = lookup_join(registrations, auctions, "auction_id")
    return with_contact(auction_registrations, filter_eligible_bidders(users, codes))


def get_first_registrations(registrations: DataFrame) -> DataFrame:
    """Return the earliest ``registered_on`` per auction and user, dropping undated rows."""
    dated_registrations = registrations.where(col("registered_on").isNotNull())
    return dated_registrations.groupBy("auction_id", "user_id").agg(
        F.min("registered_on").alias("registered_on")
    )
