"""Steps that derive the registration job's candidates from auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavelpost.domain import DEFAULT_RUN, Run
from gavelpost.operators import deadlines, eligibility
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables

__all__ = [
    "open_auctions",
    "auctions_of_type",
    "with_lead_time",
    "add_hours",
    "listings_in_auction",
    "timed_auction_lots",
    "first_lot_close",
    "due_live_auctions",
    "due_timed_auctions",
    "active_users",
    "unflagged_users",
    "auction_audience",
    "audience_by_auction",
]

_WINDOW_COLUMNS = ("auction_id", "account_id", "anchor", "window_start", "window_end")


def open_auctions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the auctions whose status is eligible for a reminder."""
    tables = read_tables(spark, source)
    return eligibility.open_auctions(tables.auction, tables.codes)


def auctions_of_type(
    spark: SparkSession, source: Source, timed: bool = False
) -> DataFrame:
    """Return auctions anchored on their start time or, if ``timed``, on their first lot close."""
    tables = read_tables(spark, source)
    auction_types = tables.codes.timed_types if timed else tables.codes.live_types
    return eligibility.auctions_of_type(tables.auction, auction_types)


def with_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each auction's lead time, excluding auctions whose account has no parameters."""
    tables = read_tables(spark, source)
    lead_time_df = deadlines.with_lead_time(tables.auction, tables.auction_parameters)
    return lead_time_df.select("id", "account_id", "lead_hours")


def add_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each auction's start time, and that time minus its account's lead time."""
    tables = read_tables(spark, source)
    lead_time_df = deadlines.with_lead_time(tables.auction, tables.auction_parameters)
    lead_starts_at = deadlines.remind_at("start_date_gmt").alias("lead_starts_at")
    return lead_time_df.select("id", "start_date_gmt", "lead_hours", lead_starts_at)


def listings_in_auction(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings used to compute the first lot close."""
    tables = read_tables(spark, source)
    return eligibility.listings_in_auction(tables.auction_lot_item, tables.codes)


def timed_auction_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eligible listings of timed auctions that have a cache row."""
    tables = read_tables(spark, source)
    auctions_df = tables.auction.withColumnRenamed("id", "auction_id")
    lots_df = deadlines.timed_auction_lots(
        auctions_df, listings_in_auction(spark, tables), tables.codes
    )
    return lots_df.select(
        "id", "auction_id", "account_id", "lot_item_id", "end_date_gmt"
    )


def first_lot_close(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last lot close times of each auction with timed lots."""
    tables = read_tables(spark, source)
    return deadlines.first_lot_close(tables.auction_lot_item, tables.codes)


def due_live_auctions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the live and hybrid auctions that start within the reminder window."""
    tables = read_tables(spark, source)
    due_df = selection.auctions_due(tables, run)
    return eligibility.auctions_of_type(due_df, tables.codes.live_types).select(
        *_WINDOW_COLUMNS
    )


def due_timed_auctions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the timed auctions whose first lot closes within the reminder window."""
    tables = read_tables(spark, source)
    due_df = selection.auctions_due(tables, run)
    return eligibility.auctions_of_type(due_df, tables.codes.timed_types).select(
        *_WINDOW_COLUMNS
    )


def active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active users, who are eligible for any kind of reminder."""
    tables = read_tables(spark, source)
    return eligibility.active_users(tables.users, tables.codes)


def unflagged_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users whose flag allows a registration reminder."""
    tables = read_tables(spark, source)
    return eligibility.unflagged_users(tables.users, tables.codes)


def auction_audience(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the registration job's candidates."""
    tables = read_tables(spark, source)
    audience_df = selection.audience(tables, selection.stage_due_auctions(tables, run))
    return audience_df.select("auction_id", "user_id", "registered_on")


def audience_by_auction(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the registration job's candidates sorted by auction and user, for manual review."""
    return auction_audience(spark, source, run).orderBy("auction_id", "user_id")
