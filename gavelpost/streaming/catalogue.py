"""Incrementally maintain the reminder times of timed auctions as their catalogues are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gavelpost.domain import LISTED_END
from gavelpost.operators import deadlines
from gavelpost.operators.eligibility import auctions_of_type, open_auctions
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, Tables
from gavelpost.storage.files import StoragePath
from gavelpost.streaming.derived import (
    DerivedTableSpec,
    maintain_derived_table,
    read_derived_table,
)
from gavelpost.streaming.feeds import FeedConfig, StreamJob

__all__ = ["stream_first_lot_close"]

LOT_CLOSE_SCHEMA = """
    auction_id bigint, account_id bigint, listings bigint, first_close timestamp_ntz,
    last_close timestamp_ntz, remind_at timestamp_ntz
"""

_JOB_NAME = "first_lot_close"


def stream_first_lot_close(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
    lot_end: str = LISTED_END,
) -> DataFrame:
    """Maintain the first and last lot close and the reminder time of each open timed auction.

    If an auction is later added, closed or reopened, or its lead time changes, the table is updated
    even if no new listing arrives. ``lot_end`` is the installation's SQL expression for a lot's end
    time, as in ``Run``. It is evaluated once per listing, against the auctions as of job start.
    """
    static_tables = "accounts", "auction_parameters", "auction"
    job = StreamJob(spark, source, out, feed, _JOB_NAME, static_tables, stateful=True)
    listings = job.read("auction_lot_item")
    if lot_end != LISTED_END:
        auctions = job.tables.auction.withColumnRenamed("id", "auction_id")
        listings = listings.join(auctions, "auction_id", "left")
    closes = deadlines.first_lot_close(listings, job.tables.codes, expr(lot_end))
    return maintain_derived_table(job, closes, _LOT_CLOSE_DERIVATION)


def read_lot_closes(spark: SparkSession, out: str) -> DataFrame:
    """Read the table that ``stream_first_lot_close`` writes to ``out``. Safe while the job runs."""
    return read_derived_table(
        StoragePath(spark, out) / _JOB_NAME, _LOT_CLOSE_DERIVATION
    )


def _get_open_timed_auctions(tables: Tables) -> DataFrame:
    auctions = open_auctions(selection.get_scheduled_auctions(tables), tables.codes)
    timed_auctions = auctions_of_type(auctions, tables.codes.timed_types).where(
        col("has_cache")
    )
    return timed_auctions.select("auction_id", "account_id", "lead_hours")


def _with_reminder_times(closes: DataFrame, auctions: DataFrame) -> DataFrame:
    remind_at = deadlines.remind_at("first_close").alias("remind_at")
    return closes.join(auctions, "auction_id").select(
        *closes.columns, "account_id", remind_at
    )


_LOT_CLOSE_DERIVATION = DerivedTableSpec(
    LOT_CLOSE_SCHEMA,
    "auction_id",
    "auction_id",
    _get_open_timed_auctions,
    _with_reminder_times,
)
