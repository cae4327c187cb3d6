"""Reports on lots that are paid for but not collected."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from gavelpost.domain import DEFAULT_RUN_TIME
from gavelpost.functions.money import sum_money
from gavelpost.functions.times import calendar_days_between, bucket_days, moment
from gavelpost.operators.fulfilment import filter_active_lots
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables

__all__ = ["outstanding_lots", "pickup_backlog", "pickup_false_alarms"]

WAIT_BUCKET_BOUNDS_DAYS = (7, 30, 90)

_INVOICE_COLUMNS = ("invoice_id", "account_id", "bidder_id")


def outstanding_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of paid invoice line and unreceived listing that drive pickup reminders."""
    tables = read_tables(spark, source)
    listings = selection.get_unreceived_listings(tables).withColumnRenamed(
        "id", "listing_id"
    )
    lines = selection.get_paid_invoice_lines(tables, listings)
    listing_cols = ("lot_item_id", "lot_account_id", "auction_id", "lot_status_id")
    return lines.select(
        "invoice_item_id", "listing_id", *_INVOICE_COLUMNS, *listing_cols
    )


def pickup_backlog(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize each account's uncollected lots, bucketed by days since payment."""
    tables = read_tables(spark, source)
    wait_days = calendar_days_between("paid_on", moment(now))
    return (
        selection.get_paid_invoice_lines(tables, selection.waiting_lots(tables))
        .groupBy(
            "lot_account_id",
            bucket_days(wait_days, WAIT_BUCKET_BOUNDS_DAYS).alias("band"),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("lot_item_id").alias("lots"),
            count_distinct("invoice_id").alias("invoices"),
            count_distinct("bidder_id").alias("bidders"),
            sum_money("hammer_price").alias("hammer_value"),
        )
    )


def pickup_false_alarms(spark: SparkSession, source: Source) -> DataFrame:
    """Find pickup reminders triggered by stale listings of lots the buyer has already received.

    ``false_alarm`` marks the invoices with nothing else left to collect.
    """
    tables = read_tables(spark, source)
    is_received = col("lot_status_id") == tables.codes.listing_received
    flagged_lots = (
        tables.auction_lot_item.groupBy("lot_item_id")
        .agg(
            bool_or(is_received).alias("received"),
            count_if(~is_received).alias("unreceived"),
        )
        .where(col("unreceived") > 0)
        .join(
            filter_active_lots(tables.lot_item, tables.accounts),
            "lot_item_id",
            "left_semi",
        )
    )
    return (
        selection.get_paid_invoice_lines(tables, flagged_lots)
        .select(*_INVOICE_COLUMNS, *flagged_lots.columns)
        .distinct()
        .groupBy(*_INVOICE_COLUMNS)
        .agg(
            count("*").alias("flagged_lots"),
            count_if("received").alias("received_lots"),
            F.sum(when(col("received"), col("unreceived"))).alias("stale_listings"),
        )
        .where(col("received_lots") > 0)
        .withColumn("false_alarm", col("received_lots") == col("flagged_lots"))
    )
