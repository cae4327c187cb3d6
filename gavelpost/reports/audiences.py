"""Audience reports: auction registrations, reminder reach, conversion and bidder overlap."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, isnull, lit, some, when

from gavelpost.domain import (
    DEFAULT_RUN_TIME,
    DEFAULT_RUN,
    MISSING_EMAIL,
    QUEUED,
    REGISTRATION,
    TEMPLATE_DISABLED,
    Run,
)
from gavelpost.functions.times import moment, month_start
from gavelpost.operators import eligibility
from gavelpost.operators.decisions import outcome, with_template
from gavelpost.operators.fulfilment import get_uncollected_invoice_ids
from gavelpost.operators.joins import lookup_join
from gavelpost.operators.similarity import find_similar_sets
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables

__all__ = [
    "audience_funnel",
    "late_registrations",
    "registration_conversion",
    "similar_auction_audiences",
]

_INELIGIBILITY_REASONS = ("unknown_user", "inactive_user", "null_flag", "flagged")
_FUNNEL_OUTCOMES = (*_INELIGIBILITY_REASONS, MISSING_EMAIL, TEMPLATE_DISABLED, QUEUED)
_REGISTRATION_KEY = ["auction_id", "user_id"]


def audience_funnel(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count, per due auction, the registrations filtered out by each rule and those queued."""
    tables = read_tables(spark, source)
    due_auctions = selection.stage_due_auctions(tables, run).select(
        "auction_id", "account_id"
    )
    funnel_outcome = (
        when(~col("user_exists"), "unknown_user")
        .when(~eligibility.is_active_user(tables.codes), "inactive_user")
        .when(col("flag").isNull(), "null_flag")
        .when(eligibility.is_flagged(tables.codes), "flagged")
        .otherwise(outcome())
    )
    row_count = col("count")
    funnel_counts = (
        lookup_join(tables.auction_bidder, due_auctions, "auction_id")
        .groupBy(*_REGISTRATION_KEY, "account_id")
        .count()
        .transform(with_template, tables.accounts, run.template_key(REGISTRATION))
        .transform(eligibility.with_user_state, tables.users)
        .withColumn("exit", funnel_outcome)
        .groupBy("auction_id")
        .agg(
            F.sum(row_count).alias("registrations"),
            *(
                F.sum(when(col("exit") == name, row_count)).alias(name)
                for name in _FUNNEL_OUTCOMES
            ),
            F.sum(when(col("exit") == QUEUED, row_count - 1)).alias("repeat_messages"),
        )
    )
    return due_auctions.join(funnel_counts, "auction_id", "left").fillna(0)


def late_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Find eligible bidders who registered in time for an auction but after its last reminder."""
    tables = read_tables(spark, source)
    last_reminders = (
        selection.find_auctions_due_in_past_runs(tables)
        .groupBy("auction_id", "account_id", "anchor")
        .agg(F.max("run_at").alias("last_reminded_at"))
    )
    registered_on = col("registered_on")
    # A registration with a null timestamp is treated as predating every reminder.
    first_registrations = (
        tables.auction_bidder.groupBy(_REGISTRATION_KEY)
        .agg(
            F.min(registered_on).alias("registered_on"),
            some(registered_on.isNull()).alias("undated"),
        )
        .where(~col("undated"))
    )
    late_df = lookup_join(first_registrations, last_reminders, "auction_id").where(
        (registered_on > col("last_reminded_at")) & (registered_on <= col("anchor"))
    )
    eligible_bidders = eligibility.filter_eligible_bidders(tables.users, tables.codes)
    return eligibility.with_contact(late_df, eligible_bidders).select(
        *_REGISTRATION_KEY, "account_id", registered_on, "last_reminded_at", "anchor"
    )


def registration_conversion(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the bidders who registered, were invoiced, paid and collected, by account and month."""
    tables = read_tables(spark, source)
    codes = tables.codes
    uncollected_ids = get_uncollected_invoice_ids(
        tables.invoice_item, tables.auction_lot_item, codes
    )
    is_paid = eligibility.is_paid(codes)
    purchases = (
        eligibility.filter_billed_invoices(tables.invoice, codes)
        .join(uncollected_ids.withColumn("waiting", lit(True)), "invoice_id", "left")
        .groupBy("auction_id", col("bidder_id").alias("user_id"))
        .agg(
            every(is_paid).alias("all_paid"),
            every(is_paid & isnull("waiting")).alias("all_collected"),
        )
    )
    started_auctions = tables.auction.where(col("start_date_gmt") < moment(now)).select(
        col("id").alias("auction_id"),
        "account_id",
        month_start("start_date_gmt").alias("start_month"),
    )
    registrations = (
        tables.auction_bidder.select(_REGISTRATION_KEY)
        .distinct()
        .join(purchases, _REGISTRATION_KEY, "left")
    )
    return (
        lookup_join(registrations, started_auctions, "auction_id")
        .groupBy("account_id", "start_month")
        .agg(
            count("*").alias("registered"),
            count("all_paid").alias("invoiced"),
            count_if("all_paid").alias("paid"),
            count_if("all_collected").alias("collected"),
        )
    )


def similar_auction_audiences(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.5,
    min_bidders: int = 5,
) -> DataFrame:
    """Find all auction pairs with similar bidder sets (Jaccard), which could share one reminder."""
    set_members = read_tables(spark, source).auction_bidder.select(
        col("auction_id").alias("set_id"), col("user_id").alias("member")
    )
    return find_similar_sets(set_members, min_similarity, min_bidders).toDF(
        "auction_a",
        "auction_b",
        "bidders_a",
        "bidders_b",
        "shared_bidders",
        "similarity",
    )
