"""Audience and balance metrics computed from compact sketches and aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from gavelpost.functions.contacts import email_key
from gavelpost.functions.money import AMOUNT_TYPE, ONE_HUNDREDTH
from gavelpost.functions.times import month_start
from gavelpost.operators.eligibility import filter_eligible_bidders
from gavelpost.operators.joins import lookup_join
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables
from gavelpost.storage.scratch import resolve_output_folder, stage, stage_and_count
from gavelpost.storage.versions import publish

__all__ = [
    "approx_audience_reach",
    "approx_account_overlap",
    "approx_balance_quantiles",
    "approx_heavy_recipients",
]

PERCENTILES = (25, 50, 75, 90, 99)

# A theta sketch keeps the 2^14 smallest hashes: at most 128 KiB and a standard error of 0.8%.
# It is exact up to that many bidders, and is unaffected by duplicates and row order.
_SKETCH_LG_NOM_ENTRIES = 14
_ACCOUNTS_PER_TILE = 32
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_audience_reach(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Estimate distinct registered bidders per account and month, and in total.

    One sketch per account and month is stored as ``audience_summaries``.
    """
    tables = read_tables(spark, source)
    registrations = tables.auction_bidder.where(col("registered_on").isNotNull())
    summaries = (
        lookup_join(registrations, selection.get_auction_accounts(tables), "auction_id")
        .groupBy("account_id", month_start("registered_on").alias("month"))
        .agg(count("*").alias("registrations"), _bidder_sketch().alias("sketch"))
    )
    return merge_reach_summaries(
        publish(summaries, resolve_output_folder(spark, out) / "audience_summaries")
    )


def merge_reach_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from one or more loads; totals use period 'all' and a null account."""
    merged_sketch = theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    return (
        summaries.withColumn(
            "period", substring_index(col("month").cast("string"), "-", 2)
        )
        .cube("account_id", "period")
        .agg(
            F.sum("registrations").alias("registrations"),
            theta_sketch_estimate(merged_sketch).alias("bidders"),
        )
        .fillna("all", ["period"])
    )


def approx_account_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the shared and combined bidder counts for each pair of accounts.

    Compares one sketch per account instead of individual bidders. The self-join is partitioned
    into tiles, so each sketch is shuffled once per tile rather than once per account pair.
    """
    tables = read_tables(spark, source)
    sketches, num_accounts = stage_and_count(
        lookup_join(
            tables.auction_bidder, selection.get_auction_accounts(tables), "auction_id"
        )
        .groupBy("account_id")
        .agg(_bidder_sketch().alias("sketch"))
    )
    num_buckets = num_accounts // _ACCOUNTS_PER_TILE + 1
    account_bucket = pmod(F.hash("account_id"), lit(num_buckets))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
    tile_keys = ["tile_row", "tile_column"]

    def build_join_side(side: str, tile_row: Column, tile_column: Column) -> DataFrame:
        tiled = sketches.select("account_id", "sketch", tile_row, tile_column)
        return tiled.toDF(f"account_{side}", side, *tile_keys).repartition(
            num_buckets * num_buckets, *tile_keys
        )

    shared_count = theta_sketch_estimate(theta_intersection("a", "b"))
    summed_count = theta_sketch_estimate("a") + theta_sketch_estimate("b")
    return (
        build_join_side("a", account_bucket, all_buckets)
        .join(
            build_join_side("b", all_buckets, account_bucket).hint("merge"), tile_keys
        )
        .where(col("account_a") < col("account_b"))
        .withColumns(
            {
                "shared_bidders": shared_count,
                "combined_bidders": summed_count - shared_count,
            }
        )
        .select("account_a", "account_b", "shared_bidders", "combined_bidders")
    )


def approx_balance_quantiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of open balances per account and overall (null ``account_id``)."""
    cents = (col("balance") * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    balance = (col("cents") * lit(ONE_HUNDREDTH)).cast(AMOUNT_TYPE)
    return (
        selection.debts(read_tables(spark, source))
        .rollup("account_id")
        .agg(count("*").alias("invoices"), quantiles.alias("quantiles"))
        .select("account_id", "invoices", explode(by_percentile).alias("pct", "cents"))
        .select("account_id", "pct", "invoices", balance.alias("balance"))
    )


def approx_heavy_recipients(
    spark: SparkSession, source: Source, min_share: float = 0.00035
) -> DataFrame:
    """Find the mailboxes that receive at least ``min_share`` of all registration reminders.

    The counts are exact: aggregating per user before the join is cheaper than looking up a
    mailbox for every registration to build a sketch.
    """
    tables = read_tables(spark, source)
    mailboxes = filter_eligible_bidders(tables.users, tables.codes).select(
        col("id").alias("user_id"), email_key(col("email")).alias("mailbox")
    )
    counts = stage(
        tables.auction_bidder.groupBy("user_id")
        .count()
        .join(mailboxes.dropna(), "user_id")
        .groupBy("mailbox")
        .agg(F.sum("count").alias("registrations"))
    )
    total = counts.agg(F.sum("registrations")).scalar()
    return counts.where(col("registrations") >= total * min_share)


def _bidder_sketch() -> Column:
    return theta_sketch_agg("user_id", _SKETCH_LG_NOM_ENTRIES)
