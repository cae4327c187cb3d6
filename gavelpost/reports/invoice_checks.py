"""Data quality checks that flag invoices for review before reminders are sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    ln,
    size,
    sort_array,
    try_divide,
    when,
)

from gavelpost.functions.money import AMOUNT_SUM_TYPE, round_money, sum_money
from gavelpost.operators.eligibility import (
    active_rows,
    filter_billed_invoices,
    is_paid,
    is_pending,
)
from gavelpost.operators.graphs import resolve_link_chains
from gavelpost.operators.joins import lookup_join
from gavelpost.operators.ordered import exact_median
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables
from gavelpost.storage.scratch import stage

__all__ = [
    "invoice_status_mismatch",
    "invoice_line_reconciliation",
    "double_billed_lots",
    "invoice_anomalies",
    "invoice_reissue_chains",
]

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826


def invoice_status_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices whose status is inconsistent with their balance, even by one cent."""
    tables = read_tables(spark, source)
    balance = col("balance")
    pending = is_pending(tables.codes)
    finding = (
        when(balance.isNull(), "not_computable")
        .when(balance < 0, when(pending, "pending_overpaid").otherwise("paid_overpaid"))
        .when(pending, when(balance == 0, "pending_settled"))
        .when(balance > 0, "paid_short")
    )
    return (
        selection.build_billed_ledger(tables)
        .select(
            "invoice_id",
            "account_id",
            "bidder_id",
            "total",
            balance,
            finding.alias("finding"),
        )
        .where(col("finding").isNotNull())
    )


def invoice_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices whose bid total is not the sum of their active lines."""
    tables = read_tables(spark, source)
    line_totals = (
        active_rows(tables.invoice_item)
        .groupBy("invoice_id")
        .agg(
            count("*").alias("line_count"),
            count("hammer_price").alias("priced_lines"),
            sum_money("hammer_price").alias("line_total"),
        )
    )
    bid_total = col("bid_total")
    line_count = col("line_count")
    finding = (
        when(line_count == 0, "no_lines")
        .when(bid_total.isNull() | (col("priced_lines") < line_count), "missing_amount")
        .when(col("difference") != 0, "mismatch")
    )
    amount_cols = (bid_total, "line_total", "difference")
    return (
        filter_billed_invoices(tables.invoice, tables.codes)
        .join(line_totals, "invoice_id", "left")
        .fillna(0, ["line_count", "line_total"])
        .withColumn("bid_total", round_money(bid_total).cast(AMOUNT_SUM_TYPE))
        .withColumn("difference", (bid_total - col("line_total")).cast(AMOUNT_SUM_TYPE))
        .select(
            "invoice_id",
            "account_id",
            line_count,
            *amount_cols,
            finding.alias("finding"),
        )
        .where(col("finding").isNotNull())
    )


def double_billed_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Find lots on more than one active line, which two people may be asked to pay or collect."""
    tables = read_tables(spark, source)
    invoices = filter_billed_invoices(tables.invoice, tables.codes).select(
        "invoice_id", "bidder_id", is_paid(tables.codes).alias("is_paid")
    )
    # Most lots are billed once, so find the duplicates first and join only those to invoices.
    lines = active_rows(tables.invoice_item)
    duplicate_lots = lines.groupBy("lot_item_id").count().where(col("count") > 1)
    candidate_lines = lookup_join(lines, duplicate_lots, "lot_item_id", "left_semi")
    finding = (
        when(size("invoice_ids") == 1, "repeated_line")
        .when(col("bidders") == 1, "same_bidder")
        .otherwise("different_bidders")
    )
    return (
        lookup_join(candidate_lines, invoices, "invoice_id")
        .groupBy("lot_item_id", "invoice_id", "bidder_id", "is_paid")
        .count()
        .groupBy("lot_item_id")
        .agg(
            F.sum("count").alias("line_count"),
            sort_array(collect_list("invoice_id")).alias("invoice_ids"),
            count_distinct("bidder_id").alias("bidders"),
            count_if("is_paid").alias("paid_invoices"),
        )
        .where(col("line_count") > 1)
        .withColumn("finding", finding)
    )


def invoice_anomalies(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Find bid totals that are outliers for their account, such as a misplaced decimal point.

    The score is a robust z-score of the log bid total, using the account's exact median and median
    absolute deviation (MAD). An account with a MAD of zero has no anomalies.
    """
    tables = read_tables(spark, source)
    invoices = filter_billed_invoices(tables.invoice, tables.codes).where(
        col("bid_total") > 0
    )
    counts = stage(
        invoices.groupBy("account_id", ln("bid_total").alias("size")).count()
    )
    medians = exact_median(counts, "account_id", "size", "count")
    staged_medians = stage(medians.withColumnRenamed("median", "centre"))
    deviations = lookup_join(counts, staged_medians, "account_id").select(
        "account_id", F.abs(col("size") - col("centre")).alias("deviation"), "count"
    )
    mads = exact_median(deviations, "account_id", "deviation", "count")
    score = try_divide(
        ln("bid_total") - col("centre"), MAD_SCALE_FACTOR * col("median")
    )
    return (
        lookup_join(
            invoices, stage(staged_medians.join(mads, "account_id")), "account_id"
        )
        .withColumns({"typical_bid": exp("centre"), "score": score})
        .where(F.abs("score") > threshold)
        .select("invoice_id", "account_id", "bid_total", "typical_bid", "score")
    )


def invoice_reissue_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each reissued invoice to its original, so debts can be aged from the original date.

    A chain is 'complete', 'broken' if it references a missing invoice, or 'cyclic'.
    """
    invoices = read_tables(spark, source).invoice
    edges = invoices.where(col("replaces_id").isNotNull()).select(
        col("id").alias("node"), col("replaces_id").alias("target")
    )
    existing_ids = invoices.select(col("id").alias("target"), lit(True).alias("found"))
    chain_status = (
        when(col("cyclic"), "cyclic").when(col("found"), "complete").otherwise("broken")
    )
    original_id = when(col("found"), col("target")).otherwise(col("last_node"))
    reissue_count = when(col("found"), col("steps")).otherwise(col("steps") - 1)
    resolved_chains = lookup_join(
        resolve_link_chains(edges), existing_ids, "target", "left"
    ).select(
        col("node").alias("invoice_id"),
        chain_status.alias("chain"),
        original_id.alias("original_id"),
        reissue_count.cast("int").alias("reissues"),
    )
    invoice_dates = invoices.select(
        col("id").alias("original_id"), col("invoice_date").alias("original_date")
    )
    return lookup_join(resolved_chains, invoice_dates, "original_id", "left").select(
        "invoice_id", "chain", "original_id", "original_date", "reissues"
    )
