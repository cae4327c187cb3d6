"""Reports on frequency gate verdicts, exclusion reasons and reminder outcomes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from gavelpost.domain import (
    CURRENT_RULES,
    DEFAULT_RUN,
    INVOICE_KINDS,
    LEGACY_RULES,
    PAYMENT,
    PICKUP,
    QUEUED,
    TENANT_RULES,
    Run,
)
from gavelpost.functions.money import AMOUNT_SUM_TYPE, money_or_zero, sum_money
from gavelpost.jobs.cycle import get_run_decisions
from gavelpost.operators.cadence import PASS
from gavelpost.operators.decisions import outcome, with_template
from gavelpost.operators.eligibility import (
    select_account_ids,
    is_active_user,
    is_paid,
    is_pending,
    with_user_state,
)
from gavelpost.operators.fulfilment import (
    join_invoice_lines_to_lots,
    get_uncollected_invoice_ids,
)
from gavelpost.operators.joins import union_all
from gavelpost.operators.ledger import gross_charges, price_invoices
from gavelpost.plans import selection
from gavelpost.plans.reminders import with_verdict
from gavelpost.sources.tables import Source, read_tables
from gavelpost.storage.runs import RunStore
from gavelpost.storage.scratch import stage

__all__ = [
    "frequency_gate",
    "payment_gate_variants",
    "payment_exclusion_reasons",
    "pickup_exclusion_reasons",
    "reminder_outcome_cube",
]

GATE_VARIANTS = {
    "legacy": LEGACY_RULES,
    "current": CURRENT_RULES,
    "corrected": TENANT_RULES,
}


def frequency_gate(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the gate verdict per account and invoice reminder kind, using per-account settings."""
    tables, run = read_tables(spark, source), replace(run, rules=TENANT_RULES)

    def get_verdicts(kind: str) -> DataFrame:
        frequency_col, _ = run.rules.gate_settings(kind)
        verdicts = with_verdict(select_account_ids(tables.accounts), tables, kind, run)
        return verdicts.withColumns(
            {"kind": lit(kind), "frequency_hours": col(frequency_col)}
        )

    return union_all(map(get_verdicts, INVOICE_KINDS)).select(
        "account_id",
        "kind",
        "frequency_hours",
        "effective_last_run",
        "next_run_at",
        "verdict",
    )


def payment_gate_variants(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare, per account, the outstanding invoices that pass each payment gate variant."""
    tables = read_tables(spark, source)

    def get_verdicts(variant: str) -> DataFrame:
        variant_run = replace(
            run, rules=replace(GATE_VARIANTS[variant], per_account=True)
        )
        verdicts = with_verdict(
            select_account_ids(tables.accounts), tables, PAYMENT, variant_run
        )
        passes = col("verdict") == PASS
        return verdicts.select(
            "account_id", lit(variant).alias("variant"), passes.alias("passes")
        )

    debt_totals = (
        selection.debts(tables)
        .groupBy("account_id")
        .agg(count("*").alias("invoices"), sum_money("balance").alias("balance"))
    )
    passes = col("passes")
    return (
        union_all(map(get_verdicts, GATE_VARIANTS))
        .join(debt_totals, "account_id", "left")
        .withColumn("invoices", coalesce(when(passes, col("invoices")), lit(0)))
        .withColumn(
            "balance", money_or_zero(when(passes, col("balance"))).cast(AMOUNT_SUM_TYPE)
        )
    )


def payment_exclusion_reasons(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the first exclusion reason for each pending invoice that gets no payment reminder."""
    tables = read_tables(spark, source)
    accounts = tables.accounts.select(col("id").alias("account_id"), "active")
    reason = (
        when(~col("user_exists"), "unknown_bidder")
        .when(~is_active_user(tables.codes), "inactive_bidder")
        .when(~col("active").eqNullSafe(True), "inactive_account")
        .when(gross_charges().isNull(), "missing_amount")
        .when(col("balance").isNull(), "missing_parameters")
        .when(col("balance") <= 0, "nothing_owed")
        .when(col("verdict") != PASS, "gate")
        .otherwise(outcome())
    )
    return (
        tables.invoice.where(is_pending(tables.codes))
        .transform(with_user_state, tables.users, "bidder_id")
        .join(accounts, "account_id", "left")
        .transform(price_invoices, tables.auction_parameters)
        .transform(with_verdict, tables, PAYMENT, run)
        .transform(with_template, tables.accounts, run.template_key(PAYMENT))
        .select(
            "invoice_id", "account_id", "bidder_id", "balance", reason.alias("reason")
        )
        .where(col("reason") != QUEUED)
    )


def pickup_exclusion_reasons(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the first exclusion reason per paid invoice with an uncollected lot but no reminder.

    'lot_not_tracked' means that none of its lots is active, held by an active account and listed
    with a known status other than received.
    """
    tables = read_tables(spark, source)
    codes = tables.codes
    uncollected_ids = get_uncollected_invoice_ids(
        tables.invoice_item, tables.auction_lot_item, codes
    )
    tracked_lines = join_invoice_lines_to_lots(
        tables.invoice_item, selection.waiting_lots(tables)
    )
    reason = (
        when(~col("user_exists"), "unknown_bidder")
        .when(~is_active_user(codes), "inactive_bidder")
        .when(isnull("count"), "lot_not_tracked")
        .when(col("verdict") != PASS, "gate")
        .otherwise(outcome())
    )
    return (
        tables.invoice.where(is_paid(codes))
        .withColumnRenamed("id", "invoice_id")
        .join(uncollected_ids, "invoice_id", "left_semi")
        .join(tracked_lines.groupBy("invoice_id").count(), "invoice_id", "left")
        .transform(with_user_state, tables.users, "bidder_id")
        .transform(with_verdict, tables, PICKUP, run)
        .transform(with_template, tables.accounts, run.template_key(PICKUP))
        .select("invoice_id", "account_id", "bidder_id", reason.alias("reason"))
        .where(col("reason") != QUEUED)
    )


def reminder_outcome_cube(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Count a run's decisions for every combination of kind, account and outcome; null is 'all'.

    A run has at most one decision per invoice, so invoice counts are additive. Only users and
    auctions need distinct counts, and both are deduplicated at the finest grain before the cube.
    """
    dimensions = ["kind", "account_id", "outcome"]
    run_decisions = get_run_decisions(
        read_tables(spark, source), RunStore.for_run(spark, out, run), run
    )
    decisions = stage(
        run_decisions.select(*dimensions, "user_id", "invoice_id", "auction_id")
    )
    user_cube = (
        decisions.groupBy(*dimensions, "user_id")
        .agg(count("*").alias("decisions"), count("invoice_id").alias("invoices"))
        .cube(dimensions)
        .agg(
            F.sum("decisions").alias("decisions"),
            count_distinct("user_id").alias("users"),
            F.sum("invoices").alias("invoices"),
        )
    )
    auction_cube = (
        decisions.where(col("auction_id").isNotNull())
        .select(*dimensions, "auction_id")
        .distinct()
        .cube(dimensions)
        .agg(count_distinct("auction_id").alias("auctions"))
    )
    metrics = ("decisions", "users", "invoices", "auctions")
    combined = union_all([user_cube, auction_cube]).fillna(0, metrics)
    return combined.groupBy(dimensions).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
