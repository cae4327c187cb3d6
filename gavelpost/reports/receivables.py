"""Accounts receivable reports: outstanding balances by account, bidder and age."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    to_date,
    when,
)

from gavelpost.domain import DEFAULT_RUN_TIME
from gavelpost.functions import times
from gavelpost.functions.contacts import email_class
from gavelpost.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_SUM_TYPE,
    money_or_zero,
    sum_money,
)
from gavelpost.operators.changes import CHANGE_ORDER, is_delete, get_latest_by_key
from gavelpost.operators.deadlines import get_first_registrations
from gavelpost.operators.decisions import has_email
from gavelpost.operators.eligibility import (
    select_account_ids,
    active_rows,
    is_paid,
    is_pending,
)
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.operators.ledger import LEDGER_COLUMNS, gross_charges, unpaid_invoices
from gavelpost.operators.ordered import scan_in_order
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, Tables, read_tables

__all__ = [
    "invoice_ledger",
    "receivables_aging",
    "top_debtors",
    "debtor_email_reachability",
    "bidder_statement",
    "credit_allocation",
    "cash_discount_cost",
    "daily_receivables",
    "overdue_at_registration",
]

AGING_BUCKET_BOUNDS_DAYS = (30, 60, 90)

_CUSTOMER_KEY = ["account_id", "bidder_id"]


def invoice_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals for pending invoices of active bidders and accounts, regardless of balance."""
    return selection.build_pending_ledger(read_tables(spark, source)).select(
        *LEDGER_COLUMNS
    )


def receivables_aging(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate balances by account and aging bucket; band 'all' or a null account marks totals."""
    age_days = times.calendar_days_between("invoice_date", times.moment(now))
    # Pre-aggregate by debtor, because the cube expands every input row into four.
    per_debtor = (
        selection.debts(read_tables(spark, source))
        .groupBy(
            *_CUSTOMER_KEY,
            times.bucket_days(age_days, AGING_BUCKET_BOUNDS_DAYS).alias("band"),
        )
        .agg(
            count("*").alias("invoices"),
            F.sum("balance").alias("owed"),
            F.max("balance").alias("largest"),
        )
    )
    return (
        per_debtor.cube("account_id", "band")
        .agg(
            F.sum("invoices").alias("invoices"),
            count_distinct("bidder_id").alias("debtors"),
            sum_money("owed").alias("balance"),
            F.max("largest").alias("largest_balance"),
        )
        .fillna("all", ["band"])
    )


def top_debtors(spark: SparkSession, source: Source, top_n: int = 10) -> DataFrame:
    """Rank each account's top debtors by balance, with their share of its total receivables."""
    debtors = (
        selection.debts(read_tables(spark, source))
        .groupBy(*_CUSTOMER_KEY, has_email().alias("has_email"))
        .agg(
            sum_money("balance").alias("owed"),
            count("*").alias("invoices"),
            F.min("invoice_date").alias("oldest_invoice"),
        )
    )
    account_totals = debtors.groupBy("account_id").agg(F.sum("owed").alias("all_owed"))
    # Spark limits each partition to its top N rows per account before this window's shuffle.
    rank_window = Window.partitionBy("account_id").orderBy(desc("owed"), "bidder_id")
    metric_columns = ("owed", "invoices", "oldest_invoice", "share", "has_email")
    return (
        debtors.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(account_totals, "account_id")
        .withColumn(
            "share", col("owed").cast("double") / col("all_owed").cast("double")
        )
        .select("account_id", "place", "bidder_id", *metric_columns)
    )


def debtor_email_reachability(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each account's outstanding balances by the debtor's email deliverability."""
    return (
        selection.debts(read_tables(spark, source))
        .groupBy("account_id", email_class(col("email")).alias("email_class"))
        .agg(
            count_distinct("bidder_id").alias("debtors"),
            count("*").alias("invoices"),
            sum_money("balance").alias("balance"),
        )
    )


def bidder_statement(spark: SparkSession, source: Source) -> DataFrame:
    """List charges and payments per account and bidder, with a running balance.

    A payment with no date is posted on the invoice date and sorts after its charge.
    """
    charge = struct(
        lit("charge").alias("entry"),
        col("invoice_date").alias("posted_at"),
        col("total").alias("amount"),
    )
    payment = struct(
        lit("payment").alias("entry"),
        coalesce("paid_on", "invoice_date").alias("posted_at"),
        (-col("total_payment")).alias("amount"),
    )
    entries = (
        _get_dated_invoices(read_tables(spark, source))
        .select("invoice_id", *_CUSTOMER_KEY, inline(array(charge, payment)))
        .where((col("entry") == "charge") | (col("amount") != 0))
    )
    statement = scan_in_order(
        entries,
        by=_CUSTOMER_KEY,
        order=["posted_at", "invoice_id", "entry"],
        sums={"line_no": lit(1), "running_balance": col("amount")},
    )
    return statement.select(
        "invoice_id",
        "entry",
        *_CUSTOMER_KEY,
        "line_no",
        "posted_at",
        "amount",
        "running_balance",
    )


def credit_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Apply each bidder's overpayments to their open invoices in the same account, oldest first."""
    tables = read_tables(spark, source)
    ledger = selection.build_billed_ledger(tables)
    balance = col("balance")
    overpayments = (
        ledger.where(balance < 0)
        .groupBy(_CUSTOMER_KEY)
        .agg(F.sum(-balance).alias("credit"))
    )
    open_invoices = unpaid_invoices(ledger.where(is_pending(tables.codes))).select(
        "invoice_id",
        *_CUSTOMER_KEY,
        balance,
        "invoice_date",
        isnull("invoice_date").alias("undated"),
    )
    cumulative_debt = scan_in_order(
        lookup_join(open_invoices, overpayments, _CUSTOMER_KEY),
        by=_CUSTOMER_KEY,
        order=["undated", "invoice_date", "invoice_id"],
        sums={"debt_so_far": balance},
    )
    remaining = least(balance, greatest(col("debt_so_far") - col("credit"), lit(0)))
    return cumulative_debt.select(
        "invoice_id",
        *_CUSTOMER_KEY,
        balance,
        (balance - remaining).cast(AMOUNT_TYPE).alias("applied"),
        remaining.cast(AMOUNT_TYPE).alias("remaining"),
    )


def cash_discount_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly billings and cash discount cost per account.

    ``rounding_sensitive`` counts invoices whose total changes if the discount is rounded first.
    """
    discount = col("discount_amount")
    return (
        _get_dated_invoices(read_tables(spark, source))
        .groupBy("account_id", times.month_start("invoice_date").alias("invoice_month"))
        .agg(
            count("*").alias("invoices"),
            sum_money("total").alias("billed"),
            count_if(discount != 0).alias("discounted"),
            sum_money(discount).alias("discount_cost"),
            count_if(gross_charges() - discount != col("total")).alias(
                "rounding_sensitive"
            ),
        )
    )


def daily_receivables(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    days: int = 30,
) -> DataFrame:
    """Replay the change feed to compute end-of-day receivables for each active account.

    Each invoice version adds its balance on its effective day and subtracts it on the day it is
    superseded. The cost of aggregating these deltas does not depend on the number of days.
    """
    tables = read_tables(spark, source)
    unpaid_versions = selection.debts(
        tables.replace(invoice=_build_daily_invoice_versions(tables, now, days))
    )
    sign = col("sign")
    validity_events = stack(lit(2), "day", lit(1), "superseded", lit(-1))
    daily_deltas = (
        unpaid_versions.select(
            "account_id", "balance", validity_events.alias("day", "sign")
        )
        .groupBy("account_id", "day")
        .agg(
            F.sum(sign).alias("invoices"), F.sum(sign * col("balance")).alias("balance")
        )
    )
    date_spine = select_account_ids(active_rows(tables.accounts)).withColumn(
        "day", explode(sequence(lit(0), lit(days - 1)))
    )
    running_window = Window.partitionBy("account_id").orderBy("day")
    return date_spine.join(daily_deltas, ["account_id", "day"], "left").select(
        "account_id",
        date_add(to_date(times.moment(now)), "day").alias("as_of"),
        coalesce(F.sum("invoices").over(running_window), lit(0)).alias("invoices"),
        money_or_zero(F.sum("balance").over(running_window))
        .cast(AMOUNT_SUM_TYPE)
        .alias("balance"),
    )


def _build_daily_invoice_versions(
    tables: Tables, start: datetime, days: int
) -> DataFrame:
    """Build end-of-day invoice versions, valid from ``day`` until ``superseded`` (exclusive)."""
    day_offset = greatest(
        times.calendar_days_between(times.moment(start), "changed_on"), lit(0)
    )
    changes_in_range = tables.invoice_change.withColumn("day", day_offset).where(
        col("day") < days
    )
    next_change_day = lead("day").over(Window.partitionBy("invoice_id").orderBy("day"))
    changed_versions = (
        get_latest_by_key(changes_in_range, ["invoice_id", "day"], CHANGE_ORDER)
        .withColumn("superseded", next_change_day)
        .where(~is_delete())
    )
    first_changes = changes_in_range.groupBy("invoice_id").agg(
        F.min("day").alias("superseded")
    )
    initial_versions = (
        tables.invoice.withColumnRenamed("id", "invoice_id")
        .join(first_changes, "invoice_id", "left")
        .where(~col("superseded").eqNullSafe(0))
        .withColumn("day", lit(0))
    )
    return union_all([initial_versions, changed_versions])


def overdue_at_registration(
    spark: SparkSession, source: Source, term_days: int = 30
) -> DataFrame:
    """Find registrations made while the bidder had overdue invoices with any account.

    Invoice events and registrations are unioned into one timeline per bidder. A running sum adds
    each invoice when it becomes overdue and subtracts it when paid, which avoids a range join
    between registrations and invoices.
    """
    tables = read_tables(spark, source)
    codes = tables.codes
    overdue_from = times.add_days("invoice_date", term_days)
    ever_overdue = selection.build_billed_ledger(tables).where(
        overdue_from.isNotNull() & (is_pending(codes) | (col("paid_on") > overdue_from))
    )
    overdue_until = when(is_paid(codes), col("paid_on"))
    events = ever_overdue.select(
        col("bidder_id").alias("user_id"),
        coalesce("total", lit(0)).alias("total"),
        stack(lit(2), overdue_from, lit(1), overdue_until, lit(-1)).alias("at", "step"),
    ).where(col("at").isNotNull())
    deltas = events.groupBy("user_id", "at").agg(
        F.sum("step").alias("invoices"),
        sum_money(col("step") * col("total")).alias("total"),
    )
    debtors = ever_overdue.select(col("bidder_id").alias("user_id")).distinct()
    debtor_registrations = lookup_join(
        tables.auction_bidder, debtors, "user_id", "left_semi"
    )
    registrations = get_first_registrations(debtor_registrations).withColumnRenamed(
        "registered_on", "at"
    )

    # Deltas have a null auction_id, so they sort before registrations with the same timestamp.
    timeline = scan_in_order(
        union_all([deltas, registrations]),
        by=["user_id"],
        order=["at", "auction_id"],
        sums={"overdue_invoices": col("invoices"), "overdue_total": col("total")},
    )
    flagged = timeline.where(
        col("auction_id").isNotNull() & (col("overdue_invoices") > 0)
    )
    return flagged.select(
        "auction_id",
        "user_id",
        col("at").alias("registered_on"),
        "overdue_invoices",
        col("overdue_total").cast(AMOUNT_SUM_TYPE),
    )


def _get_dated_invoices(tables: Tables) -> DataFrame:
    """Return pending and paid invoices with a non-null date and total."""
    has_date_and_total = col("invoice_date").isNotNull() & col("total").isNotNull()
    return selection.build_billed_ledger(tables).where(has_date_and_total)
