"""Reports on time to payment and on the payment job runs that occur while invoices are open."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    product,
    stack,
    when,
)

from gavelpost.domain import DEFAULT_RUN_TIME, PAYMENT
from gavelpost.functions import times
from gavelpost.operators.joins import union_all
from gavelpost.operators.ordered import scan_in_order
from gavelpost.operators.timetable import LogIntervalIndex
from gavelpost.plans import selection
from gavelpost.plans.payment_history import (
    get_open_invoice_intervals,
    replay_frequency_gate,
    get_payment_runs,
)
from gavelpost.sources.tables import Source, read_tables

__all__ = ["payment_survival_curve", "payment_runs_until_paid", "frequency_gate_replay"]


def payment_survival_curve(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate, per account, the share of invoices still unpaid after each number of days.

    Uses the Kaplan-Meier estimator, with pending invoices right-censored at ``now``.
    """
    duration = times.calendar_days_between("invoice_date", _open_interval_end(now))
    duration_counts = (
        get_open_invoice_intervals(read_tables(spark, source))
        .where(duration >= 0)
        .groupBy("account_id", duration.alias("duration_days"))
        .agg(count("*").alias("ended"), count_if("is_paid").alias("paid"))
    )
    account_window = Window.partitionBy("account_id")
    at_risk = F.sum("ended").over(account_window.orderBy(desc("duration_days")))
    unpaid_share = product(1 - col("paid") / col("at_risk")).over(
        account_window.orderBy("duration_days")
    )
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .where(col("paid") > 0)
        .select(
            "account_id",
            "duration_days",
            "at_risk",
            "paid",
            unpaid_share.alias("unpaid_share"),
        )
    )


def payment_runs_until_paid(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the payment job runs that occurred while each invoice was open.

    The count is the difference between two positions in the run log, which avoids a range join.
    """
    tables = read_tables(spark, source)
    run_index = LogIntervalIndex(selection.get_past_runs(tables, PAYMENT), "run_at")
    intervals = (
        get_open_invoice_intervals(tables)
        .transform(run_index.locate, col("invoice_date"), "opening")
        .transform(run_index.locate, _open_interval_end(now), "closing")
    )
    run_count = greatest(col("closing.earlier") - col("opening.earlier"), lit(0))
    last_run_at = when(run_count > 0, col("closing.previous"))
    return intervals.select(
        "invoice_id",
        "account_id",
        "is_paid",
        run_count.alias("runs"),
        when(run_count > 0, col("opening.next")).alias("first_run_at"),
        last_run_at.alias("last_run_at"),
        times.whole_hours_between(last_run_at, col("paid_on")).alias(
            "hours_to_payment"
        ),
    )


def frequency_gate_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the logged payment runs using each account's frequency setting.

    Returns the runs that would have passed the gate, with the number of invoices open at each.
    """
    tables = read_tables(spark, source)
    runs = get_payment_runs(tables)

    # Each invoice adds 1 at the first run on or after its date, and subtracts 1 at the first run
    # on or after payment.
    intervals = get_open_invoice_intervals(tables).where(
        ~col("is_paid") | (col("paid_on") > col("invoice_date"))
    )
    boundary_events = stack(lit(2), "invoice_date", lit(1), "paid_on", lit(-1))
    deltas = (
        intervals.select("account_id", boundary_events.alias("at", "step"))
        .dropna()
        .transform(LogIntervalIndex(runs, "run_at").locate, col("at"), "call")
        .groupBy("account_id", col("call.next").alias("run_at"))
        .agg(F.sum("step").alias("step"))
        .dropna()
    )
    is_gate_pass = col("run_id").isNotNull()
    timeline = scan_in_order(
        union_all([deltas, replay_frequency_gate(tables, runs)]),
        by=["account_id"],
        order=["run_at", "run_id"],
        sums={
            "pass_no": is_gate_pass.cast("int"),
            "open_invoices": coalesce("step", lit(0)),
        },
    )
    return timeline.where(is_gate_pass).select(
        "account_id", "run_id", col("pass_no").cast("int"), "run_at", "open_invoices"
    )


def _open_interval_end(now: datetime) -> Column:
    return coalesce("paid_on", times.moment(now))
