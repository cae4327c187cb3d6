"""Estimate payment reminder uplift by bidder segment and recommend a reminder frequency.

There is no send log, so each account's reminder days are reconstructed by replaying the call log
at its configured frequency. Uplift is a difference-in-differences estimate: the difference in
payment rate between reminder days and other days for bidders who receive the emails (treatment),
minus the same difference for those who do not (control). This controls for other effects that
coincide with reminder days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    rank,
    sequence,
    sqrt,
    stack,
    try_divide,
    when,
)

from gavelpost.domain import DEFAULT_RUN, PAYMENT, QUEUED, Run
from gavelpost.functions.times import HOURS_PER_DAY, day_number, moment
from gavelpost.operators.decisions import outcome, with_template
from gavelpost.operators.eligibility import is_active_user, with_user_state
from gavelpost.operators.ordered import add_row_numbers
from gavelpost.plans import payment_history
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.scratch import resolve_output_folder, stage
from gavelpost.storage.versions import publish

__all__ = ["reminder_uplift"]

OCCASIONAL_BUYER_MAX_INVOICES = 5

# Confidence interval half-width, in standard errors. Only uplift beyond this margin is acted on.
_CONFIDENCE_Z_SCORE = 2.0
_COHORT_KEY = ["account_id", "segment", "reached"]


def reminder_uplift(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    message_cost_days: float = 0.1,
) -> DataFrame:
    """Recommend a reminder frequency for each account that sends payment reminders.

    Among the frequencies in use on the platform, the best minimises the expected time to payment
    for the account's mix of bidders, with a penalty of ``message_cost_days`` per message. A change
    is recommended only if the candidate wins using the lower confidence bound of its uplift against
    the upper bound for the current frequency. ``advice`` is then 'change'; otherwise it is 'keep'
    if the current frequency has a significant positive effect, and 'no_evidence' if not.

    Returns one row per account and bidder segment. ``daily_pay_rate`` is the probability of payment
    on a day without a reminder, and ``uplift`` is the increase from a reminder at the best
    frequency. ``days_saved`` is the gain per invoice compared with sending no reminders. Uplift
    estimates for all segments and frequencies are saved as ``reminder_uplift``.
    """
    tables = read_tables(spark, source)
    frequencies = payment_history.get_payment_frequencies(tables)
    invoices = _assign_invoice_cohorts(tables, run).join(
        frequencies, "account_id", "left_semi"
    )
    exposure = _aggregate_exposure(
        _build_daily_risk_sets(invoices, run.now), _get_reminder_days(tables)
    )
    cohorts = stage(exposure.join(frequencies, "account_id"))
    uplifts = publish(
        _estimate_uplift(cohorts), resolve_output_folder(spark, out) / "reminder_uplift"
    )
    return _recommend_frequencies(cohorts, uplifts, message_cost_days)


def _assign_invoice_cohorts(tables: Tables, run: Run) -> DataFrame:
    """Add the bidder's ``segment`` as of each invoice and the ``reached`` treatment flag."""
    intervals = payment_history.get_open_invoice_intervals(tables)
    numbered = add_row_numbers(
        intervals, ["bidder_id"], ["invoice_date", "invoice_id"], "bought"
    )
    segment = (
        when(col("bought") == 1, "one_time")
        .when(col("bought") <= OCCASIONAL_BUYER_MAX_INVOICES, "occasional")
        .otherwise("regular")
    )
    return (
        with_user_state(
            numbered.withColumn("segment", segment), tables.users, "bidder_id"
        )
        .transform(with_template, tables.accounts, run.template_key(PAYMENT))
        .withColumn("reached", is_active_user(tables.codes) & (outcome() == QUEUED))
    )


def _build_daily_risk_sets(invoices: DataFrame, now: datetime) -> DataFrame:
    """Count invoices ``issued``, ``at_risk`` (still open) and ``paid`` per cohort and ``day``."""
    issue_day, payment_day, today = map(
        day_number, ("invoice_date", "paid_on", moment(now))
    )
    events = stack(lit(2), issue_day, lit(False), payment_day, lit(True))
    is_payment = col("is_payment")
    day = col("day")
    daily_event_counts = (
        invoices.where(payment_day.isNull() | (payment_day >= issue_day))
        .select(*_COHORT_KEY, events.alias("day", "is_payment"))
        .where(day < today)
        .groupBy(*_COHORT_KEY, day)
        .agg(count_if(~is_payment).alias("issued"), count_if(is_payment).alias("paid"))
    )
    cohort_window = Window.partitionBy(_COHORT_KEY).orderBy(day)
    day_ranges = daily_event_counts.withColumns(
        {
            "left_open": F.sum(col("issued") - col("paid")).over(cohort_window),
            "days": sequence(day, coalesce(lead(day).over(cohort_window), today) - 1),
        }
    )
    is_event_day = (col("each_day") == day).cast("int")
    return day_ranges.withColumn("each_day", explode("days")).select(
        *_COHORT_KEY,
        col("each_day").alias("day"),
        (is_event_day * col("issued")).alias("issued"),
        (col("left_open") + is_event_day * col("paid")).alias("at_risk"),
        (is_event_day * col("paid")).alias("paid"),
    )


def _get_reminder_days(tables: Tables) -> DataFrame:
    passed_runs = payment_history.replay_frequency_gate(
        tables, payment_history.get_payment_runs(tables)
    )
    return passed_runs.select(
        "account_id", day_number("run_at").alias("day")
    ).distinct()


def _aggregate_exposure(risk_sets: DataFrame, reminder_days: DataFrame) -> DataFrame:
    """Sum invoice-days and payments per cohort, overall and on the account's reminder days."""
    flagged_days = reminder_days.withColumn("is_on", lit(1))
    is_reminder_day = coalesce("is_on", lit(0))
    return (
        risk_sets.join(flagged_days, ["account_id", "day"], "left")
        .groupBy(_COHORT_KEY)
        .agg(
            F.sum("issued").alias("invoices"),
            F.sum("at_risk").cast("double").alias("days"),
            F.sum("paid").alias("payments"),
            F.sum(is_reminder_day * col("at_risk")).alias("days_on"),
            F.sum(is_reminder_day * col("paid")).alias("payments_on"),
        )
    )


def _estimate_uplift(cohorts: DataFrame) -> DataFrame:
    """Estimate ``uplift`` and its standard error per segment and frequency; null without data.

    Rate differences are computed within each cohort and pooled with Mantel-Haenszel weights, so
    differences in baseline payment rate between accounts do not confound the estimate.
    """
    days_on = col("days_on")
    days_off = col("days") - col("days_on")
    rate_on = try_divide("payments_on", days_on)
    rate_off = try_divide(col("payments") - col("payments_on"), days_off)
    variance = _smoothed_rate_variance(rate_on, days_on) + _smoothed_rate_variance(
        rate_off, days_off
    )
    weight = days_on * days_off / col("days")
    differences = cohorts.groupBy("segment", "frequency", "reached").agg(
        try_divide(F.sum(weight * (rate_on - rate_off)), F.sum(weight)).alias(
            "difference"
        ),
        try_divide(F.sum(weight**2 * variance), F.sum(weight) ** 2).alias("variance"),
    )
    treatment_diff = F.max(when(col("reached"), col("difference")))
    control_diff = coalesce(F.max(when(~col("reached"), col("difference"))), lit(0.0))
    return differences.groupBy("segment", "frequency").agg(
        (treatment_diff - control_diff).alias("uplift"),
        when(treatment_diff.isNotNull(), sqrt(F.sum("variance"))).alias("uplift_error"),
    )


def _smoothed_rate_variance(rate: Column, trials: Column) -> Column:
    """Return a rate's variance, with Laplace smoothing to avoid overconfidence in small samples."""
    smoothed = (rate * trials + 1) / (trials + 2)
    return smoothed * (1 - smoothed) / (trials + 2)


def _recommend_frequencies(
    cohorts: DataFrame, uplifts: DataFrame, message_cost_days: float
) -> DataFrame:
    uplift_lower = greatest(
        col("uplift") - _CONFIDENCE_Z_SCORE * col("uplift_error"), lit(0.0)
    )
    incremental_payments = when(
        col("reached"), uplift_lower * col("days_on")
    ).otherwise(0)
    reached_invoices = when(col("reached"), col("invoices")).otherwise(0)
    # Add a 0.5 pseudo-count so a segment with no payments has a finite expected time to payment.
    baseline_payments = (
        greatest(F.sum(col("payments") - incremental_payments), lit(0.0)) + 0.5
    )
    segments = (
        cohorts.join(uplifts, ["segment", "frequency"])
        .groupBy("account_id", "segment", col("frequency").alias("frequency_hours"))
        .agg(
            F.sum("invoices").alias("invoices"),
            (F.sum(reached_invoices) / F.sum("invoices")).alias("reached_share"),
            (baseline_payments / (F.sum("days") + 1)).alias("daily_pay_rate"),
        )
    )
    is_current = col("frequency") == col("frequency_hours")
    # If the current frequency has no estimate, use the maximum possible uplift as its upper bound.
    uplift_upper = coalesce(
        col("uplift") + _CONFIDENCE_Z_SCORE * col("uplift_error"), lit(1.0)
    )
    assumed_uplift = when(is_current, greatest(uplift_upper, lit(0.0))).otherwise(
        uplift_lower
    )
    days_saved, messages = _estimate_frequency_effects(assumed_uplift)
    cost = col("invoices") * (message_cost_days * messages - days_saved)
    days_saved_lower, _ = _estimate_frequency_effects(uplift_lower)
    candidate_window = Window.partitionBy("account_id", "frequency")
    cost_rank_window = Window.partitionBy("account_id").orderBy(
        "account_cost", ~is_current, desc("frequency")
    )
    is_effective = F.max(days_saved_lower).over(candidate_window) > 0
    advice = (
        when(~is_current, "change").when(is_effective, "keep").otherwise("no_evidence")
    )
    return (
        segments.withColumn("in_use", uplifts.agg(collect_set("frequency")).scalar())
        .withColumn("frequency", explode("in_use"))
        .join(uplifts, ["segment", "frequency"], "left")
        .withColumns(
            {"account_cost": F.sum(cost).over(candidate_window), "advice": advice}
        )
        .withColumn("choice", rank().over(cost_rank_window))
        .where(col("choice") == 1)
        .select(
            *segments.columns,
            col("frequency").alias("best_frequency_hours"),
            "advice",
            "uplift",
            "uplift_error",
            days_saved_lower.alias("days_saved"),
        )
    )


def _estimate_frequency_effects(uplift: Column) -> tuple[Column, Column]:
    """Return the expected days saved and messages sent per invoice at each ``frequency``."""
    messages_per_day = HOURS_PER_DAY / col("frequency")
    baseline_rate = col("daily_pay_rate")
    reached_share = col("reached_share")
    treated_rate = baseline_rate + uplift * least(messages_per_day, lit(1.0))
    return (
        reached_share * (1 / baseline_rate - 1 / treated_rate),
        reached_share * messages_per_day / treated_rate,
    )
