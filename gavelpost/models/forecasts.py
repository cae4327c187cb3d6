"""Forecasts of late payment risk, days to pay, uncollected lot risk and purchase propensity.

Each job trains on historical rows, saves its model under the job name in the output folder, scores
recent rows with the reloaded model, and reports metrics for the rows whose outcome is known.
To avoid target leakage, no feature of a scored row depends on the outcome of any scored row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    percentile_approx,
    when,
)

from gavelpost.domain import DEFAULT_RUN_TIME
from gavelpost.functions.times import add_days, days_between, moment
from gavelpost.models.quality import (
    compute_error_metrics,
    compute_ranking_metrics,
    save_metrics,
)
from gavelpost.models.regression import LINEAR, LOGISTIC, ModelSpec, predict, train
from gavelpost.operators.eligibility import active_rows, filter_billed_invoices, is_paid
from gavelpost.operators.fulfilment import get_uncollected_invoice_ids
from gavelpost.operators.joins import lookup_join
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.files import StoragePath
from gavelpost.storage.scratch import resolve_output_folder, stage

__all__ = [
    "late_payment_risk",
    "days_to_pay_estimate",
    "uncollected_lot_risk",
    "purchase_propensity",
]

SCORED_MONTHS = 3
PAYMENT_TERM_DAYS = 30
TIME_TO_SETTLE = timedelta(days=PAYMENT_TERM_DAYS)


@dataclass(frozen=True)
class TimeSplit:
    """Time cutoffs for training rows, scored rows, and scored rows old enough to evaluate."""

    learn_before: datetime
    score_from: datetime
    assess_before: datetime

    @classmethod
    def ending(
        cls, now: datetime, scored_months: int, waiting_months: int = 0
    ) -> TimeSplit:
        """Build a split that scores the current month and the previous ``scored_months``.

        Older rows are used for training. ``waiting_months`` leaves a gap between the training and
        scoring periods, for outcomes that take time to observe.
        """

        def month_start(months_ago: int) -> datetime:
            year, month = divmod(now.year * 12 + now.month - 1 - months_ago, 12)
            return datetime(year, month + 1, 1)

        training_cutoff = month_start(scored_months + waiting_months)
        return cls(training_cutoff, month_start(scored_months), now - TIME_TO_SETTLE)


_CUSTOMER = ("account_id", "bidder_id")
_AMOUNT_FEATURES = ("log_bid", "no_bid")

LATENESS = ModelSpec(LOGISTIC, _AMOUNT_FEATURES, _CUSTOMER)
DELAY = ModelSpec(LINEAR, _AMOUNT_FEATURES, _CUSTOMER)
COLLECTION = ModelSpec(
    LOGISTIC, (*_AMOUNT_FEATURES, "log_lines", "no_lines", "log_delay"), _CUSTOMER
)
PURCHASE = ModelSpec(
    LOGISTIC, ("log_listings", "log_bidders"), ("account_id", "user_id")
)


def late_payment_risk(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
    scored_months: int = SCORED_MONTHS,
) -> DataFrame:
    """Estimate the probability that each new invoice is not paid within the payment term."""
    tables = read_tables(spark, source)
    split = TimeSplit.ending(now, scored_months, waiting_months=1)
    due_date = add_days("invoice_date", PAYMENT_TERM_DAYS)
    paid_on_time = is_paid(tables.codes) & (col("paid_on") <= due_date)
    invoices = _build_invoice_features(tables).withColumn(
        "label", _as_indicator(~paid_on_time.eqNullSafe(True))
    )
    model_path = resolve_output_folder(spark, out) / "late_payment_risk"
    scored = _run_classifier(
        LATENESS, invoices, ["invoice_id"], "invoice_date", split, model_path
    )
    return scored.select("invoice_id", *_CUSTOMER, col("prediction").alias("risk"))


def days_to_pay_estimate(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
    scored_months: int = SCORED_MONTHS,
) -> DataFrame:
    """Estimate the number of days each new invoice will take to be paid.

    The model is trained on the log of the delay, so it predicts the typical delay and is not
    skewed by a few very late payments.
    """
    tables = read_tables(spark, source)
    split = TimeSplit.ending(now, scored_months)
    model_path = resolve_output_folder(spark, out) / "days_to_pay_estimate"
    days_to_pay = days_between(col("invoice_date"), col("paid_on"))
    delay = col("delay")
    invoices = _build_invoice_features(tables).withColumn(
        "delay", when(is_paid(tables.codes) & (days_to_pay >= 0), days_to_pay)
    )
    training_invoices = invoices.where(
        delay.isNotNull() & (col("paid_on") < moment(split.learn_before))
    )
    train(DELAY, training_invoices.withColumn("label", log1p(delay)), model_path)

    new_invoices = invoices.where(col("invoice_date") >= moment(split.score_from))
    expected_days = greatest(expm1("prediction"), lit(0.0))
    scored = predict(DELAY, new_invoices, model_path)
    median_delay = training_invoices.agg(percentile_approx(delay, 0.5)).scalar()
    save_metrics(
        model_path,
        compute_error_metrics(scored, delay, expected_days, guess=median_delay),
    )
    return scored.select(
        "invoice_id", "account_id", expected_days.alias("expected_days")
    )


def uncollected_lot_risk(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
    scored_months: int = SCORED_MONTHS,
) -> DataFrame:
    """Estimate the probability that each newly paid invoice leaves a lot uncollected."""
    tables = read_tables(spark, source)
    split = TimeSplit.ending(now, scored_months)
    line_counts = active_rows(tables.invoice_item).groupBy("invoice_id").count()
    uncollected_ids = get_uncollected_invoice_ids(
        tables.invoice_item, tables.auction_lot_item, tables.codes
    )
    invoices = (
        _build_invoice_features(tables)
        .where(is_paid(tables.codes))
        .join(line_counts, "invoice_id", "left")
        .join(
            uncollected_ids.withColumn("uncollected", lit(True)), "invoice_id", "left"
        )
        .withColumns(
            {
                "label": _as_indicator(isnotnull("uncollected")),
                "log_lines": _safe_log(col("count")),
                "no_lines": _as_indicator(isnull("count")),
                "log_delay": _safe_log(
                    days_between(col("invoice_date"), col("paid_on"))
                ),
            }
        )
    )
    model_path = resolve_output_folder(spark, out) / "uncollected_lot_risk"
    scored = _run_classifier(
        COLLECTION, invoices, ["invoice_id"], "paid_on", split, model_path
    )
    return scored.select("invoice_id", *_CUSTOMER, col("prediction").alias("risk"))


def purchase_propensity(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
    scored_months: int = SCORED_MONTHS,
) -> DataFrame:
    """Estimate the probability that each bidder registered for a new auction buys in it."""
    tables = read_tables(spark, source)
    split = TimeSplit.ending(now, scored_months)
    join_keys = ["auction_id", "user_id"]
    registrations = tables.auction_bidder.select(join_keys).distinct()
    bidder_counts = registrations.groupBy("auction_id").agg(count("*").alias("bidders"))
    listing_counts = tables.auction_lot_item.groupBy("auction_id").agg(
        count("*").alias("listings")
    )
    auctions = (
        tables.auction.withColumnRenamed("id", "auction_id")
        .join(bidder_counts, "auction_id")
        .join(listing_counts, "auction_id", "left")
        .withColumn("log_bidders", _safe_log(col("bidders")))
        .withColumn("log_listings", _safe_log(col("listings")))
    )
    billed_invoices = filter_billed_invoices(
        tables.invoice, tables.codes
    ).withColumnRenamed("bidder_id", "user_id")
    labels = registrations.join(
        billed_invoices.groupBy(join_keys).count(), join_keys, "left"
    ).select(*join_keys, _as_indicator(isnotnull("count")).alias("label"))
    examples = lookup_join(labels, auctions, "auction_id")
    model_path = resolve_output_folder(spark, out) / "purchase_propensity"
    scored = _run_classifier(
        PURCHASE, examples, ["auction_id"], "start_date_gmt", split, model_path
    )
    return scored.select(*join_keys, col("prediction").alias("propensity"))


def _run_classifier(
    spec: ModelSpec,
    rows: DataFrame,
    ids: list[str],
    time_col: str,
    split: TimeSplit,
    model_path: StoragePath,
) -> DataFrame:
    """Split rows on ``time_col``, train a classifier, save its metrics and return the scored rows."""
    rows = stage(rows.select(*ids, *spec.entities, *spec.features, time_col, "label"))
    train(spec, rows.where(col(time_col) < moment(split.learn_before)), model_path)
    scored = predict(
        spec, rows.where(col(time_col) >= moment(split.score_from)), model_path
    )
    evaluation_rows = scored.where(col(time_col) < moment(split.assess_before))
    save_metrics(model_path, compute_ranking_metrics(evaluation_rows))
    return scored


def _build_invoice_features(tables: Tables) -> DataFrame:
    """Return pending and paid invoices with features derived from the bid total."""
    return filter_billed_invoices(tables.invoice, tables.codes).withColumns(
        {
            "log_bid": _safe_log(col("bid_total")),
            "no_bid": _as_indicator(isnull("bid_total")),
        }
    )


def _safe_log(value: Column) -> Column:
    """Return ``log1p(value)``, treating null and negative values as zero to keep it finite."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def _as_indicator(condition: Column) -> Column:
    return condition.cast("double")
