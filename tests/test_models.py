"""Tests for model accuracy on holdout data, target leakage, and messy or empty training data."""

import math
import random
from collections import defaultdict
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from gavelpost import read_tables
from gavelpost.functions.times import moment
from gavelpost.models import forecasts
from gavelpost.models.quality import compute_ranking_metrics, load_metrics
from gavelpost.models.recommendations import HALF_LIFE_DAYS, auction_recommendations
from gavelpost.models.segments import FEATURE_COLUMNS, bidder_segments
from gavelpost.models.uplift import reminder_uplift
from gavelpost.session import run_concurrently
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import require_latest_version
from tests.messy_tables import generate_messy_rows
from tests.support import days, make_df, make_tables, run_sql, values, write_tables

OUTCOME_SQL_BY_MODEL = {
    "late_payment_risk": """
        SELECT id AS invoice_id, invoice_date AS time, NOT coalesce(
            invoice_status_id = 2 AND paid_on <= invoice_date + INTERVAL 30 DAY, false) AS happened
        FROM invoice WHERE invoice_status_id IN (1, 2)
    """,
    "uncollected_lot_risk": """
        SELECT id AS invoice_id, paid_on AS time, id IN (
            SELECT invoice_id FROM invoice_item WHERE active AND lot_item_id NOT IN (
                SELECT lot_item_id FROM auction_lot_item WHERE lot_status_id = 3)) AS happened
        FROM invoice WHERE invoice_status_id = 2
    """,
    "purchase_propensity": """
        SELECT DISTINCT b.auction_id, user_id, start_date_gmt AS time, i.id IS NOT NULL AS happened
        FROM auction_bidder b JOIN auction a ON a.id = b.auction_id
        LEFT JOIN invoice i ON i.auction_id = a.id AND bidder_id = user_id
            AND invoice_status_id IN (1, 2)
    """,
}


@pytest.fixture(scope="module")
def large_sample(sample_data):
    return str(sample_data / "sf0.1")


@pytest.mark.parametrize(
    ("name", "least_area"),
    [
        ("late_payment_risk", 0.72),
        ("uncollected_lot_risk", 0.62),
        ("purchase_propensity", 0.72),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, large_sample, out, name, least_area
):
    predictions = (
        getattr(forecasts, name)(spark, large_sample, out=out).toArrow().to_pandas()
    )
    labels = run_sql(
        f"FROM ({OUTCOME_SQL_BY_MODEL[name]}) WHERE time >= '2023-10-01'", large_sample
    ).to_pandas()
    joined = labels.merge(predictions)
    assert len(joined) == len(labels) == len(predictions)

    holdout = joined[joined.time < "2023-12-16"]
    ranks = holdout[predictions.columns[-1]].rank()
    num_positives = holdout.happened.sum()
    auc = (ranks[holdout.happened].mean() - (num_positives + 1) / 2) / (
        len(holdout) - num_positives
    )
    assert auc >= least_area
    metrics = load_metrics(StoragePath(spark, out) / name)
    assert metrics == {
        "rows": len(holdout),
        "area_under_roc": pytest.approx(auc, abs=0.001),
    }


def test_days_to_pay_estimate_beats_median_baseline(spark, large_sample, out):
    predictions = (
        forecasts.days_to_pay_estimate(spark, large_sample, out=out)
        .toArrow()
        .to_pandas()
    )
    delays_sql = """
        SELECT id AS invoice_id, paid_on, epoch(paid_on - invoice_date) / 86400 AS delay
        FROM invoice WHERE invoice_status_id = 2 AND delay >= 0
    """
    paid = run_sql(delays_sql, large_sample).to_pandas()
    holdout = paid.merge(predictions)
    median_delay = paid.delay[paid.paid_on < "2023-10-01"].median()
    mae = (holdout.delay - holdout.expected_days).abs().mean()
    assert mae <= 0.85 * (holdout.delay - median_delay).abs().mean()
    metrics = load_metrics(StoragePath(spark, out) / "days_to_pay_estimate")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


@pytest.mark.parametrize(
    "job", [forecasts.late_payment_risk, forecasts.days_to_pay_estimate]
)
def test_forecasts_have_no_target_leakage_from_scored_invoices(spark, sample_data, job):
    tables = read_tables(spark, str(sample_data / "sf0.001"))
    is_scored = col("invoice_date") >= moment(datetime(2023, 10, 1))
    unpaid_values = {"invoice_status_id": 1, "paid_on": None, "total_payment": None}
    should_mask = is_scored & (col("invoice_status_id") == 2)
    masked_columns = {
        name: when(should_mask, value).otherwise(col(name))
        for name, value in unpaid_values.items()
    }
    original_scores, masked_scores = (
        [row[-1] for row in values(job(spark, tables.replace(invoice=invoices_df)))]
        for invoices_df in (tables.invoice, tables.invoice.withColumns(masked_columns))
    )
    assert original_scores == pytest.approx(masked_scores)


@pytest.mark.parametrize(
    "rows", [generate_messy_rows(seed=4), {}], ids=["messy", "empty"]
)
def test_model_outputs_are_finite_on_messy_or_empty_input(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, **rows)
    jobs = [getattr(forecasts, name) for name in forecasts.__all__]
    jobs += [bidder_segments, auction_recommendations, reminder_uplift]
    for scored_df in run_concurrently(
        spark, [partial(job, spark, data_dir) for job in jobs]
    ):
        result = scored_df.collect()
        assert bool(result) == bool(rows)
        assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in result)


def test_late_payer_has_higher_risk_than_unseen_or_on_time_bidder(spark):
    late = {"bidder_id": 1, "invoice_date": days(-200)}
    on_time = late | {"bidder_id": 3, "invoice_status_id": 2, "paid_on": days(-170)}
    new_invoices = [
        {"bidder_id": bidder_id, "bid_total": None} for bidder_id in (1, 2, 3)
    ]
    tables = make_tables(spark, invoice=[late, on_time] * 20 + new_invoices)
    risks = [risk for *_, risk in values(forecasts.late_payment_risk(spark, tables))]
    assert risks[0] > 0.8 and risks[1] == pytest.approx(0.5) and risks[2] < 0.2


def test_time_split_derives_cutoffs_from_end_date():
    split = forecasts.TimeSplit.ending(
        datetime(2024, 1, 15), scored_months=3, waiting_months=1
    )
    assert split.learn_before == datetime(2023, 9, 1)
    assert split.score_from == datetime(2023, 10, 1)
    assert split.assess_before == datetime(2023, 12, 16)


def test_risk_defaults_to_one_half_without_training_data(spark):
    tables = make_tables(spark, invoice=[{}, {"bid_total": None}])
    assert values(forecasts.late_payment_risk(spark, tables), "risk") == pytest.approx(
        [0.5, 0.5]
    )


def test_segments_have_low_inertia_and_model_is_saved(spark, large_sample, out):
    bidders = bidder_segments(spark, large_sample, out=out).toArrow().to_pandas()
    log_features = np.log1p(bidders[list(FEATURE_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(bidders.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == bidders.segment).mean() >= 0.97
    assert (
        squared_distances[bidders.index, bidders.segment].sum()
        <= 0.33 * (scaled_features**2).sum().sum()
    )
    model_dir = (
        require_latest_version(StoragePath(spark, out) / "bidder_segments") / "model"
    )
    assert len(PipelineModel.load(model_dir.path).stages[-1].clusterCenters()) == 6


@pytest.mark.parametrize("bidders", [0, 1])
def test_segment_model_is_saved_with_fewer_than_two_bidders(spark, out, bidders):
    tables = make_tables(spark, invoice=[{"bid_total": -5}] * bidders)
    segments_df = bidder_segments(spark, tables, out=out)
    assert values(segments_df) == [(1, 1, 1, 0, 10, 0)] * bidders
    assert (
        require_latest_version(StoragePath(spark, out) / "bidder_segments") / "model"
    ).exists()


def test_auc_distinguishes_near_zero_predictions(spark):
    rows = [(1e-7, 0), (2e-7, 1), (3e-7, 0), (3e-7, 1), (4e-7, 1)]
    metrics = compute_ranking_metrics(
        make_df(spark, rows, "prediction double, label int")
    )
    assert metrics == {"rows": 5, "area_under_roc": 4.5 / 6}


def test_recommendations_beat_popularity_baseline(spark, large_sample, out):
    recommendations = (
        auction_recommendations(spark, large_sample, out=out).toArrow().to_pandas()
    )
    holdout_sql = """
        SELECT DISTINCT user_id, auction_id FROM auction_bidder WHERE registered_on >= '2024-01-08'
    """
    hits = len(recommendations.merge(run_sql(holdout_sql, large_sample).to_pandas()))
    metrics = load_metrics(
        StoragePath(spark, out) / "auction_recommendations" / "model"
    )
    assert metrics["hits"] == hits > 1.2 * metrics["popularity_hits"]


def test_recommendations_match_brute_force_scoring(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    history_sql = """
        SELECT user_id, auction_id, 0 AS platform, account_id, coalesce(category, '') AS category,
            coalesce(auction_status_id IN (1, 2), false) AS is_open, min(registered_on) AS time
        FROM auction_bidder JOIN auction ON id = auction_id
        WHERE registered_on < '2024-01-08' GROUP BY ALL
    """
    history = run_sql(history_sql, data_dir).to_pandas()
    half_lives = (datetime(2024, 1, 8) - history.time) / pd.Timedelta(
        days=HALF_LIFE_DAYS
    )
    open_registrations = history.assign(weight=0.5**half_lives)[history.is_open]
    registered_pairs = set(zip(history.user_id, history.auction_id))
    scores = defaultdict(lambda: defaultdict(float))
    for group_col in ("platform", "account_id", "category"):
        decayed_counts = open_registrations.groupby(
            [group_col, "auction_id"]
        ).weight.sum()
        popularity = (
            decayed_counts / (decayed_counts.groupby(group_col).transform("sum") + 1)
        ).reset_index()
        affinity = (
            history.groupby("user_id")[group_col]
            .value_counts(normalize=True)
            .reset_index()
        )
        for row in affinity.merge(popularity).itertuples():
            if (row.user_id, row.auction_id) not in registered_pairs:
                user_scores = scores[row.user_id]
                user_scores[row.auction_id] = max(
                    user_scores[row.auction_id], row.proportion * row.weight
                )

    expected = [
        score
        for user in sorted(scores)
        for score in sorted(scores[user].values())[:-4:-1]
    ]
    actual = values(auction_recommendations(spark, data_dir, places=3))
    assert [score for *_, score in actual] == pytest.approx(expected, abs=1e-8)
    assert registered_pairs.isdisjoint(
        (user_id, auction_id) for user_id, _, auction_id, _ in actual
    )


def test_uplift_identifies_segments_that_respond_to_reminders(spark):
    """In this synthetic history, reminders affect only one-time buyers with an email address."""
    rng = random.Random(5)
    first_day = -120
    num_one_time_buyers = 3000
    interval_days_by_account = {1: 2, 2: 6, 3: 2}
    outcomes = defaultdict(list)

    def simulate_invoice(account_id, bidder_id, lift):
        issue_day = rng.randint(first_day, -10)
        row = {
            "account_id": account_id,
            "bidder_id": bidder_id,
            "invoice_date": days(issue_day),
        }
        for day in range(issue_day, 0):
            is_reminder_day = day % interval_days_by_account[account_id] == 0
            is_paid = rng.random() < 0.04 + lift * is_reminder_day
            if account_id == 1:
                outcomes[lift, is_reminder_day].append(is_paid)
            if is_paid:
                return row | {"invoice_status_id": 2, "paid_on": days(day + 0.5)}
        return row

    buyers = range(1, num_one_time_buyers + 1)
    tables = make_tables(
        spark,
        accounts=[{} for _ in interval_days_by_account],
        auction_parameters=[
            {"payment_frequency_hours": 24 * n}
            for n in interval_days_by_account.values()
        ],
        reminder_run=[
            {"kind": "payment", "run_at": days(day)} for day in range(first_day, 0)
        ],
        users=[{} if buyer % 5 else {"email": None} for buyer in buyers] + [{}],
        invoice=[
            simulate_invoice(1 + buyer % 2, buyer, 0.2 if buyer % 5 else 0)
            for buyer in buyers
        ]
        + [
            simulate_invoice(2 + n % 2, num_one_time_buyers + 1, 0) for n in range(1000)
        ],
    )
    results = {
        (row.account_id, row.segment): row
        for row in reminder_uplift(spark, tables).collect()
    }
    responsive = results[2, "one_time"]
    unresponsive = results[3, "regular"]
    # Account 2's uplift is estimated from the effect of account 1's frequency on the same segment.
    treated_diff, control_diff = (
        np.mean(outcomes[n, True]) - np.mean(outcomes[n, False]) for n in (0.2, 0)
    )
    assert responsive.uplift == pytest.approx(treated_diff - control_diff)
    assert abs(responsive.uplift - 0.2) < 3 * responsive.uplift_error < 0.04
    assert responsive.daily_pay_rate == pytest.approx(0.04, abs=0.005)
    assert (responsive.frequency_hours, responsive.best_frequency_hours) == (144, 48)
    assert (unresponsive.frequency_hours, unresponsive.best_frequency_hours) == (48, 48)
    advice = [row.advice for row in (results[1, "one_time"], responsive, unresponsive)]
    assert advice == ["keep", "change", "no_evidence"]
    assert responsive.days_saved > 10 and unresponsive.days_saved == 0
