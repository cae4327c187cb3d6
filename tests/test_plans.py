"""Tests that the physical plans scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, when

from gavelpost import read_tables
from gavelpost.domain import DEFAULT_RUN, KINDS, PAYMENT, REGISTRATION
from gavelpost.jobs.backfill import due_auctions_backfill
from gavelpost.operators.changes import get_latest_changes
from gavelpost.operators.joins import lookup_join
from gavelpost.plans.reminders import plan_decisions
from gavelpost.reports.receivables import top_debtors

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    """Load the sample tables with a low broadcast threshold.

    The account tables fit under the threshold; tables that grow with data volume do not.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return read_tables(session, str(sample_data / "sf0.1"))


@pytest.mark.parametrize("kind", KINDS)
def test_jobs_use_equi_joins_and_avoid_shuffling_large_tables_by_account(
    tables, plan_of, kind
):
    plan = plan_of(plan_decisions(tables, kind, DEFAULT_RUN))
    assert not UNSCALABLE_OPERATORS.search(plan)
    assert "SortMergeJoin [account_id" not in plan


def test_payment_job_pushes_down_filters_and_prunes_note_column(tables, plan_of):
    plan = plan_of(plan_decisions(tables, PAYMENT, DEFAULT_RUN))
    assert (
        "EqualTo(invoice_status_id,1)" in plan
        and "EqualNullSafe(user_status_id,1)" in plan
    )
    assert "note" not in plan


def test_registrations_are_filtered_by_due_auctions_before_shuffle(tables, plan_of):
    plan = plan_of(plan_decisions(tables, REGISTRATION, DEFAULT_RUN))
    assert plan.count("SortMergeJoin") == 1 and "BroadcastHashJoin [_id" in plan


def test_backfill_avoids_nested_loop_join(tables, plan_of):
    assert not UNSCALABLE_OPERATORS.search(
        plan_of(due_auctions_backfill(tables.spark, tables))
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(tables, plan_of):
    for df in (
        top_debtors(tables.spark, tables),
        get_latest_changes(tables.invoice_change),
    ):
        assert re.search("WindowGroupLimit .*Partial", plan_of(df))


def test_lookup_join_splits_skewed_partition_unlike_builtin_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    join_key = when(col("id") % 10 == 0, col("id")).otherwise(1).alias("key")
    skewed_df = session.range(100_000, numPartitions=8).select("id", join_key)
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        joined_df.collect()
        return "skew=true" in plan_of(joined_df)

    assert uses_skew_join(
        lookup_join(skewed_df, counts_df, "key")
    ) and not uses_skew_join(skewed_df.join(counts_df, "key"))
