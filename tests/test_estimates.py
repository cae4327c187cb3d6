"""Approximate aggregates stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from gavelpost.reports import estimates
from gavelpost.reports.estimates_sql import (
    EXACT_ACCOUNT_OVERLAP_SQL,
    EXACT_AUDIENCE_REACH_SQL,
)
from gavelpost.reports.receivables_sql import INVOICE_LEDGER_SQL
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import read_published
from tests.messy_tables import generate_messy_rows
from tests.support import assert_same_rows, make_tables, run_sql, values, write_tables


@pytest.mark.parametrize(
    "rows", [generate_messy_rows(seed=3), {}], ids=["messy", "empty"]
)
def test_small_audiences_are_counted_exactly(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, **rows)
    reach = estimates.approx_audience_reach(spark, data_dir).toArrow()
    assert_same_rows(reach, run_sql(EXACT_AUDIENCE_REACH_SQL, data_dir))
    overlap = estimates.approx_account_overlap(spark, data_dir).toArrow()
    assert_same_rows(overlap, run_sql(EXACT_ACCOUNT_OVERLAP_SQL, data_dir))


@pytest.fixture(scope="module")
def crowded(spark):
    """Return tables for two accounts with 100,000 bidders each and 40,000 in common."""
    tables = make_tables(spark, auction=[{"account_id": 1}, {"account_id": 2}])
    account_index = (col("id") >= 100_000).cast("bigint")
    registrations_df = spark.range(200_000).select(
        (account_index + 1).alias("auction_id"),
        (col("id") - account_index * 40_000).alias("user_id"),
        lit("2024-01-02").cast("timestamp_ntz").alias("registered_on"),
    )
    return tables.replace(auction_bidder=registrations_df)


def test_large_audience_reach_is_within_tolerance_and_ignores_duplicates(
    spark, crowded, out
):
    bidder_counts = values(
        estimates.approx_audience_reach(spark, crowded, out), "bidders"
    )
    assert bidder_counts == pytest.approx([100_000] * 4 + [160_000] * 2, rel=0.03)

    duplicated_df = crowded.auction_bidder.unionByName(
        crowded.auction_bidder
    ).repartition(5)
    reach_df = estimates.approx_audience_reach(
        spark, crowded.replace(auction_bidder=duplicated_df)
    )
    assert values(reach_df, "bidders") == bidder_counts

    sketches_df = read_published(StoragePath(spark, out) / "audience_summaries")
    assert (
        values(
            estimates.merge_reach_summaries(sketches_df.unionByName(sketches_df)),
            "bidders",
        )
        == bidder_counts
    )
    assert max(map(len, values(sketches_df, "sketch"))) < 129 * 1024


def test_large_audience_overlap_is_within_tolerance(spark, crowded):
    [(_, _, intersection_size, union_size)] = values(
        estimates.approx_account_overlap(spark, crowded)
    )
    assert [intersection_size, union_size] == pytest.approx(
        [40_000, 160_000], abs=0.03 * 160_000
    )


@pytest.mark.parametrize("messy", [False, True])
def test_quantiles_are_actual_balances_within_rank_tolerance(
    spark, sample_data, tmp_path, messy
):
    data_dir = (
        write_tables(tmp_path, **generate_messy_rows(seed=3))
        if messy
        else str(sample_data / "sf0.1")
    )
    balances_sql = f"""
        SELECT account_id, list(balance ORDER BY balance) FROM ({INVOICE_LEDGER_SQL})
        WHERE balance > 0 GROUP BY ROLLUP (account_id)
    """
    balances_by_account = dict(
        row.values() for row in run_sql(balances_sql, data_dir).to_pylist()
    )
    quantiles = values(estimates.approx_balance_quantiles(spark, data_dir))
    assert len(quantiles) == len(balances_by_account) * len(estimates.PERCENTILES)
    for account_id, pct, invoice_count, balance in quantiles:
        sorted_balances = balances_by_account[account_id]
        assert invoice_count == len(sorted_balances) and balance in sorted_balances
        assert (
            bisect_left(sorted_balances, balance) <= (pct + 1) / 100 * invoice_count + 1
        )
        assert (
            bisect_right(sorted_balances, balance)
            >= (pct - 1) / 100 * invoice_count - 1
        )
