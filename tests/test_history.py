"""Decision history ingests runs idempotently, in any order, and prunes files on bidder lookups."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql.functions import col, floor, lit

from gavelpost.cli import main
from gavelpost.functions.times import add_hours, moment
from gavelpost.jobs.history import read_bidder_timelines, open_history, update_history
from gavelpost.jobs.reminders import payment_reminders, scheduled_reminder_runs
from gavelpost.plans import selection
from gavelpost.plans.reminders import plan_gated_decisions
from gavelpost.storage.files import StoragePath
from gavelpost.storage.history import DecisionHistory
from gavelpost.storage.journal import Journal
from gavelpost.streaming.calendar import TickSchedule, stream_moving_window_reminders
from gavelpost.streaming.decisions import stream_payment_decisions
from tests.support import NOW, RUN, get_file_mtimes, make_df, hours, make_tables, values

DECISION_SCHEMA = """
    run_id string, run_at timestamp_ntz, kind string, user_id bigint, subject_id bigint,
    account_id bigint, outcome string
"""


def test_duplicate_out_of_order_and_retried_runs_produce_one_timeline(
    spark, out, monkeypatch
):
    def make_run_df(run_id, hour, kind, *decisions):
        rows = [
            (run_id, hours(hour), kind, 1, subject_id, 9, outcome)
            for subject_id, outcome in decisions
        ]
        return make_df(spark, rows, DECISION_SCHEMA)

    first_df = make_run_df("7", 0, "registration", (5, "queued"), (5, "queued"))
    same_timestamp_df = make_run_df(
        "007", 0, "registration", (5, "queued"), (4, "template_disabled")
    )
    skipped_df = make_run_df("8", 1, "pickup", (2, "template_disabled"))
    last_df = make_run_df("9", 2, "payment", (3, "queued")).union(
        make_run_df("9", 2, "pickup", (1, "queued"))
    )

    history = open_history(spark, out)
    history.add(last_df)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Journal, "claim", lambda *_: False)
        history.add(first_df)
    assert set(values(history.read(), "run_id")) == {"9"}
    for decisions_df in (
        first_df.union(last_df),
        same_timestamp_df.union(skipped_df),
        first_df,
    ):
        history.add(decisions_df)
    assert values(
        read_bidder_timelines(spark, out, [1, 2]).drop("user_id", "account_id")
    ) == [
        (hours(0), "registration", 4, "template_disabled", 1, 1, None),
        (hours(0), "registration", 5, "queued", 3, 2, None),
        (hours(1), "pickup", 2, "template_disabled", 1, 3, hours(0)),
        (hours(2), "payment", 3, "queued", 1, 4, hours(0)),
        (hours(2), "pickup", 1, "queued", 1, 5, hours(0)),
    ]


def test_only_skewed_bidders_use_sliced_scan_and_both_paths_match(
    spark, out, monkeypatch
):
    outcomes = (
        "queued",
        "missing_email",
        "queued",
        "template_disabled",
        "missing_email",
    )
    rows = [
        (str(n % 4), hours(n % 4), "payment", user_id, n % 3, 9, outcomes[n % 5])
        for user_id, row_count in ((1, 70), (2, 5))
        for n in range(row_count)
    ]
    open_history(spark, out).add(make_df(spark, rows, DECISION_SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(
            "gavelpost.jobs.history.scan_in_order", Mock(side_effect=AssertionError)
        )
        single_shuffle_df = read_bidder_timelines(spark, out)
    monkeypatch.setattr("gavelpost.jobs.history._BUSY_ROWS", 10)
    sliced_df = read_bidder_timelines(spark, out)
    assert sliced_df.dtypes == single_shuffle_df.dtypes and values(sliced_df) == values(
        single_shuffle_df
    )


def test_daily_runs_select_debts_once_and_evaluate_gating_each_day(
    spark, out, monkeypatch
):
    cursor = {"kind": "payment", "last_run": hours(-1), "script_interval_hours": 24}
    verdicts = []

    def record_payment_verdicts(tables, store, run):
        verdicts.extend(values(plan_gated_decisions(tables, "payment", run), "verdict"))

    monkeypatch.setattr("gavelpost.jobs.reminders.run_cycle", record_payment_verdicts)
    monkeypatch.setattr(selection, "debts", Mock(wraps=selection.debts))
    tables = make_tables(spark, invoice=[{}], reminder_state=[cursor])
    scheduled_reminder_runs(spark, tables, RUN, out, days=2)
    assert verdicts == ["cooling", "pass"] and selection.debts.call_count == 1


def test_bidder_lookup_reads_few_files_across_a_thousand_runs(spark, out):
    def make_runs_df(start, end):
        run_number = floor(col("id") / 20)
        return spark.range(20 * start, 20 * end).select(
            run_number.cast("string").alias("run_id"),
            add_hours(moment(NOW), run_number).alias("run_at"),
            lit("payment").alias("kind"),
            (col("id") % 500).alias("user_id"),
            col("id").alias("subject_id"),
            lit(1).cast("long").alias("account_id"),
            lit("queued").alias("outcome"),
        )

    history = DecisionHistory(StoragePath(spark, out), rows_per_file=800)
    for start, end in [
        (0, 994),
        *((run_number, run_number + 1) for run_number in range(994, 1000)),
    ]:
        history.add(make_runs_df(start, end))
    assert 25 < len(history.read().inputFiles()) <= 28
    for user_ids in ([490], make_df(spark, [(490,)], "user_id int")):
        result_df = history.read(user_ids)
        assert values(result_df, "subject_id") == list(range(490, 20_000, 500))
        assert len(result_df.inputFiles()) <= 3

    file_path = result_df.inputFiles()[0].removeprefix("file://")
    bloom_filter_chunks = duckdb.sql(
        f"FROM parquet_metadata('{file_path}') WHERE bloom_filter_offset IS NOT NULL"
    )
    assert bloom_filter_chunks.select("path_in_schema").fetchall() == [("user_id",)]


def test_cli_ingests_new_cycles_without_modifying_audit_logs(spark, out, tmp_path):
    payment_reminders(spark, make_tables(spark, invoice=[{}, {}]), RUN, out)
    audit_mtimes = get_file_mtimes(Path(out, "audit"))
    for save_path in (str(tmp_path / "first"), str(tmp_path / "again")):
        assert (
            main(["history", "1", "--update", "--out", out, "--save", save_path]) == 0
        )
        timeline_df = spark.read.parquet(save_path)
        assert values(timeline_df, "run_at", "subject_id", "decisions") == [
            (NOW, 1, 1),
            (NOW, 2, 1),
        ]
    assert get_file_mtimes(Path(out, "audit")) == audit_mtimes


def test_batch_cycles_and_streams_share_one_timeline(spark, deliver, out):
    tables = make_tables(spark, invoice=[{}], auction=[{"start_date_gmt": hours(29)}])
    payment_reminders(spark, tables, RUN, out)
    feed = deliver("invoice", {"id": 2})
    stream_payment_decisions(spark, tables, replace(RUN, now=hours(2)), out, feed)
    update_history(spark, out)
    deliver("auction_bidder", {}, {})
    stream_moving_window_reminders(
        spark, tables, RUN, out, feed, TickSchedule(NOW, hours(5))
    )
    for _ in range(2):
        update_history(spark, out)
    assert values(
        read_bidder_timelines(spark, out, [1]).drop("user_id", "account_id", "outcome")
    ) == [
        (NOW, "payment", 1, 1, 1, None),
        (hours(2), "payment", 2, 1, 2, NOW),
        (hours(5), "registration", 1, 2, 3, hours(2)),
    ]
