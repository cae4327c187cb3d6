"""Test that streams restart without losing or duplicating output and handle late-arriving rows."""

import inspect
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gavelpost import Tables
from gavelpost.catalog import all_queries
from gavelpost.sources.schemas import SourceError
from gavelpost.storage.batches import AppendTable
from gavelpost.storage.files import StoragePath
from gavelpost.storage.runs import OUTBOX, RunStore
from gavelpost.streaming import catalogue, decisions, invoices, registrations
from gavelpost.streaming.calendar import TRIAL_CLOCK
from gavelpost.streaming.feeds import IN_PLACE, FeedConfig, StreamJob
from tests.messy_tables import generate_messy_rows
from tests.support import (
    RUN,
    make_arrow_table,
    assert_same_rows,
    get_file_mtimes,
    hours,
    make_tables,
    run_sql,
    get_reference_sql,
    values,
    write_tables,
)

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}

# Streaming source tables for each query. Queries not listed here stream only auction_bidder.
STREAM_TABLES_BY_QUERY = {
    "stream_first_lot_close": ["auction_lot_item"],
    "stream_payment_decisions": ["invoice"],
    "stream_pickup_decisions": ["invoice_item"],
    # Line items are looked up in the static invoice table, so that table must stay complete.
    "stream_early_arrivals": ["invoice_item", "auction_bidder"],
    "stream_invoice_balances": ["invoice_change"],
    "stream_reminder_cooldown": ["invoice_change"],
    "stream_registration_invoice_match": ["auction_bidder", "invoice"],
}


def start(name, spark, source, out, feed=FeedConfig()):
    params = inspect.signature(STREAMING_QUERIES[name]).parameters
    time_kwargs = {
        key: value
        for key, value in (("run", RUN), ("clock", TRIAL_CLOCK))
        if key in params
    }
    feed = replace(feed, state_partitions=2)
    return STREAMING_QUERIES[name](
        spark, source, out=str(out), feed=feed, **time_kwargs
    )


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Return the source directory and a future of each stream's result after crash recovery.

    Each stream is backfilled from most of its rows and crashes at the worst point: after a batch is
    written but before the checkpoint commits it. It then restarts with the remaining rows in a feed.
    """
    rows = generate_messy_rows(seed=2)
    source_dir = write_tables(tmp_path_factory.mktemp("tables"), **rows)
    output_root = tmp_path_factory.mktemp("outputs")
    crashed_paths = set()
    original_run = StreamJob.run

    def run_with_one_crash(job, rows, handle, *args, **kwargs):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1 and job.folder.path not in crashed_paths:
                crashed_paths.add(job.folder.path)
                raise ConnectionError("simulated crash")

        original_run(job, rows, handle_then_crash, *args, **kwargs)

    def crash_and_resume(name):
        query_dir = output_root / name
        stream_tables = STREAM_TABLES_BY_QUERY.get(name, ["auction_bidder"])
        backfill_dir = write_tables(
            query_dir, **rows | {table: rows[table][:-60] for table in stream_tables}
        )
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            start(name, spark, backfill_dir, query_dir / "out")
        for table in stream_tables:
            (query_dir / table).mkdir()
            pq.write_table(
                make_arrow_table(table, rows[table])[-60:],
                query_dir / table / "rest.parquet",
            )
        return start(
            name, spark, backfill_dir, query_dir / "out", FeedConfig(str(query_dir))
        ).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(StreamJob, "run", run_with_one_crash)
        return source_dir, {
            name: pool.submit(crash_and_resume, name) for name in STREAMING_QUERIES
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_matches_reference_sql_after_crash_recovery(resumed, name):
    source_dir, futures = resumed
    assert_same_rows(
        futures[name].result(),
        run_sql(get_reference_sql(STREAMING_QUERIES[name]), source_dir),
    )


def test_every_stream_splits_single_file_table_into_multiple_batches(
    spark, sample_data, tmp_path
):
    def count_batches(name):
        start(name, spark, str(sample_data / "sf0.001"), tmp_path / name)
        return len(list((tmp_path / name).glob("*/checkpoint/commits/[0-9]*")))

    with ThreadPoolExecutor(max_workers=4) as pool:
        batch_counts = dict(
            zip(STREAMING_QUERIES, pool.map(count_batches, STREAMING_QUERIES))
        )
    assert min(batch_counts.values()) >= 3, batch_counts


def collect_batch_sizes(spark, tables, out, feed):
    job = StreamJob(spark, tables, str(out), feed, "counting", [])
    sizes = []
    job.run(
        job.read("auction_bidder"), lambda batch_df, _: sizes.append(batch_df.count())
    )
    return sizes


def test_larger_table_increases_batch_count_not_batch_size(spark, tmp_path):
    def replay_rows(num_rows):
        id_exprs = "xxhash64(id) AS auction_id", "xxhash64(-id) AS user_id"
        null_timestamp_expr = "CAST(NULL AS timestamp_ntz) AS registered_on"
        df = spark.range(num_rows, numPartitions=1).selectExpr(
            *id_exprs, null_timestamp_expr
        )
        tables = make_tables(spark).replace(auction_bidder=df)
        return collect_batch_sizes(
            spark, tables, tmp_path / str(num_rows), FeedConfig(bytes_per_batch=100_000)
        )

    small_sizes = replay_rows(20_000)
    large_sizes = replay_rows(60_000)
    assert (sum(small_sizes), sum(large_sizes)) == (20_000, 60_000) and len(
        large_sizes
    ) > 2 * len(small_sizes)
    assert max(small_sizes + large_sizes) * 16 <= 100_000


def test_backlog_is_processed_in_bounded_batches(spark, deliver, out):
    for _ in range(3):
        feed = replace(deliver("auction_bidder", {}, {}), bytes_per_batch=1)
    assert collect_batch_sizes(spark, make_tables(spark), out, feed) == [2, 2, 2]


def test_restart_without_new_rows_is_idempotent(spark, deliver, out):
    tables = make_tables(spark, auction=[{}])
    feed = deliver("auction_bidder", {}, {})
    decisions.stream_registration_decisions(spark, tables, RUN, out, feed)
    outbox_mtimes = get_file_mtimes(Path(out, "outbox"))
    decisions.stream_registration_decisions(spark, tables, RUN, out, feed)
    assert get_file_mtimes(Path(out, "outbox")) == outbox_mtimes
    assert values(RunStore(spark, out).read(OUTBOX), "priority") == ["low", "low"]


def test_stream_with_trigger_interval_keeps_running(spark, deliver, out):
    store = RunStore(spark, out)
    tables = make_tables(spark)
    feed = replace(deliver("invoice", {"id": 1}), every="1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            decisions.stream_payment_decisions, spark, tables, RUN, out, feed
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            deliver("invoice", {"id": 2})
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "invoice_id") == [1, 2]
    assert len(set(values(store.read(OUTBOX), "run_id"))) == 2


def test_partitioned_table_is_replayed_in_place_in_batches(
    spark, tmp_path, deliver, out
):
    base_tables = make_tables(spark, invoice=[{}] * 6)
    writer = base_tables.invoice.write.option("maxRecordsPerFile", 1).partitionBy(
        "account_id"
    )
    writer.parquet(str(tmp_path / "invoice.parquet"))
    lookup_tables = {
        name: base_tables[name] for name in ("accounts", "auction_parameters", "users")
    }
    tables = Tables(spark, str(tmp_path), lookup_tables)
    two_file_bytes = 2 * max(file.stat().st_size for file in tmp_path.rglob("part-*"))
    feed = FeedConfig(bytes_per_batch=two_file_bytes, replay=IN_PLACE, replay_batches=1)
    assert (
        decisions.stream_payment_decisions(spark, tables, RUN, out, feed).count() == 6
    )
    assert len(set(values(RunStore(spark, out).read(OUTBOX), "run_id"))) == 3
    assert not Path(out, "payment_stream", "replay").exists()

    live_df = decisions.stream_payment_decisions(
        spark, base_tables, RUN, out, deliver("invoice", {"id": 7})
    )
    assert values(live_df, "invoice_id") == list(range(1, 8))


def test_missing_column_fails_stream_before_any_write(spark, out):
    tables = make_tables(spark, invoice=[{}])
    for name, column in (("users", "email"), ("invoice", "tax")):
        invalid_tables = tables.replace(**{name: tables[name].drop(column)})
        with pytest.raises(SourceError, match=f"{column} should be .* but is missing"):
            decisions.stream_payment_decisions(spark, invalid_tables, RUN, out)
    assert not Path(out).exists()


def test_invoice_decisions_are_deduplicated_across_restarts(spark, deliver, out):
    paid_invoice = {"invoice_status_id": 2}
    tables = make_tables(
        spark,
        invoice=[paid_invoice, paid_invoice],
        lot_item=[{}],
        auction_lot_item=[{}],
    )
    for line_items in ([{}], [{}, {"invoice_id": 2}]):
        feed = deliver("invoice_item", *line_items)
        decisions_df = decisions.stream_pickup_decisions(spark, tables, RUN, out, feed)
    assert values(decisions_df, "invoice_id") == [1, 2]


def test_first_lot_close_uses_custom_lot_end_expression(spark):
    tables = make_tables(
        spark, auction=[{"auction_type": "timed"}], auction_lot_item=[{}, {}]
    )
    staggered_end_expr = "timestampadd(HOUR, id, start_date_gmt)"
    close_times_df = catalogue.stream_first_lot_close(
        spark, tables, lot_end=staggered_end_expr
    )
    assert values(close_times_df, "first_close", "last_close") == [
        (hours(13), hours(14))
    ]


def test_late_row_merges_two_bursts(spark, deliver, out):
    def ingest_and_get_bursts(*events):
        rows = (
            {"registered_on": hours(hour), "auction_id": auction_id}
            for hour, auction_id in events
        )
        feed = deliver("auction_bidder", *rows)
        bursts_df = registrations.stream_registration_bursts(
            spark, make_tables(spark), out, feed
        )
        return values(bursts_df.drop("user_id"))

    early_burst = (hours(-9), hours(-9), 1, 1)
    assert ingest_and_get_bursts((-9, 1), (0, 1), (1, 2)) == [
        early_burst,
        (hours(0), hours(0), 1, 1),
        (hours(1), hours(1), 1, 1),
    ]
    assert ingest_and_get_bursts((0.5, 1)) == [early_burst, (hours(0), hours(1), 3, 2)]


def test_late_row_rewrites_only_adjacent_bursts(spark, deliver, out):
    def ingest_and_get_bursts(*hour_offsets):
        feed = deliver(
            "auction_bidder", *({"registered_on": hours(hour)} for hour in hour_offsets)
        )
        bursts_df = registrations.stream_registration_bursts(
            spark, make_tables(spark), out, feed
        )
        return values(bursts_df, "first_at", "last_at", "registrations")

    def count_written_rows():
        files = Path(out, "registration_bursts", "table").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    later_bursts = [(hours(hour), hours(hour), 1) for hour in range(2, 50)]
    ingest_and_get_bursts(-0.25, *range(2, 50))
    initial_count = count_written_rows()
    assert ingest_and_get_bursts(0.25) == [
        (hours(-0.25), hours(0.25), 2),
        *later_bursts,
    ]
    assert count_written_rows() == initial_count + 2
    # This row is also adjacent to the superseded burst, whose registration must not be double-counted.
    assert ingest_and_get_bursts(-0.75) == [
        (hours(-0.75), hours(0.25), 3),
        *later_bursts,
    ]


def test_late_rows_read_only_week_partitions_of_adjacent_bursts(spark, deliver, out):
    def ingest_and_get_bursts(*hour_offsets):
        feed = deliver(
            "auction_bidder", *({"registered_on": hours(hour)} for hour in hour_offsets)
        )
        bursts_df = registrations.stream_registration_bursts(
            spark, make_tables(spark), out, feed
        )
        return values(bursts_df, "registrations")

    assert ingest_and_get_bursts(0, 400, 800) == [1, 1, 1]
    _, middle_week_file, _ = sorted(
        Path(out, "registration_bursts", "registrations").rglob("*.parquet")
    )
    middle_week_file.write_text(
        "Made up for the test: not Parquet, so reading this file fails."
    )
    assert ingest_and_get_bursts(0.25, 800.25) == [1, 2, 2]


def test_bursts_handle_duplicates_week_boundaries_and_nulls(spark, deliver, out):
    def ingest_and_get_bursts(*rows):
        feed = deliver("auction_bidder", *rows)
        bursts_df = registrations.stream_registration_bursts(
            spark, make_tables(spark), out, feed
        )
        return values(bursts_df)

    def make_row(hour, **columns):
        return {"registered_on": hours(hour), **columns}

    # Week partitions start on Thursdays; one boundary falls 72 hours after the default clock.
    assert ingest_and_get_bursts({"registered_on": None}) == []
    ingest_and_get_bursts(
        make_row(71.5),
        make_row(71.5),
        make_row(72, auction_id=2),
        make_row(0, auction_id=None),
    )
    assert ingest_and_get_bursts(
        make_row(71), make_row(9, user_id=None), *[make_row(20, user_id=None)] * 2
    ) == [
        (None, hours(9), hours(9), 1, 1),
        (1, hours(0), hours(0), 1, 1),
        (1, hours(71), hours(72), 4, 2),
    ]


def test_late_change_recomputes_cooldown_for_subsequent_changes(spark, deliver, out):
    def ingest_and_get_accepted_ids(*hour_offsets):
        feed = deliver(
            "invoice_change",
            *({"change_id": t, "changed_on": hours(t)} for t in hour_offsets),
        )
        accepted_df = invoices.stream_reminder_cooldown(
            spark, make_tables(spark), out, feed
        )
        return values(accepted_df, "change_id")

    assert ingest_and_get_accepted_ids(0, 50, 70, 80, 94) == [0, 50, 80]
    assert ingest_and_get_accepted_ids(23, 46) == [0, 46, 70, 94]


def test_late_rows_update_hourly_counts_and_invalid_rows_are_quarantined(
    spark, deliver, out
):
    tables = make_tables(spark, auction=[{}])
    for rows in ([{}, {"auction_id": 9}], [{"user_id": 9}, {"registered_on": None}]):
        feed = deliver("auction_bidder", *rows)
        counts_df = registrations.stream_hourly_registrations(spark, tables, out, feed)
    assert values(counts_df, "registrations", "eligible", "reachable") == [(2, 1, 1)]

    quarantine_path = StoragePath(spark, out) / "hourly_registrations" / "set_aside"
    quarantine_df = AppendTable(quarantine_path, registrations.QUARANTINE_SCHEMA).read()
    assert values(quarantine_df, "auction_id", "reason") == [
        (1, "no_time"),
        (9, "no_auction"),
    ]
