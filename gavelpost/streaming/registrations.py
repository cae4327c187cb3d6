"""Streaming jobs over the registration feed that accept arbitrarily late data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    sequence,
    when,
)

from gavelpost.functions.times import (
    add_days,
    add_minutes,
    day_number,
    hour_start,
    whole_hours_between,
)
from gavelpost.operators.decisions import has_email
from gavelpost.operators.eligibility import (
    filter_billed_invoices,
    filter_eligible_bidders,
)
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.operators.sessions import sessionise
from gavelpost.plans import selection
from gavelpost.session import run_concurrently
from gavelpost.sources.schemas import SPECS
from gavelpost.sources.tables import Source, Tables
from gavelpost.storage.batches import AppendTable, KeyedTable
from gavelpost.storage.scratch import stage, stage_and_count
from gavelpost.streaming.feeds import (
    FeedConfig,
    StreamJob,
    get_daily_time_ranges,
    deduplicate_stream,
    get_time_range,
)

__all__ = [
    "stream_registration_dedup",
    "stream_hourly_registrations",
    "stream_registration_bursts",
    "stream_registration_invoice_match",
]

REGISTRATION_SCHEMA = SPECS["auction_bidder"].ddl
PAIR_SCHEMA = "auction_id bigint, user_id bigint, account_id bigint"
HOURLY_SCHEMA = """
    account_id bigint, hour_start timestamp_ntz, registrations bigint, eligible bigint,
    reachable bigint
"""
QUARANTINE_SCHEMA = f"{REGISTRATION_SCHEMA}, reason string"
BURST_SCHEMA = """
    user_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, registrations bigint,
    auctions bigint
"""
PURCHASE_SCHEMA = """
    invoice_id bigint, auction_id bigint, user_id bigint, account_id bigint,
    invoice_date timestamp_ntz
"""
MATCH_SCHEMA = """
    invoice_id bigint, registered_on timestamp_ntz, auction_id bigint, user_id bigint,
    account_id bigint, hours_between bigint
"""

_REGISTRATION_KEYS = ["auction_id", "user_id"]


def stream_registration_dedup(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Deduplicate registrations by auction and user, no matter how late a duplicate arrives."""
    job = StreamJob(
        spark, source, out, feed, "clean_registrations", ["auction"], stateful=True
    )
    deduplicated_table = AppendTable(job.folder / "table", PAIR_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        auction_accounts_df = selection.get_auction_accounts(job.tables_of(batch_id))
        deduplicated_table.append(
            batch_id, lookup_join(batch_df, auction_accounts_df, "auction_id", "left")
        )

    job.run(
        deduplicate_stream(job.read("auction_bidder"), _REGISTRATION_KEYS),
        process_batch,
        mode="update",
    )
    return deduplicated_table.read()


def stream_hourly_registrations(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Count total, eligible and email-reachable registrations per account and hour.

    Each batch adds its counts to the stored totals, so late rows update earlier hours. Rows with
    no timestamp or an unknown auction are quarantined in ``set_aside``.
    """
    job = StreamJob(
        spark, source, out, feed, "hourly_registrations", ["auction", "users"]
    )
    group_keys = ["account_id", "hour_start"]
    metric_cols = ("registrations", "eligible", "reachable")
    hourly_table = KeyedTable(
        job.folder / "table", HOURLY_SCHEMA, group_keys, "hour_start"
    )
    quarantine_table = AppendTable(job.folder / "set_aside", QUARANTINE_SCHEMA)
    reason = when(isnull("registered_on"), "no_time").when(
        isnull("account_id"), "no_auction"
    )

    def upsert_hourly_counts(
        valid_df: DataFrame, tables: Tables, batch_id: int
    ) -> None:
        bidders_df = filter_eligible_bidders(tables.users, tables.codes).select(
            col("id").alias("user_id"), has_email().alias("has_email")
        )
        counts_df = stage(
            lookup_join(valid_df, bidders_df, "user_id", "left")
            .groupBy("account_id", hour_start("registered_on").alias("hour_start"))
            .agg(
                F.count("*").alias("registrations"),
                F.count("has_email").alias("eligible"),
                count_if("has_email").alias("reachable"),
            )
        )
        affected_range = get_time_range(counts_df, "hour_start", "hour_start")
        previous_df = hourly_table.read(
            batch_id - 1, affected_range, within=counts_df.select(group_keys)
        )
        sums = (F.sum(name).alias(name) for name in metric_cols)
        hourly_table.upsert(
            batch_id, counts_df.unionByName(previous_df).groupBy(group_keys).agg(*sums)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = job.tables_of(batch_id)
        auction_accounts_df = selection.get_auction_accounts(tables)
        enriched_df = lookup_join(
            batch_df, auction_accounts_df, "auction_id", "left"
        ).withColumn("reason", reason)
        write_counts = partial(
            upsert_hourly_counts, enriched_df.where(isnull("reason")), tables, batch_id
        )
        write_quarantine = partial(
            quarantine_table.append, batch_id, enriched_df.where(isnotnull("reason"))
        )
        run_concurrently(spark, [write_counts, write_quarantine])

    job.run(job.read("auction_bidder"), process_batch)
    return hourly_table.read()


def stream_registration_bursts(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionise each bidder's registrations into bursts, split by gaps over ``gap_minutes``.

    A late row may extend a stored burst or merge two. Each batch is therefore sessionised together
    with the registrations of nearby bursts, which are then replaced. Other bursts are unchanged.
    """
    job = StreamJob(spark, source, out, feed, "registration_bursts", static=[])
    bursts_table = KeyedTable(
        job.folder / "table", BURST_SCHEMA, ["user_id", "last_at"], "last_at"
    )
    registrations_table = AppendTable(
        job.folder / "registrations", REGISTRATION_SCHEMA, "registered_on"
    )

    def find_candidate_bursts(
        incoming_df: DataFrame, batch_id: int
    ) -> DataFrame | None:
        """Return one row per stored burst and batch ``day`` within its gap, or None if empty."""
        if batch_id == 0:
            return None
        by_day = incoming_df.groupBy(day_number("registered_on").alias("day"))
        days_df = stage(by_day.agg(F.min("registered_on").alias("earliest")))
        lookback_start = add_minutes("earliest", -gap_minutes)
        recent_df = bursts_table.versions(
            batch_id - 1, get_time_range(days_df, lookback_start)
        )
        candidates_df, count = stage_and_count(
            _filter_to_matching_days(
                _explode_burst_days(recent_df, gap_minutes), days_df
            )
        )
        return candidates_df if count else None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.where(isnotnull("registered_on"))
        registrations_table.append(batch_id, incoming_df)
        events_df, reopened_df = incoming_df, None
        if (candidates_df := find_candidate_bursts(incoming_df, batch_id)) is not None:
            reopened_df = stage(
                _find_reopened_bursts(candidates_df, incoming_df, gap_minutes)
            )
            history_df = registrations_table.read_spans(
                batch_id - 1, get_daily_time_ranges(reopened_df, "first_at", "last_at")
            )
            events_df = incoming_df.unionByName(
                stage(_get_registrations_in_bursts(history_df, reopened_df))
            )
        sessions_df = sessionise(
            events_df, "user_id", "registered_on", "auction_id", gap_minutes
        )
        bursts_df = sessions_df.withColumnsRenamed(
            {"rows": "registrations", "subjects": "auctions"}
        )
        bursts_table.upsert(batch_id, bursts_df, removed=reopened_df)

    job.run(job.read("auction_bidder"), process_batch)
    return bursts_table.read()


def _explode_burst_days(bursts_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Explode each burst into one row per ``day`` of its time range, padded by the gap."""
    start, end = _get_padded_bounds(gap_minutes)
    return bursts_df.select(
        "user_id", "first_at", "last_at", _explode_days(start, end).alias("day")
    )


def _get_padded_bounds(gap_minutes: int) -> tuple[Column, Column]:
    return add_minutes("first_at", -gap_minutes), add_minutes("last_at", gap_minutes)


def _find_reopened_bursts(
    burst_days_df: DataFrame, incoming_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return bursts whose padded range overlaps the daily time range of their bidder's new rows.

    The input may include superseded bursts. Bursts only grow, so each superseded burst is contained
    in a current one, and the current one is always reopened with it.
    """
    start, end = _get_padded_bounds(gap_minutes)
    with_day_df = incoming_df.withColumn("day", day_number("registered_on"))
    daily_ranges_df = (
        _filter_to_matching_days(with_day_df, burst_days_df)
        .groupBy("user_id", "day")
        .agg(
            F.min("registered_on").alias("earliest"),
            F.max("registered_on").alias("latest"),
        )
    )
    return (
        burst_days_df.join(daily_ranges_df, ["user_id", "day"])
        .where((col("earliest") <= end) & (col("latest") >= start))
        .groupBy("user_id", "last_at")
        .agg(F.min("first_at").alias("first_at"))
    )


def _get_registrations_in_bursts(
    registrations_df: DataFrame, bursts_df: DataFrame
) -> DataFrame:
    """Return the registrations that fall within one of their bidder's bursts."""
    burst_days_df = bursts_df.withColumn(
        "day", _explode_days("first_at", "last_at")
    ).alias("burst")
    candidates_df = _filter_to_matching_days(
        registrations_df.withColumn("day", day_number("registered_on")), burst_days_df
    )
    key_conditions = [
        col(f"row.{name}") == col(f"burst.{name}") for name in ("user_id", "day")
    ]
    is_in_burst = col("registered_on").between(col("first_at"), col("last_at"))
    return (
        candidates_df.alias("row")
        .join(burst_days_df, [*key_conditions, is_in_burst], "left_semi")
        .drop("day")
    )


def _explode_days(start_col: Column | str, end_col: Column | str) -> Column:
    return explode(sequence(day_number(start_col), day_number(end_col)))


def _filter_to_matching_days(rows: DataFrame, days_df: DataFrame) -> DataFrame:
    """Semi-join on ``day`` to prune rows before a shuffle. Distinct days are safe to broadcast."""
    return rows.join(broadcast(days_df.select("day").distinct()), "day", "left_semi")


def stream_registration_invoice_match(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
    within_days: int = 30,
) -> DataFrame:
    """Join incoming invoices to their registrations from the preceding ``within_days`` days.

    Either side may arrive first, with any delay, and exact duplicate registrations match only once.
    Without a watermark, Spark's stream-stream join would keep both tables in its state store
    indefinitely, so they are stored as Parquet and each batch reads only the weeks it can match.
    """
    job = StreamJob(spark, source, out, feed, "registration_invoice_matches", static=[])
    registrations_table = AppendTable(
        job.folder / "registrations", REGISTRATION_SCHEMA, "registered_on"
    )
    purchases_table = AppendTable(
        job.folder / "purchases", PURCHASE_SCHEMA, "invoice_date"
    )
    matches_table = AppendTable(job.folder / "table", MATCH_SCHEMA)
    registered_on = col("registered_on")
    invoice_date = col("invoice_date")
    registration_stream = job.read("auction_bidder")
    purchase_stream = filter_billed_invoices(
        job.read("invoice"), job.tables.codes
    ).select(
        "invoice_id",
        "auction_id",
        col("bidder_id").alias("user_id"),
        "account_id",
        invoice_date,
    )

    def join_within_window(
        registrations_df: DataFrame, purchases_df: DataFrame
    ) -> DataFrame:
        return (
            lookup_join(registrations_df, purchases_df, _REGISTRATION_KEYS)
            .where(
                registered_on.between(
                    add_days(invoice_date, -within_days), invoice_date
                )
            )
            .withColumn(
                "hours_between", whole_hours_between(registered_on, invoice_date)
            )
            .drop("invoice_date")
        )

    def append_and_match_registrations(batch_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = batch_df.select(registration_stream.columns).dropna()
        existing_df = registrations_table.read(
            batch_id - 1, get_time_range(incoming_df, registered_on, registered_on)
        )
        new_df = stage(
            incoming_df.distinct().join(existing_df, existing_df.columns, "left_anti")
        )
        registrations_table.append(batch_id, new_df)
        match_range = get_time_range(
            new_df, registered_on, add_days(registered_on, within_days)
        )
        return join_within_window(new_df, purchases_table.read(batch_id, match_range))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        purchases_df = batch_df.select(purchase_stream.columns).dropna()
        purchases_table.append(batch_id, purchases_df)
        match_range = get_time_range(
            purchases_df, add_days(invoice_date, -within_days), invoice_date
        )
        history_matches_df = join_within_window(
            registrations_table.read(batch_id - 1, match_range), purchases_df
        )
        matches_table.append(
            batch_id,
            append_and_match_registrations(batch_df, batch_id).unionByName(
                history_matches_df
            ),
        )

    job.run(union_all([registration_stream, purchase_stream]), process_batch)
    return matches_table.read()
