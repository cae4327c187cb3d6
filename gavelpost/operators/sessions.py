"""Skew-resistant sessionisation of activity events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from gavelpost.functions.times import EPOCH, add_minutes, moment
from gavelpost.operators.joins import lookup_join
from gavelpost.storage.scratch import stage_partitioned


def sessionise(
    rows: DataFrame,
    key_column: str,
    time_column: str,
    subject_column: str,
    gap_minutes: int,
) -> DataFrame:
    """Group each key's rows into sessions that end after more than ``gap_minutes`` of inactivity.

    Returns the key, ``first_at``, ``last_at``, and the counts of ``rows`` and distinct
    ``subjects``. The key, time and subject columns must not contain nulls.

    Rows are pre-aggregated into time slots of ``gap_minutes``, so a slot never spans two sessions.
    Only the slots are sorted, and their number per key is bounded by the time range, regardless of
    the row count.
    """

    def get_slot(timestamp: Column) -> Column:
        return floor(
            (timestamp - moment(EPOCH)).cast("interval minute").cast("bigint")
            / gap_minutes
        )

    first_at = col("first_at")
    last_at = col("last_at")
    events_df = rows.withColumn("slot", get_slot(col(time_column)))
    slots_df = events_df.groupBy(key_column, "slot").agg(
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
        count("*").alias("rows"),
    )
    slot_window = Window.partitionBy(key_column).orderBy("slot")
    continues_previous = first_at <= add_minutes(
        lag(last_at).over(slot_window), gap_minutes
    )
    continues_into_next = lead(first_at).over(slot_window) <= add_minutes(
        last_at, gap_minutes
    )
    running_count = F.sum("rows").over(slot_window)

    def get_session_start_value(increasing_value: Column) -> Column:
        return F.max(when(continues_previous, None).otherwise(increasing_value)).over(
            slot_window
        )

    # The last slot of each session holds its totals, which avoids a second aggregation.
    running_df = slots_df.select(
        key_column,
        get_session_start_value(first_at).alias("first_at"),
        last_at,
        (running_count - get_session_start_value(running_count - col("rows"))).alias(
            "rows"
        ),
        continues_into_next.eqNullSafe(True).alias("goes_on"),
    )
    sessions_df = running_df.where("NOT goes_on").drop("goes_on")
    staged_df = stage_partitioned(
        sessions_df.withColumn("single", col("rows") == 1), "single"
    )
    single_row_df, multi_row_df = (
        staged_df.where(predicate).drop("single")
        for predicate in ("single", "NOT single")
    )

    # Distinct counts are not additive, so multi-row sessions are joined back to their events.
    session_slots = explode(sequence(get_slot(first_at), get_slot(last_at)))
    subject_counts_df = (
        lookup_join(
            events_df,
            multi_row_df.withColumn("slot", session_slots),
            [key_column, "slot"],
        )
        .groupBy(sessions_df.columns)
        .agg(count_distinct(subject_column).alias("subjects"))
    )
    return subject_counts_df.unionByName(single_row_df.withColumn("subjects", lit(1)))
