"""Event throttling: accept events in time order, subject to a cooldown period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gavelpost.functions.times import EPOCH, add_hours, moment, seconds_between
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.operators.ordered import scan_in_order
from gavelpost.storage.scratch import stage, stage_and_count


def throttle_events(
    events: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    cooldown_col: str,
) -> DataFrame:
    """Keep each group's first event and each event at least one cooldown after the last kept one.

    Dropped events do not reset the cooldown, so each decision depends on the previous one. This is
    resolved by pointer jumping: each iteration follows the pointer from every kept timestamp to
    the next eligible one, then doubles the pointer distance. A chain ends when it reaches a kept
    timestamp, so the iteration count is logarithmic in the longest run of closely spaced events.
    No group is ever collected into a single partition.

    Args:
        events: The input events. Duplicate rows count once.
        group_cols: The id columns, if any, that form the grouping key with the cooldown column.
        order_cols: The timestamp column, followed by tie-breaker columns.
        cooldown_col: The column holding the cooldown in hours, as a positive integer.
    """
    keys = [*group_cols, cooldown_col]
    event_key = [*keys, "at"]
    can_jump = col("kept") & col("next").isNotNull()
    payload_cols = [name for name in events.columns if name not in (*keys, *order_cols)]
    grouped = events.groupBy(*keys, col(order_cols[0]).alias("at"))
    deduplicated = stage(
        grouped.agg(F.min(struct(*order_cols, *payload_cols)).alias("event"))
    )

    chains, pending_count = stage_and_count(
        _link_next_eligible_events(deduplicated.select(event_key), keys), can_jump
    )
    while pending_count:
        reached = (
            chains.where(can_jump)
            .select(*keys, "next", "kept")
            .toDF(*event_key, "reached")
        )
        successors = (
            chains.where("NOT kept")
            .select(*event_key, "next")
            .toDF(*keys, "next", "after")
        )
        joined = lookup_join(
            chains.join(reached, event_key, "left"), successors, [*keys, "next"], "left"
        )
        is_kept = coalesce("reached", "kept").alias("kept")
        next_chains = joined.select(*event_key, col("after").alias("next"), is_kept)
        chains, pending_count = stage_and_count(next_chains, can_jump)
    accepted = deduplicated.join(chains.where("kept"), event_key, "left_semi")
    return accepted.select(*keys, "event.*").select(*events.columns)


def _link_next_eligible_events(timestamps: DataFrame, keys: list[str]) -> DataFrame:
    """Link each timestamp to the ``next`` one after its cooldown and set the initial ``kept`` flag.

    A timestamp is always kept if no other timestamp falls within one cooldown before it.
    """
    event_time = col("at")
    cooldown = col(keys[-1])
    markers = {
        0: add_hours(event_time, -cooldown),
        1: event_time,
        2: add_hours(event_time, cooldown),
    }
    # Scan in reverse time order so that each marker finds the first timestamp strictly after it.
    # The marker that sorts last on ties (role 2) also matches an equal timestamp.
    timeline = scan_in_order(
        union_all(
            timestamps.withColumns(
                {"mark": seconds_between(marker, moment(EPOCH)), "role": lit(role)}
            )
            for role, marker in markers.items()
        ),
        by=keys,
        order=["mark", "role"],
        previous={"found": when(col("role") == 1, event_time)},
    )
    first_in_lookback, successor, next_eligible = (
        F.max(when(col("role") == role, col("found"))) for role in markers
    )
    return timeline.groupBy(*keys, event_time).agg(
        when(next_eligible != successor, next_eligible).alias("next"),
        (first_in_lookback == event_time).alias("kept"),
    )
