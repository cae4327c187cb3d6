"""Schedule queued rows under a daily quota, where the day determines whether a row consumes quota.

A row's day depends on the quota consumed by earlier rows, which in turn depends on their days.
Queues are split into bounded chunks, each processed sequentially. A single-chunk queue needs one
pass. Longer queues use fixed-point iteration: each chunk starts from an estimate of the quota used
by preceding chunks, and only chunks whose estimate changes are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    least,
    lit,
    nvl,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from gavelpost.operators.ordered import scan_in_order
from gavelpost.storage.scratch import stage, stage_and_count

_CHUNK = ["queue", "chunk"]
_ROWS_PER_TASK = 25_000


def schedule_under_daily_quota(
    rows: DataFrame,
    queue: Column,
    place: Column,
    periods: Column,
    quota: int,
    days: int,
    chunk_rows: int = 512,
    count: int | None = None,
) -> DataFrame:
    """Add the 0-based ``day`` on which each row is scheduled, or null if not within ``days``.

    Args:
        rows: The rows to schedule.
        queue: The row's queue key; must not be null.
        place: The row's integer position, unique within its queue.
        periods: An array of (``day``, ``counts``) structs, sorted by day starting at 0. ``counts``
            is whether the row consumes quota when scheduled from that day until the next period.
        quota: Daily limit on quota-consuming rows per queue. Rows are scheduled in queue order.
        days: The scheduling horizon in days.
        chunk_rows: Number of queue positions per chunk.
        count: Approximate number of rows; computed with ``rows.count()`` if omitted.
    """

    def consume_quota(usage: Column, item: Column) -> Column:
        started_periods = F.filter(
            item.spells, lambda period: period.day <= floor(usage / quota)
        )
        return usage + element_at(started_periods, -1).counts.cast("long")

    item = struct(
        place.alias("place"), periods.alias("spells"), struct("*").alias("row")
    )
    items_df = rows.select(queue, floor(place / chunk_rows), item).toDF(*_CHUNK, "item")
    # Spark sizes tasks by compressed bytes, but these rows are many times larger once aggregated.
    count = rows.count() if count is None else count
    items_df = items_df.repartition(count // _ROWS_PER_TASK + 1, *_CHUNK)
    chunks_df = stage(
        items_df.groupBy(_CHUNK).agg(sort_array(collect_list("item")).alias("items"))
    )
    chunk_usage = aggregate("items", "start", consume_quota) - col("start")
    offsets_df = _compute_chunk_offsets(chunks_df, chunk_usage, quota * days)

    def append_usage(acc: Column, item: Column) -> Column:
        return array_append(acc, consume_quota(element_at(acc, -1), item))

    def assign_day(item: Column, usage: Column) -> Column:
        day = floor(usage / quota)
        return struct(item.row.alias("row"), when(day < days, day).alias("day"))

    running_usage = aggregate("items", array(nvl("start", lit(0))), append_usage)
    scheduled_rows = inline(
        zip_with("items", F.slice(running_usage, 1, size("items")), assign_day)
    )
    return (
        chunks_df.join(offsets_df, _CHUNK, "left")
        .select(scheduled_rows)
        .select("row.*", "day")
    )


def _compute_chunk_offsets(
    chunks_df: DataFrame, chunk_usage: Column, max_usage: int
) -> DataFrame:
    """Compute the quota used at each chunk's ``start``, capped at ``max_usage``.

    Only queues that extend beyond chunk 0 are included.
    """
    # Staging shows Spark how few long queues there are, so the semi join can avoid a shuffle.
    long_queues_df = stage(chunks_df.where("chunk != 0").select("queue").distinct())
    long_chunks_df = stage(chunks_df.join(long_queues_df, "queue", "semi"))
    initial_df = long_chunks_df.withColumn("start", lit(0).cast("long"))
    usage_df, changed_count = stage_and_count(
        initial_df.select(*_CHUNK, "start", chunk_usage.alias("used"))
    )
    while changed_count:
        cumulative_df = scan_in_order(
            usage_df, ["queue"], ["chunk"], sums={"upto": col("used")}
        )
        new_start = least(col("upto") - col("used"), lit(max_usage))
        stale_df = cumulative_df.where(new_start != col("start"))
        stale_chunks_df = long_chunks_df.join(
            stale_df.select(*_CHUNK, new_start.alias("start"), "used"), _CHUNK
        )
        recomputed_df = stale_chunks_df.select(
            *_CHUNK, "start", chunk_usage.alias("used"), col("used").alias("guess")
        )
        unchanged_df = cumulative_df.where(new_start == col("start")).withColumn(
            "guess", col("used")
        )
        updated_df = recomputed_df.unionByName(unchanged_df.drop("upto"))
        usage_df, changed_count = stage_and_count(
            updated_df, col("used") != col("guess")
        )
    return usage_df.select(*_CHUNK, "start")
