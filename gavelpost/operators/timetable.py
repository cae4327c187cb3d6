"""As-of join of many rows against one shared timestamp log, such as a scheduler's run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from gavelpost.functions.times import day_number
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.operators.ordered import scan_in_order
from gavelpost.storage.scratch import stage


class LogIntervalIndex:
    """Index for looking up the log interval that contains a timestamp.

    Intervals between consecutive log entries are exploded into one row per calendar day they
    overlap. Input rows are then matched by an equi-join on the day, which avoids sorting them.
    """

    def __init__(self, log: DataFrame, time_col: str) -> None:
        day = day_number(time_col)
        self._first_day, self._last_day = (
            log.agg(F.min(day), F.max(day)).fillna(0).first()
        )

        entry_counts = log.groupBy(col(time_col).alias("next")).count()
        running_counts = scan_in_order(
            entry_counts,
            [],
            ["next"],
            {"upto": col("count")},
            {"previous": col("next")},
        )
        intervals = running_counts.withColumn("earlier", col("upto") - col("count"))
        trailing_interval = log.agg(
            F.max(time_col).alias("previous"), count("*").alias("earlier")
        )
        days = sequence(
            coalesce(day_number("previous"), lit(self._first_day)),
            coalesce(day_number("next"), lit(self._last_day)),
        )
        self._gaps = stage(
            union_all([intervals, trailing_interval]).select(
                explode(days).alias("_day"),
                struct("earlier", "previous", "next").alias("gap"),
            )
        )

    def locate(self, rows: DataFrame, timestamp: Column, output_col: str) -> DataFrame:
        """Add a struct column describing the log interval that contains a non-null timestamp.

        The struct holds the count of strictly ``earlier`` entries, the latest of those as
        ``previous``, and the first entry at or after the timestamp as ``next``. The last two are
        null when the log has no such entry.
        """
        day = least(
            greatest(day_number(timestamp), lit(self._first_day)), lit(self._last_day)
        )
        previous_entry = col("gap.previous")
        next_entry = col("gap.next")
        return (
            lookup_join(rows.withColumn("_day", day), self._gaps, "_day")
            .where(previous_entry.isNull() | (previous_entry < timestamp))
            .where(next_entry.isNull() | (timestamp <= next_entry))
            .withColumnRenamed("gap", output_col)
            .drop("_day")
        )
