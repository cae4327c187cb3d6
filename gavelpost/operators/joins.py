"""Join and union helpers designed so that a skewed key cannot stall a job."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)

from gavelpost.functions.times import day_number

_BUCKET_FANOUT = 8
_BUCKET_WIDTHS = [_BUCKET_FANOUT**level for level in range(7)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per join key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if the join's two shuffles are not shared with
    another operator, such as an aggregation on the same key in ``lookup`` or after the join.
    Joining on the key's bitwise complement gives the same rows and forces dedicated shuffles.

    The first column of ``on`` must be an integer.
    """
    id_column, *other_keys = [on] if isinstance(on, str) else on
    complement = bitwise_not(id_column)
    right_df = lookup.withColumn("_id", complement).drop(id_column)
    return (
        rows.withColumn("_id", complement)
        .join(right_df, ["_id", *other_keys], how)
        .drop("_id")
    )


def shuffle_hash_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` as a shuffle hash join, building on ``lookup`` and streaming ``rows``.

    Use this for wide rows that compress well. AQE detects skew by compressed size, so a sort-merge
    join could leave one task sorting gigabytes for a hot key before the partition is split.
    """
    return lookup_join(rows, lookup.hint("shuffle_hash"), on, how)


def join_on_overlapping_days(
    left: DataFrame,
    left_interval: tuple[Column, Column],
    right: DataFrame,
    right_interval: tuple[Column, Column],
) -> DataFrame:
    """Join rows whose time intervals share a calendar day, returning each pair once.

    This turns a range join into an equi-join; the caller applies the exact predicate afterwards.
    An interval is a (start, end) pair, and matches nothing if it is reversed or has a null bound.

    Two intervals overlap if one contains the other's first day. Each row is therefore exploded
    into the buckets that cover its interval, plus the bucket of each width containing its first day.
    """

    def explode_buckets(
        df: DataFrame, interval: tuple[Column, Column], side: int
    ) -> DataFrame:
        first_day, last_day = map(day_number, interval)
        # Intervals that start on the same day would match twice, so one side excludes that day.
        range_keys = transform(
            covering_day_buckets(first_day + side, last_day), lambda key: 2 * key + side
        )
        start_buckets = (
            _bucket(floor(first_day / width), level)
            for level, width in enumerate(_BUCKET_WIDTHS)
        )
        join_keys = concat(
            range_keys, array(*(2 * key + 1 - side for key in start_buckets))
        )
        return df.where(interval[0] <= interval[1]).withColumn(
            "_bucket", explode(join_keys)
        )

    return (
        explode_buckets(left, left_interval, 1)
        .join(explode_buckets(right, right_interval, 0), "_bucket")
        .drop("_bucket")
    )


def covering_day_buckets(first_day: Column, last_day: Column) -> Column:
    """Return the fewest aligned buckets (1, 8, 64, ... days) that exactly cover a day range."""

    def get_level_buckets(width: Column, level: Column) -> Column:
        low = ceil(first_day / width)
        high = floor((last_day + 1) / width)
        next_boundary = when(
            width < _BUCKET_WIDTHS[-1], ceil(low / _BUCKET_FANOUT) * _BUCKET_FANOUT
        )
        head_end = least(high, next_boundary)
        tail_start = greatest(head_end, floor(high / _BUCKET_FANOUT) * _BUCKET_FANOUT)
        index_ranges = (
            when(start < end, sequence(start, end - 1)).otherwise(array())
            for start, end in ((low, head_end), (tail_start, high))
        )
        return transform(concat(*index_ranges), lambda index: _bucket(index, level))

    usable_widths = F.filter(
        lit(_BUCKET_WIDTHS), lambda width: width <= last_day - first_day + 1
    )
    return flatten(transform(usable_widths, get_level_buckets))


def _bucket(index: Column, level: Column | int) -> Column:
    return index * len(_BUCKET_WIDTHS) + level
