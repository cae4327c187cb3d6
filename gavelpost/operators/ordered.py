"""Skew-resistant running totals, row numbers and medians.

A standard window sorts each group in a single task, and one bidder or account may hold a third of
all rows. These operators range-partition the rows evenly instead, splitting large groups. Each
partition is scanned independently, then adjusted by the carry-over from preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    stack,
    struct,
    when,
)

from gavelpost.operators.joins import lookup_join
from gavelpost.storage.scratch import stage

_COPIES_PER_CHUNK = 10_000


def scan_in_order(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and previous values within each ordered group. Evaluates ``rows`` eagerly.

    Args:
        rows: The input DataFrame.
        by: Grouping columns; if empty, all rows form one group.
        order: Sort columns, ascending with nulls first. Ties are ordered arbitrarily.
        sums: Output column names mapped to values to sum up to and including the current row.
        previous: Output column names mapped to expressions whose last non-null value before the
            current row is returned.
    """
    sums, previous = sums or {}, previous or {}
    partition_window = Window.partitionBy("_slice", *by).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    # Range boundaries come from sampling, so materialise the result before reading it twice.
    scanned_df = stage(
        rows.repartitionByRange(*by, *order)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
        )
        .select(
            "*",
            count("*").over(running_window).alias("_place"),
            *(
                F.sum(value).over(running_window).alias(name)
                for name, value in sums.items()
            ),
            *(
                F.last(value, True).over(preceding_window).alias(name)
                for name, value in previous.items()
            ),
        )
    )
    group_key = struct(*by) if by else lit(0)
    # Safe to broadcast: the carry-over has one row per shuffle partition regardless of data size.
    joined_df = scanned_df.join(
        broadcast(_compute_partition_carry_over(scanned_df, group_key, sums, previous)),
        "_slice",
    )

    def get_carry_over(name: str) -> Column:
        return when(group_key == col("_group"), col("_carried")[name])

    column_types = dict(scanned_df.dtypes)
    return joined_df.select(
        *rows.columns,
        *(
            coalesce(col(name) + get_carry_over(name), name, get_carry_over(name))
            .cast(column_types[name])
            .alias(name)
            for name in sums
        ),
        *(coalesce(name, get_carry_over(name)).alias(name) for name in previous),
    )


def _compute_partition_carry_over(
    scanned_df: DataFrame,
    group_key: Column,
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Return each partition's first group and its running values from preceding partitions."""
    running_state = struct(
        *sums, *(coalesce(v, name).alias(name) for name, v in previous.items())
    )
    summary_df = scanned_df.groupBy("_slice").agg(
        F.min(group_key).alias("first_group"),
        F.max(group_key).alias("last_group"),
        max_by(running_state, struct(group_key, "_place")).alias("reached"),
    )
    start = (lit(False), "first_group", lit(None))
    end = (lit(True), "last_group", "reached")
    boundary_rows = stack(lit(2), *start, *end).alias("is_end", "_group", "reached")
    boundaries_df = summary_df.select("_slice", boundary_rows)
    running_window = Window.partitionBy("_group").orderBy("_slice", "is_end")
    carry_over = struct(
        *(
            F.sum(col("reached")[name]).over(running_window).alias(name)
            for name in sums
        ),
        *(
            F.last(col("reached")[name], True).over(running_window).alias(name)
            for name in previous
        ),
    )
    carry_over_df = boundaries_df.select(
        "_slice", "_group", "is_end", carry_over.alias("_carried")
    )
    return carry_over_df.where(~col("is_end")).drop("is_end")


def add_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers per group. ``order`` must be unique within each group."""
    return scan_in_order(rows, by, order, sums={output_column: lit(1)})


def add_row_numbers_with_duplicates(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers per group, numbering duplicate rows consecutively.

    Duplicates are counted instead of sorted, then exploded in chunks distributed across tasks.
    The result is globally sorted by group and row number.
    """
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    cumulative_df = scan_in_order(counts_df, by, order, sums={"_last": col("_copies")})
    first, last = col("_first"), col("_last")
    chunk_starts = sequence(last - col("_copies") + 1, last, lit(_COPIES_PER_CHUNK))
    chunks_df = cumulative_df.withColumn("_first", explode(chunk_starts)).orderBy(
        *by, "_first"
    )
    row_numbers = sequence(first, least(first + _COPIES_PER_CHUNK - 1, last))
    return chunks_df.select(*rows.columns, explode(row_numbers).alias(output_column))


def exact_median(
    counts_df: DataFrame, by: str, value_column: str, weight_column: str
) -> DataFrame:
    """Compute each group's exact ``median`` from its values and their frequencies.

    For an even count, the median is the mean of the two middle values.
    """
    cumulative_df = scan_in_order(
        counts_df, [by], [value_column], sums={"_upto": col(weight_column)}
    )
    sizes_df = cumulative_df.groupBy(by).agg(F.sum(weight_column).alias("_size"))
    running_count = col("_upto")
    size = col("_size")
    is_middle = (2 * running_count >= size) & (
        2 * (running_count - col(weight_column)) <= size
    )
    middle_df = lookup_join(cumulative_df, sizes_df, by).where(is_middle)
    return middle_df.groupBy(by).agg(
        ((F.min(value_column) + F.max(value_column)) / 2).alias("median")
    )
