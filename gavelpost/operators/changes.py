"""Keyed upserts and invoice change data capture (CDC), independent of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnull, row_number, struct

CHANGE_ORDER = ("changed_on", "change_id")


def replace_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``. ``updates`` must have one row per key."""
    return existing.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Rows that tie on ``order_by`` must be exact duplicates.

    Spark also applies the one-row limit before the shuffle, so a skewed key shuffles only one row
    per input partition.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = rows.withColumn("_age", row_number().over(latest_first))
    return ranked.where(col("_age") == 1).drop("_age")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each invoice."""
    return get_latest_by_key(changes, ["invoice_id"], CHANGE_ORDER)


def get_unapplied_changes(
    changes: DataFrame, applied: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each invoice's latest change, unless ``applied`` has the same or a newer one.

    ``extra_columns`` are copied from the matching row in ``applied``.
    """
    position = struct(*CHANGE_ORDER)
    applied_positions = applied.select(
        "invoice_id", position.alias("_applied"), *extra_columns
    )
    joined = get_latest_changes(changes).join(applied_positions, "invoice_id", "left")
    return joined.where(isnull("_applied") | (position > col("_applied"))).drop(
        "_applied"
    )


def is_delete() -> Column:
    """Return whether a change deletes its invoice. Other operations contain the full new row."""
    return col("op") == "delete"
