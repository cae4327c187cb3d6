"""Deduplicate, prioritise and rate-limit message requests per mailbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, lit, struct

from gavelpost.domain import PAYMENT, PICKUP, REGISTRATION
from gavelpost.functions.contacts import mailbox
from gavelpost.operators.decisions import message_id
from gavelpost.operators.joins import union_all
from gavelpost.operators.ordered import scan_in_order

# Highest priority first: auctions are time-sensitive, and payments matter more than pickups.
_KIND_PRIORITY = [REGISTRATION, PAYMENT, PICKUP]


def urgency() -> Column:
    """Return the rate-limiting priority of a row's ``kind``, where 1 is the highest."""
    return array_position(lit(_KIND_PRIORITY), col("kind"))


def subject_id() -> Column:
    """Return the ID of the invoice or auction that a message request refers to."""
    return coalesce("context.invoice_id", "auction_id")


def apply_mailbox_rate_limit(
    requests: DataFrame, sent: DataFrame, deferred: DataFrame, limit: int
) -> DataFrame:
    """Deduplicate requests by mailbox and subject, and flag those within the limit as ``fits``.

    The request with the lowest user ID (the oldest login) is kept. It gets a ``message_id`` and a
    ``queue`` struct with its ``mailbox``, queue position (``place``) and number of merged requests
    (``copies``). ``sent`` and ``deferred`` are requests that other reminder kinds already stored
    for this run. Both occupy queue positions, and sent requests count towards the limit regardless
    of their position.
    """

    def with_queue_keys(df: DataFrame) -> DataFrame:
        address = mailbox(col("context.email"))
        return df.withColumns(
            {"mailbox": address, "urgency": urgency(), "about": subject_id()}
        )

    queue_keys = ["mailbox", "urgency", "about"]
    group_columns = [name for name in requests.columns if name != "context"]
    deduplicated = with_queue_keys(requests).groupBy(*queue_keys, *group_columns)
    deduplicated = deduplicated.agg(
        F.min("context").alias("context"), count("*").alias("copies")
    )
    placeholders_df = with_queue_keys(union_all([sent, deferred])).select(queue_keys)
    sent_counts_df = (
        with_queue_keys(sent).groupBy("mailbox").agg(count("*").alias("taken"))
    )

    is_new = col("copies").isNotNull()
    ranked_df = scan_in_order(
        union_all([sent_counts_df, placeholders_df, deduplicated]),
        by=queue_keys[:1],
        order=queue_keys[1:],
        sums={
            "place": col("taken").isNull().cast("long"),
            "room_used": coalesce("taken", is_new.cast("long")),
        },
    )
    return ranked_df.where(is_new).select(
        *requests.columns,
        message_id(lit(1)).alias("message_id"),
        struct("mailbox", "place", "copies").alias("queue"),
        (col("room_used") <= limit).alias("fits"),
    )
