"""Count the rows removed by each filter in a chain, for every permutation of the chain.

Each row is reduced to a bitmask of the filters it fails and the labels it has. Each mask maps to a
packed integer with one field per metric, step and filter order. Summing a group's packed integers
updates all counters at once, so the texts are scanned only once regardless of the number of
permutations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    split,
    unhex,
    when,
)

from gavelpost.llm.frames import skew_aware_lookup_join, text_or_empty
from gavelpost.storage.scratch import stage

MAX_FILTERS = 7

_COUNTER_DTYPE = np.dtype("<i8")


class PackedCounters:
    """64-bit counters packed into one integer, laid out by filter order, then step, then metric.

    The low bits of a mask correspond to ``filters`` and the higher bits to ``losses``.
    """

    def __init__(self, filters: Sequence[str], losses: Sequence[str]) -> None:
        self.filters = list(filters)
        self.losses = list(losses)
        self.measures = [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *losses,
            "shapley",
        ]
        self.orders = np.array(list(permutations(range(len(filters)))))
        self._packed: dict[int, int] = {}

    def pack(self, mask: int) -> int:
        """Return the packed counter increments for one row with this mask."""
        if mask not in self._packed:
            fields = np.stack(self._outcomes(mask), axis=-1).astype(_COUNTER_DTYPE)
            self._packed[mask] = int.from_bytes(fields.tobytes(), "little")
        return self._packed[mask]

    def total(self, masks: Iterable[int], counts: Sequence[int]) -> int:
        """Sum the packed masks weighted by ``counts``. No field may overflow into the next."""
        if sum(counts) * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(f"the counts of {sum(counts)} rows do not fit 64 bits")
        return sum(count * self.pack(mask) for mask, count in zip(masks, counts))

    def unpack(self, total: int) -> dict[str, np.ndarray]:
        """Unpack a total into columns, with one row per ``filter_order`` and ``step``."""
        n_orders, n_steps = self.orders.shape
        n_bytes = self.orders.size * len(self.measures) * _COUNTER_DTYPE.itemsize
        fields = np.frombuffer(
            total.to_bytes(n_bytes, "little"), _COUNTER_DTYPE
        ).reshape(self.orders.size, -1)
        order_names = [
            "".join(self.filters[index] for index in order) for order in self.orders
        ]
        return {
            "filter_order": np.repeat(order_names, n_steps),
            "step": np.tile(np.arange(1, n_steps + 1, dtype=np.int32), n_orders),
            **dict(zip(self.measures, fields.T)),
        }

    def _outcomes(self, mask: int) -> list[np.ndarray]:
        """Compute each metric for one row, as an array indexed by filter order and step."""
        failures = (mask >> self.orders) & 1
        cumulative_failures = failures.cumsum(axis=1)
        removed = failures * (cumulative_failures == 1)
        label_bits = mask >> len(self.filters)
        return [
            cumulative_failures == 0,
            removed,
            failures - removed,
            failures * (cumulative_failures[:, -1:] == 1),
            *(removed * (label_bits >> bit & 1) for bit in range(len(self.losses))),
            np.bincount(self.orders.ravel(), removed.ravel())[self.orders],
        ]


def audit_filters(
    rows: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

    The metrics count the group's rows that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed earlier) and ``unique_fails`` (failing only its
    filter). ``shapley`` is the number of rows the step's filter removes, summed over all orders.

    Null conditions are treated as false and a null group key as the empty string. Duplicate rows
    are each counted, other columns are ignored, and empty input returns no rows.

    Args:
        rows: The DataFrame that the filters apply to.
        failure_conditions: The condition under which a row fails each filter, keyed by the
            filter's letter. ``filter_order`` is the concatenation of these letters.
        group_key: The expression to group by, returned as ``part``.
        loss_conditions: Extra metrics, keyed by output column name. Each counts the rows removed
            at a step that meet its condition.
    """
    if not 1 <= len(failure_conditions) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failure_conditions)}"
        )
    loss_conditions = loss_conditions or {}
    counters = PackedCounters(list(failure_conditions), list(loss_conditions))
    conditions = [*failure_conditions.values(), *loss_conditions.values()]
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    group_name = coalesce(group_key.cast("string"), lit(""))

    def aggregate_group(group: pa.Table) -> pa.Table:
        total = counters.total(group["mask"].to_pylist(), group["count"].to_pylist())
        group_names = pa.repeat(group["part"][0], counters.orders.size)
        return pa.table({"part": group_names, **counters.unpack(total)})

    # Pre-aggregate by mask before the shuffle, so a group of any size reduces to a few rows.
    mask_counts = (
        rows.select(group_name.alias("part"), mask.alias("mask"))
        .groupBy("part", "mask")
        .count()
    )
    metric_fields = ", ".join(f"{metric} long" for metric in counters.measures)
    schema = f"part string, filter_order string, step int, {metric_fields}"
    return mask_counts.groupBy("part").applyInArrow(aggregate_group, schema)


def profile_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the per-document features used by common filters in one pass over the texts.

    Returns ``doc_id`` and ``lang``; counts of ``words`` (split on ASCII whitespace),
    ``distinct_words``, ``capitals`` (A to Z) and ``characters``; ``has_symbol``; ``is_copy``
    (a smaller id has the same text); and whether any label marks the document ``good`` or ``toxic``.

    Null text is treated as empty, and texts are never truncated. Rows with the same id and text are
    not copies of each other. Rows with a null id have no labels and are excluded from duplicate
    detection.
    """
    text = text_or_empty()
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    features = stage(
        docs.select(
            "doc_id",
            "lang",
            size(words).cast("long").alias("words"),
            size(array_distinct(words)).cast("long").alias("distinct_words"),
            regexp_count(text, lit("[A-Z]")).cast("long").alias("capitals"),
            length(text).cast("long").alias("characters"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    digest_stats = features.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    is_copy = (col("doc_id") > col("first")).eqNullSafe(True)
    with_copy_flag = (
        skew_aware_lookup_join(
            features, digest_stats.where("n > 1").drop("n"), "digest", "left"
        )
        .withColumn("is_copy", is_copy)
        .drop("digest", "first")
    )
    label_flags = labels.groupBy(
        col("doc_id").cast(features.schema["doc_id"].dataType)
    ).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return skew_aware_lookup_join(with_copy_flag, label_flags, "doc_id", "left").fillna(
        False, ["good", "toxic"]
    )
