"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    transform,
    xxhash64,
)

from gavelpost.operators.joins import lookup_join

BROADCAST_THRESHOLD_BYTES = 16 << 20

_SAMPLE_HASH_RANGE = 1 << 40


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any filesystem that Spark supports."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(text, lit(""))


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark does not apply subexpression elimination inside higher-order functions.
    """
    return transform(array(value), lambda x: body(x))[0]


def unpack(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing fields of the same name.

    Operators nest the caller's columns in this struct to avoid name collisions with their own.
    """
    field_names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    )
    passthrough_cols = (col("row")[name].alias(name) for name in field_names)
    return rows.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_columns.items())
    )


def broadcast_if_small(
    rows: DataFrame, size_bytes: int, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured ``size_bytes`` is at most ``max_bytes``."""
    return broadcast(rows) if size_bytes <= max_bytes else rows


def skew_aware_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` on a join key of any type, splitting keys that are skewed in ``rows``."""
    hashed_dfs = (df.withColumn("_key_hash", xxhash64(key)) for df in (rows, lookup))
    return lookup_join(*hashed_dfs, ["_key_hash", key], how).drop("_key_hash")


def hash_sample(
    rows: DataFrame, key: Column | str, sample_size: int, total_count: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``total_count`` rows by hash of a unique key.

    The result is independent of partitioning. A pre-filter keeps about twice the required number
    of rows, which bounds the input to the final sort.
    """
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * sample_size + 64) / max(total_count, 1))
    return (
        rows.where(key_hash < math.ceil(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(sample_size)
    )
