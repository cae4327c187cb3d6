"""Sample labelled documents for classifier training and assign folds for held-out evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    octet_length,
    sha2,
    xxhash64,
)

from gavelpost.llm.frames import hash_sample, skew_aware_lookup_join, text_or_empty
from gavelpost.storage.scratch import stage, stage_and_count


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    most_bytes: int | None = None,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by hash of id.

    Returns ``doc_id``, ``label`` (0 or 1) and ``text``. Documents with the same label and identical
    text are deduplicated into one row with their smallest id and their count as ``copies``.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for a
    document are resolved by majority vote, with ties going to 1. If an id has several texts, the
    first in byte order is used. If ``most_bytes`` is set, rows are also dropped once the cumulative
    size of the full texts exceeds it.
    """
    labels_by_doc = labels.where(col(label_col).isNotNull()).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        (avg(col(label_col).cast("int")) >= 0.5).cast("int").alias("label")
    )
    labelled_ids, count = stage_and_count(
        skew_aware_lookup_join(
            docs.select("doc_id"), majority_labels, "doc_id"
        ).distinct()
    )
    sampled_ids = broadcast(hash_sample(labelled_ids, "doc_id", max_examples, count))
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    texts = stage(
        sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    deduplicated = texts.groupBy("label", sha2("text", 256)).agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.max(octet_length("text")).alias("bytes"),
    )
    if most_bytes is not None:
        # An unpartitioned window is safe here: it holds at most ``max_examples`` narrow rows.
        cumulative_bytes = F.sum("bytes").over(
            Window.orderBy(xxhash64("doc_id"), "doc_id")
        )
        deduplicated = deduplicated.withColumn("so_far", cumulative_bytes).where(
            col("so_far") <= most_bytes
        )
    return stage(
        texts.join(broadcast(deduplicated.select("doc_id", "copies")), "doc_id")
    )
