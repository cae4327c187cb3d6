"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the output of the previous stage and the table directory. All
stages except the last return exactly the ``DOCUMENT_COLUMNS``.

Every stage processes texts without truncation, ignores extra columns regardless of name, and
returns no rows for empty input. Rows are never dropped for a null language, source or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from gavelpost.llm import mixing, pieces, pii, queries, simhash, toxicity
from gavelpost.llm.frames import read_table
from gavelpost.llm.piece_vocabulary import load_vocabulary
from gavelpost.storage.scratch import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    scored = toxicity.score_toxicity(
        docs, queries.fit_toxicity_model(spark, sf_dir, docs)
    )
    return scored.where(col("toxicity") < queries.DECISION_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash cluster.

    Null and blank texts form a single cluster. Exact duplicate rows also share a cluster.
    """
    deduped = simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return deduped.select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    redacted = pii.redact_pii(docs, pii.fit_pii(docs))
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target weight of each source.

    Null and empty texts count as zero tokens, and a source with only such texts gets no share of
    the mix. The input is already deduplicated, so a repeated output row is an additional epoch.
    """
    return mixing.mix_documents(docs, queries.TRAINING_MIX).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text, replacing it with its best-scoring subword segmentations.

    All rows are kept, and null and empty texts produce no token ids. Long strings without spaces
    are encoded in full, but up to 100 times more slowly than prose.
    """
    encoded = pieces.encode(docs.select(*DOCUMENT_COLUMNS), load_vocabulary())
    return encoded.drop("text").withColumn("n_pieces", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
