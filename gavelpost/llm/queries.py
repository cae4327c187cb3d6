"""Queries that run each corpus operator with production settings on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    replace,
    sha2,
    size,
    transform,
    when,
)

from gavelpost.llm import (
    embedding_dedup,
    filter_audit,
    licences,
    merkle,
    mixing,
    nearest,
    pieces,
    pii,
    quality,
    sharding,
    simhash,
    top_scores,
    toxicity,
)
from gavelpost.llm.examples import assign_fold
from gavelpost.llm.frames import read_table, text_or_empty
from gavelpost.llm.piece_vocabulary import load_vocabulary
from gavelpost.llm.pii_labelers import KINDS

__all__ = [
    "personal_data",
    "piece_encodings",
    "embedding_duplicates",
    "balanced_shards",
    "simhash_duplicates",
    "nearest_embeddings",
    "quality_scores",
    "licence_notices",
    "training_mix",
    "toxicity_scores",
    "manifest_proofs",
    "top_inner_products",
    "filter_interactions",
]

# The number of folds, and the fold held out for testing.
QUALITY_FOLDS, QUALITY_TEST_FOLD = 3, 1
TOXICITY_FOLDS, TOXICITY_TEST_FOLD = 5, 0

DECISION_THRESHOLD = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SHARDS = 16
QUERY_EVERY = 100
PRODUCT_QUERY_EVERY = 50
PRODUCT_SCALE = 256
TOP_PRODUCTS = 5

# The token budget equals the corpus size. Sources within a domain and language have equal weight.
DOMAIN_SOURCES = {
    "web": range(0, 10),
    "reference": range(10, 15),
    "community": range(15, 20),
}
DOMAIN_WEIGHTS = {"web": 5, "reference": 3, "community": 2, "other": 1}
TRAINING_MIX = mixing.MixConfig(
    domains={
        f"src{n}": domain
        for domain, source_ids in DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{(domain, "en"): 4 for domain in DOMAIN_WEIGHTS},
    },
    max_epochs=2,
)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, along with counts and a digest of its base spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base_spans = F.filter("pii", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.find_pii(docs, pii.fit_pii(docs)).select(
        "doc_id",
        *(
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.base
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return each document's best subword segmentations and whether the top one round-trips."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, load_vocabulary(model))
    return encoded.drop("text").withColumn("n_pieces", size("ids").cast("long"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's near duplicates within its label, and flag the ones to keep."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    sharded = sharding.assign_shards(doc_metadata, SHARDS, col("size"), col("digest"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    query_vectors = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return nearest.search(nearest.build_index(embeddings), query_vectors)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and the rules that matched."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = assign_fold(QUALITY_FOLDS) == QUALITY_TEST_FOLD
    model = quality.fit_quality(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        *_prediction_columns(held_out, col("quality_score")), "quality_rules"
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document, their terms, and the supporting sentences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licences.scan_licences(docs).drop("text")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix."""
    mixed = mixing.mix_documents(read_table(spark, folder, "documents"), TRAINING_MIX)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "tokens")


def fit_toxicity_model(
    spark: SparkSession, folder: str, corpus: DataFrame
) -> toxicity.ToxicityModel:
    """Fit a model for scoring ``corpus`` on the folder's labelled data, excluding the test fold."""
    labels = read_table(spark, folder, "labels").where(
        assign_fold(TOXICITY_FOLDS) != TOXICITY_TEST_FOLD
    )
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels, corpus)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, and its nearest labelled examples."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(spark, folder, docs))
    held_out = assign_fold(TOXICITY_FOLDS) == TOXICITY_TEST_FOLD
    return scored.select(*_prediction_columns(held_out, col("toxicity")), "evidence")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its proof detects tampering.

    To simulate tampering, each document in one of two folds has its line breaks removed in a
    separate revision. It remains ``verified`` only if its text is unchanged.
    """
    text = when(assign_fold(2) == 0, replace("text", lit("\n"))).otherwise(col("text"))
    docs = read_table(spark, folder, "documents")
    manifest = merkle.build_manifest(docs, new_leaf=merkle.row_digest(text=text))
    siblings = transform("proof", lambda level: concat(level.left, level.right))
    return merkle.revise(manifest, manifest.leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        col("new_root").alias("folded_root"),
        (col("new_root") == col("root")).alias("verified"),
        size("copies").alias("copied_nodes"),
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner products for each quantised embedding whose id is a multiple of 50."""
    quantised = top_scores.quantise("embedding", PRODUCT_SCALE).alias("embedding")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised)
    queries = vectors.where(col("vec_id") % PRODUCT_QUERY_EVERY == 0)
    return top_scores.search(
        top_scores.build_sorted_list_index(vectors), queries, TOP_PRODUCTS
    ).drop("depth")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that five filters remove per language, for all 120 filter orderings.

    The filters drop short (A), repetitive (B) and uppercase-heavy (C) texts, markup (D) and
    duplicates after the first occurrence (E).
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    drop_conditions = {
        "A": col("words") < 200,
        "B": 100 * col("distinct_words") < 50 * col("words"),
        "C": 100 * col("capitals") > 3 * col("characters"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    loss_metrics = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    profiles = filter_audit.profile_documents(docs, labels)
    return filter_audit.audit_filters(
        profiles, drop_conditions, col("lang"), loss_metrics
    )


def _prediction_columns(held_out: Column, score: Column) -> list[Column]:
    return [
        col("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= DECISION_THRESHOLD).cast("int").alias("predicted"),
    ]
