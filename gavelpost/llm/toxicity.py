"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

A few words can make a long text toxic, and their signal is diluted over the full vocabulary.
Discriminative terms, selected using the labels, therefore keep their full weight, while all other
words are weighted together as a single term. Part of that weight goes to one shared dimension, and
the rest is spread over per-word dimensions. The nearest examples cast a distance-weighted vote,
which is calibrated on the examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    get,
    inline,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from gavelpost.llm.batches import map_texts, lengths_to_offsets, iter_text_slices
from gavelpost.llm.block_max import (
    BlockMaxIndex,
    SparseVectors,
    build_block_postings,
    cluster_by_vocabulary,
)
from gavelpost.llm.examples import sample_labelled_examples
from gavelpost.llm.frames import text_or_empty
from gavelpost.llm.logistic import fit_ridge, sigmoid
from gavelpost.storage.scratch import stage

OTHER_TERMS = "<other>"

# Word prefixes of these lengths also count as terms, so inflected forms share evidence.
_STEM_LENGTHS = (4, 5, 6)
# Added to a neighbour's cosine distance, so that an identical example cannot outvote all others.
_SMOOTHING = 0.05
# Fraction of the other words' squared weight that is assigned to per-word dimensions.
_OTHER_WORD_WEIGHT = 0.25
_SMALL_BLOCK, _LARGE_BLOCK = 512, 32_768


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative terms and other words with their IDF, indexed examples and vote calibration.

    Large fields are broadcast once and reused by every step. They hold plain arrays, so workers
    can deserialise them without having this package installed.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    words: Broadcast[pa.Array]
    word_idf: Broadcast[np.ndarray]
    shared: Broadcast[dict]
    example_ids: pa.Array
    labels: np.ndarray
    copies: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    @property
    def index(self) -> BlockMaxIndex:
        """The combined term and word index, built once per worker and cached with ``postings``."""
        cache = self.shared.value
        if "index" not in cache:
            cache["index"] = BlockMaxIndex(cache["postings"], len(self.vocabulary))
        return cache["index"]

    def nearest(self, texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ``k`` nearest examples and their cosines. Cosine 0 means no match."""
        words = self.words.value
        word_idf = self.word_idf.value
        vectors = _vectorise_texts(texts, self.vocabulary, self.idf, words, word_idf)
        example_indices, cosines = self.index.nearest(vectors, len(texts), k)
        return example_indices, np.minimum(cosines, 1)

    def votes(self, example_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each row's fraction of toxic neighbours, weighted by inverse squared distance.

        Examples must be ordered nearest first, and each duplicate of an example counts as one
        neighbour. Rows without neighbours get 0.
        """
        copies, labels = (
            np.append(values, 0)[example_indices]
            for values in (self.copies, self.labels)
        )
        cumulative_counts = np.minimum(
            (copies * (cosines > 0)).cumsum(axis=1), self.neighbours
        )
        weights = (
            np.diff(cumulative_counts, prepend=0) * (1 - cosines + _SMOOTHING) ** -2.0
        )
        total_weights = weights.sum(axis=1)
        return (weights * labels).sum(axis=1) / np.where(
            total_weights > 0, total_weights, 1
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    corpus: DataFrame | None = None,
    neighbours: int = 9,
    max_examples: int = 20_000,
    max_example_bytes: int = 128 << 20,
    strictness: Sequence[float] = (4.0, 3.0),
    min_odds_ratio: float = 10.0,
) -> ToxicityModel:
    """Fit a model by indexing a sample of labelled examples. It stores each one's distinct words.

    Args:
        docs: The documents that the labels refer to.
        labels: Rows of ``doc_id`` and ``toxic`` (0 or 1), read as in ``sample_labelled_examples``.
        corpus: The documents used to compute IDF, without sampling. Defaults to ``docs``.
        neighbours: Number of nearest examples that vote.
        max_examples: Maximum number of labelled documents to sample.
        max_example_bytes: Maximum total text size of the sample. This bounds what is collected and
            broadcast: no part of the model exceeds a small multiple of it.
        strictness: One factor per round of term selection. A term's G statistic must reach this
            factor times the log of the number of examples. Later rounds use only examples that
            contain no selected term, where rare terms stand out and spurious ones do not.
        min_odds_ratio: Minimum toxicity odds ratio for a term to be selected.
    """
    examples = sample_labelled_examples(
        docs, labels, "toxic", max_examples, max_example_bytes
    )
    selected_terms: list[str] = []
    for factor in strictness:
        remaining_examples = (
            _filter_examples_without_terms(examples, selected_terms)
            if selected_terms
            else examples
        )
        selected_terms += _select_discriminative_terms(
            remaining_examples, factor, min_odds_ratio
        )
    vocabulary = pa.array([OTHER_TERMS, *selected_terms])
    broadcast = docs.sparkSession.sparkContext.broadcast
    words = broadcast(_collect_distinct_words(examples))
    idf, word_idf = _compute_idf(docs if corpus is None else corpus, vocabulary, words)
    model = _index_examples(
        examples, vocabulary, idf, words, broadcast(word_idf), neighbours
    )
    return replace(model, calibration=_calibrate(model, examples))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_evidence: int = 3
) -> DataFrame:
    """Add a ``toxicity`` score (0 to 1) and the nearest examples as ``evidence``, without a shuffle.

    ``evidence`` is an array of ``doc_id``, ``toxic`` and ``cosine`` structs, nearest first, with
    ties in the fixed index order. A null, empty or wordless text has no neighbours and is scored
    as a vote of 0. A model without examples gives every text a score near 0. Duplicate rows get
    the same score, and existing columns with the output names are replaced. Empty input returns
    no rows.
    """
    evidence_type = pa.struct(
        {"doc_id": model.example_ids.type, "toxic": "int32", "cosine": "float64"}
    )
    result_type = pa.struct(
        {"toxicity": pa.float64(), "evidence": pa.list_(evidence_type)}
    )
    intercept, slope = model.calibration

    def score_batch(texts: pa.Array) -> pa.Array:
        example_indices, cosines = model.nearest(texts, model.neighbours)
        scores = sigmoid(intercept + slope * model.votes(example_indices, cosines))
        evidence_mask = (cosines > 0) & (np.arange(model.neighbours) < max_evidence)
        evidence_indices = example_indices[evidence_mask]
        evidence_fields = (
            model.example_ids.take(evidence_indices),
            model.labels[evidence_indices],
            cosines[evidence_mask],
        )
        evidence_structs = pa.StructArray.from_arrays(
            evidence_fields, evidence_type.names
        ).cast(evidence_type)
        evidence_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(evidence_mask.sum(axis=1)), evidence_structs
        )
        return pa.StructArray.from_arrays([scores, evidence_lists], result_type.names)

    score_columns = inline(array(map_texts("text", score_batch, result_type)))
    return docs.drop(*result_type.names).select("*", score_columns)


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> SparseVectors:
    """Count the vocabulary terms in each text. Entry 0 counts out-of-vocabulary words."""
    return _count_terms(*_terms(texts), vocabulary)[0]


def _count_terms(
    rows: np.ndarray, word_ids: np.ndarray, forms: list[pa.Array], vocabulary: pa.Array
) -> tuple[SparseVectors, np.ndarray]:
    """Return vocabulary term counts and a mask of the tokens that match a discriminative term."""
    form_term_ids = np.stack(
        [pc.index_in(form, vocabulary).fill_null(0).to_numpy() for form in forms]
    )
    in_vocabulary = form_term_ids.any(axis=0)[word_ids]
    term_ids = form_term_ids[:, word_ids[in_vocabulary]]
    flat_indices = (rows[in_vocabulary] * len(vocabulary) + term_ids)[term_ids > 0]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    other_counts = np.bincount(rows[~in_vocabulary])
    flat_indices = np.append(
        flat_indices, np.flatnonzero(other_counts) * len(vocabulary)
    )
    order = np.argsort(flat_indices)
    counts = np.append(counts, other_counts[other_counts > 0])
    return (
        SparseVectors(*np.divmod(flat_indices[order], len(vocabulary)), counts[order]),
        in_vocabulary,
    )


def _count_terms_and_other_words(
    texts: pa.Array, vocabulary: pa.Array, known_words: pa.Array
) -> tuple[SparseVectors, SparseVectors]:
    """Return ``term_counts`` and the count of each other word. New ids follow ``known_words``."""
    rows, word_ids, forms = _terms(texts)
    by_term, in_vocabulary = _count_terms(rows, word_ids, forms, vocabulary)
    encoded = pc.dictionary_encode(forms[0])
    num_ids = len(known_words) + len(encoded.dictionary)
    id_map = np.arange(len(known_words), num_ids)
    known_positions = (
        pc.index_in(known_words, encoded.dictionary).fill_null(-1).to_numpy()
    )
    id_map[known_positions[known_positions >= 0]] = np.flatnonzero(known_positions >= 0)
    flat_indices = (
        rows[~in_vocabulary] * num_ids
        + id_map[encoded.indices.to_numpy()][word_ids[~in_vocabulary]]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return by_term, SparseVectors(*np.divmod(flat_indices, num_ids), counts)


def _vectorise_texts(
    texts: pa.Array,
    vocabulary: pa.Array,
    idf: np.ndarray,
    words: pa.Array,
    word_idf: np.ndarray,
) -> SparseVectors:
    """Build a unit TF-IDF vector per text, with vocabulary dimensions followed by other words."""
    by_term, by_word = map(
        _normalised_tf_idf,
        _count_terms_and_other_words(texts, vocabulary, words),
        (idf, word_idf),
    )
    is_shared_dim = by_term.terms == 0
    shared_weights = np.bincount(
        by_term.rows[is_shared_dim], by_term.values[is_shared_dim], len(texts)
    )
    word_weights = (
        by_word.values * shared_weights[by_word.rows] * math.sqrt(_OTHER_WORD_WEIGHT)
    )
    term_weights = by_term.values * np.where(
        is_shared_dim, math.sqrt(1 - _OTHER_WORD_WEIGHT), 1
    )
    insert_positions = by_word.rows.searchsorted(by_term.rows)
    word_entries = (by_word.rows, len(vocabulary) + by_word.terms, word_weights)
    term_entries = (*by_term[:2], term_weights)
    return SparseVectors(
        *(
            np.insert(word_array, insert_positions, term_array)
            for word_array, term_array in zip(word_entries, term_entries)
        )
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Tokenise texts, returning each token's row and word id, and the terms of each distinct word.

    Words are lower-cased runs of letters, marks and digits. A word's terms are the word itself and
    its stems. A stem is null if the word is too short.
    """
    chunks = pc.utf8_split_whitespace(texts)
    encoded = pc.dictionary_encode(chunks.flatten())
    # The regex is slow, so run it once per distinct chunk and skip ASCII alphanumeric chunks.
    lowercased = pc.utf8_lower(encoded.dictionary)
    needs_regex = pc.invert(pc.ascii_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_regex), r"[^\pL\pM\pN]+", " "
    )
    chunk_words = pc.split_pattern(
        pc.replace_with_mask(lowercased, needs_regex, cleaned), " "
    )
    words = chunk_words.flatten()
    chunk_word_ids = pa.ListArray.from_arrays(
        chunk_words.offsets, np.arange(len(words))
    ).take(encoded.indices)
    word_ids = chunk_word_ids.flatten().to_numpy()
    rows = (
        pc.list_parent_indices(chunks)
        .take(pc.list_parent_indices(chunk_word_ids))
        .to_numpy()
    )
    word_lengths = pc.utf8_length(words).to_numpy()

    def stem(length: int) -> pa.Array:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "-")
        return pc.if_else(word_lengths >= length, stems, None)

    is_non_empty = (word_lengths > 0)[word_ids]
    return (
        rows[is_non_empty],
        word_ids[is_non_empty],
        [words, *map(stem, _STEM_LENGTHS)],
    )


def _normalised_tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF. Term ids beyond the end of ``idf`` use its last value."""
    weights = (1 + np.log(counts.values)) * idf.take(counts.terms, mode="clip")
    norms = np.sqrt(np.bincount(counts.rows, weights**2))
    return counts._replace(values=weights / norms[counts.rows])


def _filter_examples_without_terms(
    examples: DataFrame, terms: Sequence[str]
) -> DataFrame:
    vocabulary = pa.array([OTHER_TERMS, *terms])

    def contains_no_terms(texts: pa.Array) -> pa.Array:
        counts = term_counts(texts, vocabulary)
        return pa.array(
            np.bincount(counts.rows[counts.terms > 0], minlength=len(texts)) == 0
        )

    return stage(examples.where(map_texts("text", contains_no_terms, pa.bool_())))


def _select_discriminative_terms(
    examples: DataFrame, strictness: float, min_odds_ratio: float
) -> list[str]:
    """Select terms whose presence or repetition is significantly and strongly linked to toxicity.

    Terms are returned by descending G statistic. Duplicate texts count only once.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield from _count_term_frequencies_by_label(
                    batch["text"][row_slice], batch["label"][row_slice].to_numpy()
                )

    class_totals = examples.agg(*(count_if(col("label") == y) for y in (1, 0))).first()
    if not all(class_totals):
        return []
    term_stats = (
        examples.select("label", make_valid_utf8("text").alias("text"))
        .mapInArrow(
            count_partition_terms, "term string, least long, toxic long, clean long"
        )
        .where(F.length("term") > 0)
        .groupBy("term", "least")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    with_term = col("toxic"), col("clean")
    without_term = class_totals[0] - with_term[0], class_totals[1] - with_term[1]
    g_statistic = 2 * sum(
        when(
            observed > 0,
            observed * log(observed / sum(counts) * sum(class_totals) / class_total),
        ).otherwise(0)
        for counts in (with_term, without_term)
        for observed, class_total in zip(counts, class_totals)
    )
    odds_ratio = (
        (with_term[0] + 0.5)
        / (with_term[1] + 0.5)
        * (without_term[1] + 0.5)
        / (without_term[0] + 0.5)
    )
    is_significant = g_statistic >= strictness * math.log(sum(class_totals))
    selected_terms = term_stats.where(
        is_significant & (odds_ratio >= min_odds_ratio)
    ).groupBy("term")
    ranked_terms = selected_terms.agg(F.max(g_statistic).alias("g")).orderBy(
        desc("g"), "term"
    )
    return [row.term for row in ranked_terms.collect()]


def _count_term_frequencies_by_label(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the ``toxic`` and ``clean`` texts containing each ``term`` at ``least`` once or twice."""
    rows, word_ids, forms = _terms(texts)
    for form in forms:
        encoded = pc.dictionary_encode(form, "encode")
        num_terms = max(len(encoded.dictionary), 1)
        flat_indices, frequencies = np.unique(
            rows * num_terms + encoded.indices.to_numpy()[word_ids], return_counts=True
        )
        for min_frequency in (1, 2):
            row_ids, term_ids = np.divmod(
                flat_indices[frequencies >= min_frequency], num_terms
            )
            toxic_counts, clean_counts = (
                np.bincount(term_ids[labels[row_ids] == y], minlength=num_terms)
                for y in (1, 0)
            )
            observed_ids = np.flatnonzero(toxic_counts + clean_counts)
            counts = (
                np.full(len(observed_ids), min_frequency),
                toxic_counts[observed_ids],
                clean_counts[observed_ids],
            )
            columns = [encoded.dictionary.take(observed_ids), *counts]
            yield pa.record_batch(columns, ["term", "least", "toxic", "clean"])


def _collect_distinct_words(examples: DataFrame) -> pa.Array:
    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for row_slice in iter_text_slices(texts):
                yield pa.record_batch({"word": _terms(texts[row_slice])[2][0].unique()})

    words = examples.select(make_valid_utf8("text")).mapInArrow(
        extract_words, "word string"
    )
    return words.distinct().toArrow()["word"].combine_chunks().sort()


def _compute_idf(
    corpus: DataFrame, vocabulary: pa.Array, words: Broadcast[pa.Array]
) -> list[np.ndarray]:
    """Compute IDF for the vocabulary and the words. A final entry gives unseen words the maximum."""
    num_features = len(vocabulary) + len(words.value)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count the documents containing each term and word. The last slot counts all documents."""
        doc_freqs = np.zeros(num_features + 1, np.int64)
        for (texts,) in (batch.columns for batch in batches):
            doc_freqs[-1] += len(texts)
            for row_slice in iter_text_slices(texts):
                by_term, by_word = _count_terms_and_other_words(
                    texts[row_slice], vocabulary, words.value
                )
                term_ids = np.append(by_term.terms, len(vocabulary) + by_word.terms)
                doc_freqs += np.bincount(
                    term_ids[term_ids < num_features], minlength=len(doc_freqs)
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "held": doc_freqs[doc_freqs > 0]}
        )

    texts = corpus.select(make_valid_utf8(text_or_empty()).alias("text"))
    term_totals = (
        texts.mapInArrow(count_doc_frequencies, "term long, held long")
        .groupBy("term")
        .sum("held")
    )
    term_ids, doc_counts = (
        column.to_numpy() for column in term_totals.toArrow().columns
    )
    doc_freqs = np.bincount(term_ids, doc_counts, num_features + 1)
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 0)))
    return np.split(idf, [len(vocabulary)])


def _index_examples(
    examples: DataFrame,
    vocabulary: pa.Array,
    idf: np.ndarray,
    words: Broadcast[pa.Array],
    word_idf: Broadcast[np.ndarray],
    neighbours: int,
) -> ToxicityModel:
    """Build an uncalibrated model, sorting examples by ascending weight in the shared dimension.

    Examples dominated by discriminative terms come first, in small blocks that ordinary texts can
    skip. The rest are clustered by vocabulary into large blocks, so a text from another cluster
    reads few postings or none. Equal weights are ordered by hash, so ties favour neither label.
    """
    result_type = pa.struct(
        {"terms": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}
    )

    def vectorise_batch(texts: pa.Array) -> pa.Array:
        rows, terms, weights = _vectorise_texts(
            texts, vocabulary, idf, words.value, word_idf.value
        )
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        entries = terms.astype(np.int32), weights.astype(np.float32)
        list_columns = [pa.ListArray.from_arrays(offsets, values) for values in entries]
        return pa.StructArray.from_arrays(list_columns, result_type.names)

    vectors = inline(array(map_texts("text", vectorise_batch, result_type)))
    shared_weight = when(get("terms", 0) == 0, get("weights", 0)).otherwise(0)
    sort_keys = shared_weight.alias("ordinary"), xxhash64("doc_id").alias("draw")
    table = (
        examples.select("doc_id", "label", "copies", vectors)
        .select("*", *sort_keys)
        .toArrow()
    )
    table = table.sort_by(
        [("ordinary", "ascending"), ("draw", "ascending")]
    ).combine_chunks()
    pa.default_memory_pool().release_unused()
    # For a text with no discriminative terms, examples below this weight rank behind any that also have none.
    num_discriminative = int(
        table["ordinary"].to_numpy().searchsorted((1 - _OTHER_WORD_WEIGHT) ** 1.5)
    )

    def to_sparse_arrays(rows: pa.Table) -> list[np.ndarray]:
        entries = (pc.list_flatten(rows[name]) for name in result_type.names)
        return [
            column.to_numpy()
            for column in (pc.list_value_length(rows["terms"]), *entries)
        ]

    cluster_ids = cluster_by_vocabulary(
        *to_sparse_arrays(table[num_discriminative:])[:2]
    )
    # Each block adds overhead for every text, so merge clusters that are too small to fill one.
    cluster_ids[np.bincount(cluster_ids)[cluster_ids] < _SMALL_BLOCK] = -1
    blocks = list(batched(range(num_discriminative), _SMALL_BLOCK))
    for cluster_id in np.unique(cluster_ids):
        blocks += batched(
            num_discriminative + np.flatnonzero(cluster_ids == cluster_id), _LARGE_BLOCK
        )
    postings = [
        next(build_block_postings(*to_sparse_arrays(table.take(list(rows))), [0]))
        for rows in blocks
    ]
    metadata = table.select(["doc_id", "label", "copies"]).take(
        np.fromiter(chain(*blocks), int)
    )
    metadata_arrays = (
        metadata["doc_id"].combine_chunks(),
        metadata["label"].to_numpy(),
        metadata["copies"].to_numpy(),
    )
    del table
    pa.default_memory_pool().release_unused()

    postings_broadcast = examples.sparkSession.sparkContext.broadcast(
        {"postings": postings}
    )
    return ToxicityModel(
        vocabulary,
        idf,
        words,
        word_idf,
        postings_broadcast,
        *metadata_arrays,
        neighbours,
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on the examples' leave-one-out votes.

    One unanimous vote per class is added, so the fit works with few examples or a single class.
    """
    result_type = pa.struct(
        {"examples": pa.list_(pa.int64()), "cosines": pa.list_(pa.float64())}
    )
    k = model.neighbours + 1

    def find_neighbours(texts: pa.Array) -> pa.Array:
        return pa.array(list(zip(*model.nearest(texts, k))), result_type)

    neighbour_columns = inline(array(map_texts("text", find_neighbours, result_type)))
    results = (
        examples.select("doc_id", "label", neighbour_columns)
        .toArrow()
        .sort_by("doc_id")
    )
    neighbour_indices, cosines = (
        pc.list_flatten(results[name]).to_numpy().reshape(-1, k)
        for name in result_type.names
    )
    self_indices = pc.index_in(results["doc_id"], model.example_ids).to_numpy()
    votes = np.append(
        [0, 1],
        model.votes(
            neighbour_indices, cosines * (neighbour_indices != self_indices[:, None])
        ),
    )
    targets = np.append([0, 1], results["label"])
    design_matrix = np.column_stack([np.ones(len(votes)), votes])
    return tuple(
        fit_ridge(
            design_matrix, targets, np.ones(len(votes)), np.full(2, 0.01)
        ).tolist()
    )
