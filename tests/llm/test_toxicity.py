"""Tests for exact nearest-neighbour search and k-NN toxicity scoring. The insults are fictitious."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gavelpost.llm import toxicity
from gavelpost.llm.block_max import (
    BlockMaxIndex,
    SparseVectors,
    build_block_postings,
    cluster_by_vocabulary,
)
from tests.llm.corpus import (
    LABEL_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, values

INSULTS = ["Zorkwit", "blargface!", "(snivelgrub)", "QUONK,"]


def text_of(number):
    rng = random.Random(number)
    words = prose(number, rng.randint(20, 300)).split(" ")
    for insult in rng.choices(INSULTS, k=rng.randint(1, 4) if number % 6 == 0 else 0):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def fitted(spark):
    texts = [*map(text_of, range(600)), f"{LONG_TEXT} zorkwit quonk quonk"]
    docs = with_conflicting_columns(
        documents(spark, texts, EDGE_CASE_DOCUMENTS), "toxicity", "label", "term"
    )
    labels = make_df(
        spark, [(n, None, int(n % 6 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(docs, labels)
    return model, toxicity.score_toxicity(docs, model).collect()


def build_index_and_queries(dense, block_size, first_light):
    """Return a block-max index over the rows of a dense matrix, and those rows as sparse queries."""
    queries = SparseVectors(*np.nonzero(dense), dense[dense > 0])
    block_starts = range(0, len(dense), block_size)
    postings = build_block_postings((dense > 0).sum(axis=1), *queries[1:], block_starts)
    return BlockMaxIndex(list(postings), first_light), queries


def assert_exact_top_k(dense, k, neighbour_indices, neighbour_scores):
    for scores, top_indices, top_scores in zip(
        dense @ dense.T, neighbour_indices, neighbour_scores
    ):
        expected = [n for n in np.argsort(-scores, kind="stable")[:k] if scores[n] > 0]
        assert list(top_indices[top_scores > 0]) == expected
        assert list(top_scores[top_scores > 0]) == list(scores[expected])


@pytest.mark.parametrize("k", [1, 7, 500])
@pytest.mark.parametrize("terms", [40, 900])
def test_block_max_search_matches_brute_force(k, terms):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (300, terms)) / 4 * (rng.random((300, terms)) < 0.1)
    dense[16:24] = 0
    index, queries = build_index_and_queries(dense, block_size=8, first_light=10)
    assert_exact_top_k(dense, k, *index.nearest(queries, 300, k))


def test_word_postings_of_pruned_blocks_are_not_read(monkeypatch):
    # Four languages with 100 words each, plus 10 words shared by every text.
    rng = np.random.default_rng(1)
    language_words = np.kron(np.eye(4), np.ones((50, 100))) * (
        rng.random((200, 400)) < 0.5
    )
    dense = np.hstack([language_words, np.full((200, 10), 0.5)])
    (index, queries), query_counts = (
        build_index_and_queries(dense, block_size=25, first_light=0),
        [],
    )
    for block in index.blocks:

        def spy_scores(sizes, *entries, original_scores=block.scores):
            query_counts.append(len(sizes))
            return original_scores(sizes, *entries)

        monkeypatch.setattr(block, "scores", spy_scores)
    assert_exact_top_k(dense, 3, *index.nearest(queries, 200, 3))
    assert sum(query_counts) == 200 * len(index.blocks) / 4


def test_examples_are_clustered_by_language():
    rng = np.random.default_rng(2)
    languages = rng.choice(3, 400, p=[0.6, 0.25, 0.15])
    has_term = (languages[:, None] == np.arange(300) // 100) & (
        rng.random((400, 300)) < 0.4
    )
    clusters = cluster_by_vocabulary(has_term.sum(axis=1), np.nonzero(has_term)[1])
    assert len(set(clusters)) == len(set(zip(clusters, languages))) == 3


def test_held_out_texts_are_classified_correctly(fitted):
    _, rows = fitted
    assert [row.toxicity >= 0.5 for row in rows[400:601]] == [
        n % 6 == 0 for n in range(400, 601)
    ]
    assert np.mean([row.toxicity for row in rows[400:600]]) == pytest.approx(
        1 / 6, abs=0.02
    )


def test_evidence_has_highest_tf_idf_cosine_similarity(fitted):
    model, rows = fitted
    vocabulary = model.vocabulary.to_pylist()

    def count_terms(text):
        term_counts, oov_counts = Counter(), Counter()
        for word in re.findall(r"[^\W_]+", (text or "").lower()):
            forms = [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)]
            matched_terms = [form for form in forms if form in vocabulary]
            term_counts.update(matched_terms or [toxicity.OTHER_TERMS])
            oov_counts.update([] if matched_terms else [word])
        return term_counts, oov_counts

    def tf_idf(doc_counts, terms, is_known=True):
        weights = np.array(
            [[1 + math.log(c[t]) if t in c else 0 for t in terms] for c in doc_counts]
        )
        weights *= 1 + np.log(
            (1 + len(rows)) / (1 + (weights > 0).sum(axis=0) * is_known)
        )
        return weights[:600] / np.linalg.norm(weights[:600], axis=1, keepdims=True)

    term_counts, oov_counts = zip(*(count_terms(row.text) for row in rows))
    term_vectors = tf_idf(term_counts, vocabulary)
    training_words = set().union(*oov_counts[:400])
    words = sorted(set().union(*oov_counts))
    word_vectors = tf_idf(oov_counts, words, [word in training_words for word in words])
    oov_weights = term_vectors[:, :1]
    unit_vectors = np.hstack(
        [
            term_vectors[:, 1:],
            oov_weights * 0.75**0.5,
            oov_weights * 0.25**0.5 * word_vectors,
        ]
    )
    for row, cosines in zip(rows, unit_vectors @ unit_vectors[:400].T):
        assert [e.cosine for e in row.evidence] == pytest.approx(
            sorted(cosines, reverse=True)[:3]
        )
        assert all(e.cosine == pytest.approx(cosines[e.doc_id]) for e in row.evidence)
        assert all(e.toxic == (e.doc_id % 6 == 0) for e in row.evidence)


def test_toxic_and_clean_texts_skip_block_of_opposite_class(fitted, monkeypatch):
    model, _ = fitted
    toxic_block, clean_block = model.index.blocks
    for text, skipped_block in (
        (text_of(401), toxic_block),
        (f"{prose(1)} {' '.join(INSULTS)}", clean_block),
    ):
        with monkeypatch.context() as patch:
            patch.setattr(
                skipped_block, "scores", lambda *_: pytest.fail("the block was read")
            )
            assert model.nearest(pa.array([text]), 9)[1].all()


def test_texts_without_discriminative_terms_fall_back_to_word_similarity(spark):
    # Text 1 has no insult but is labelled toxic. The last two texts duplicate it and a clean text.
    docs = documents(spark, [*map(text_of, range(400)), text_of(1), text_of(2)])
    labels = make_df(
        spark, [(n, None, int(n % 6 == 0 or n == 1)) for n in range(400)], LABEL_SCHEMA
    )
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    toxic, clean = scored_df.where("doc_id >= 400").orderBy("doc_id").collect()
    assert clean.toxicity < 0.5 <= toxic.toxicity
    for duplicate, original_id in ((toxic, 1), (clean, 2)):
        first, second, _ = duplicate.evidence
        assert (first.doc_id, first.cosine) == (
            original_id,
            pytest.approx(1),
        ) and second.cosine < 0.95


def test_examples_with_shared_long_footer_are_not_deduplicated(spark):
    def make_text(number):
        return f"{prose(number, 25)} {INSULTS[number % 4] * (number % 5 == 0)} {prose(-1, 300)}"

    docs = documents(spark, map(make_text, range(1200)))
    labels = make_df(
        spark, [(n, None, int(n % 5 == 0)) for n in range(1000)], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(docs, labels)
    assert sorted(model.example_ids.to_pylist()) == list(range(1000))
    flagged_df = toxicity.score_toxicity(docs.where("doc_id >= 1000"), model).where(
        "toxicity >= 0.5"
    )
    assert values(flagged_df, "doc_id") == list(range(1000, 1200, 5))


def test_edge_case_rows_are_non_toxic_and_blank_texts_have_no_evidence(fitted):
    edge_case_rows = fitted[1][601:]
    assert all(0 < row.toxicity < 0.1 for row in edge_case_rows)
    assert [len(row.evidence) for row in edge_case_rows] == [0, 0, 0, 3, 3, 3, 3, 3]


def test_empty_labels_give_low_toxicity_scores(spark):
    docs = documents(spark, ["zorkwit", None])
    model = toxicity.fit_toxicity(docs, make_df(spark, [], LABEL_SCHEMA))
    assert max(values(toxicity.score_toxicity(docs, model), "toxicity")) < 0.1
