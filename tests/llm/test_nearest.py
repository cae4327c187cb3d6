"""Tests for multi-index hashing: exact Hamming range search and high nearest-neighbour recall."""

import numpy as np
import pytest

from gavelpost.llm import nearest
from gavelpost.llm.multi_index import MultiIndex, fit_coder, hamming
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    embeddings,
    with_conflicting_columns,
)
from tests.support import make_df, values


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 11, 26, 64, 90])
def test_probing_retrieves_every_code_within_radius(radius):
    rng = np.random.default_rng(0)
    bits = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(bits, axis=1).view(np.uint16)
    index = MultiIndex(codes)
    for code in codes[:30]:
        expected = np.flatnonzero(hamming(codes, code) <= radius)
        assert list(index.within(code, radius)) == list(expected)


@pytest.mark.parametrize("size", [2048, 16_384])
def test_probing_scans_few_candidates_for_clustered_vectors(size, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((size // 32, 64)).repeat(32, axis=0)
    vectors = rng.permutation(centres + 0.2 * rng.standard_normal((size, 64)))
    codes = fit_coder(vectors[:2048], 256, seed=0).codes(vectors)
    true_neighbours = [
        np.argsort(np.linalg.norm(vectors - point, axis=1))[1:11]
        for point in vectors[:50]
    ]
    radius = max(
        hamming(codes[rows], code).max() for rows, code in zip(true_neighbours, codes)
    )
    index, candidate_counts = MultiIndex(codes), []

    def hamming_spy(candidates, code):
        candidate_counts.append(len(candidates))
        return hamming(candidates, code)

    monkeypatch.setattr("gavelpost.llm.multi_index.hamming", hamming_spy)
    assert all(
        set(rows) <= set(index.within(code, radius))
        for rows, code in zip(true_neighbours, codes)
    )
    assert np.mean(candidate_counts) < size / 10


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    sample = rng.choice([-1.0, 1.0], (1000, 16)) @ rotation
    directions = fit_coder(sample, 16, seed=1).directions
    assert directions.T @ directions == pytest.approx(np.eye(16), abs=1e-9)
    assert abs(sample @ directions).mean() > abs(sample).mean() + 0.03


def test_recall_and_scores_against_brute_force(spread_spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.standard_normal((2000, 32)) * rng.uniform(0.8, 1.2, (2000, 1))
    vectors = rng.permutation(np.vstack([random_vectors, np.ones((1000, 32))])).astype(
        np.float32
    )
    df = embeddings(spread_spark, vectors)
    index = nearest.build_index(df, sample_size=500)
    results = values(
        nearest.search(index, df.where("vec_id % 25 = 0"), 700, block_rows=50)
    )
    assert index[32].radius < 128 and [row[:2] for row in results] == [
        (query, rank) for query in range(0, 3000, 25) for rank in range(1, 11)
    ]

    hits = []
    for query in range(0, 3000, 25):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query], axis=1)
        distances[query] = np.inf
        ranked = [
            (score, vec_id)
            for query_id, _, vec_id, score in results
            if query_id == query
        ]
        scores, ids = map(list, zip(*ranked))
        assert ranked == sorted(ranked) and scores == pytest.approx(
            distances[ids], abs=1e-12
        )
        true_neighbours = np.argsort(distances, kind="stable")[:10]
        assert distances[true_neighbours[-1]] > 0 or ids == list(true_neighbours)
        hits += [
            n in true_neighbours for n in ids if distances[true_neighbours[-1]] > 0
        ]
    assert np.mean(hits) >= 0.9


def test_outlier_queries_return_exact_neighbours_across_shards(spread_spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((50, 32)).repeat(30, axis=0)
    vectors = (centres + 0.01 * rng.standard_normal((1500, 32))).astype(np.float32)
    index = nearest.build_index(embeddings(spread_spark, vectors), sample_size=500)
    outliers = dict(
        enumerate(rng.standard_normal((8, 32)).astype(np.float32), start=2000)
    )
    outlier_rows = [(n, point.tolist(), 0) for n, point in outliers.items()]
    queries_df = embeddings(spread_spark, vectors[:2], more=outlier_rows)
    results = values(nearest.search(index, queries_df, shard_rows=200, block_rows=4))
    assert [row[:2] for row in results] == [
        (n, r) for n in (0, 1, *outliers) for r in range(1, 11)
    ]
    for query, point in outliers.items():
        true_neighbours = np.argsort(
            np.linalg.norm(vectors.astype(float) - point, axis=1)
        )[:10]
        assert [
            vec_id for query_id, _, vec_id, _ in results if query_id == query
        ] == list(true_neighbours)


def test_small_edge_case_input_returns_all_valid_candidates(spread_spark):
    rows = [
        (0, [1.0, 0.0], None),
        (0, [1.0, 0.0], None),
        (1, [-2.0, 4.0], 1),
        (2, [1.0, 1.0], 1),
        (3, [1.0, -1.0], 1),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1.0, 0.0, 2.0], 1),
        (6, [1.0], 1),
        (None, [1.0, 0.0], 1),
        *((n, vector, 1) for n, vector in enumerate(INVALID_VECTORS, start=10)),
    ]
    df = with_conflicting_columns(
        make_df(spread_spark, rows, EMBEDDING_SCHEMA), "code", "score", "shard"
    )
    result_df = nearest.search(
        nearest.build_index(df), df.where("vec_id NOT IN (1, 2, 3)")
    )
    expected_3d = [(4, 1, 5, 2.0), (5, 1, 4, 2.0)]
    assert values(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
        *expected_3d,
    ]
