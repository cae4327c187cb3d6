"""Tests that no-random-access (NRA) top-k search matches brute-force pairwise scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelpost.llm import top_scores
from gavelpost.llm.queries import top_inner_products
from gavelpost.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from tests.llm.corpus import (
    INVALID_VECTORS,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, values

VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries.items():
        scores = {i: sum(a * b for a, b in zip(query, v)) for i, v in vectors.items()}
        ranked_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))
        yield from (
            (query_id, rank, i, scores[i])
            for rank, i in enumerate(ranked_ids[:k], start=1)
        )


def search_one_shard(vectors, k):
    ids = np.arange(len(vectors))
    shard = top_scores.build_shard(ids, np.array(vectors))
    return top_scores.search_shard_top_k(shard, ids, np.array(vectors), k)


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.sampled_from([(-2, 2), (0, 9), (-9, 0), (-5000, 5000), (-(10**9), 10**9)]),
)
def test_shard_top_k_matches_brute_force_across_signs_magnitudes_and_ties(data, bounds):
    dim = data.draw(st.integers(1, 5))
    k = data.draw(st.integers(1, 6))
    vector_strategy = st.lists(st.integers(*bounds), min_size=dim, max_size=dim)
    vectors = data.draw(st.lists(vector_strategy, min_size=1, max_size=40))
    result = search_one_shard(vectors, k)
    vectors_by_id = dict(enumerate(vectors))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors_by_id, vectors_by_id, k
        )
    ]
    assert sorted(zip(result["query_id"], result["vec_id"], result["score"])) == sorted(
        expected
    )


def test_search_terminates_early_when_few_vectors_dominate():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 10, (600, 6))
    vectors[:5, :3] += 1000 * np.arange(1, 6)[:, None]
    result = search_one_shard(vectors, 3)
    assert result["depth"].max() < 0.1
    assert (
        result["score"] == (vectors @ vectors.T)[result["query_id"], result["vec_id"]]
    ).all()


def test_distributed_search_matches_brute_force(spread_spark):
    rng = np.random.default_rng(2)
    vectors = {
        3 * n - 50: row for n, row in enumerate(rng.integers(-9, 9, (300, 6)).tolist())
    }
    vectors |= {1000 + n: [8] * 6 for n in range(150)} | {
        2000: [],
        2001: [9],
        2002: [0] * 6,
    }
    queries = {i: vectors[i] for i in vectors if i % 4 < 2} | {5000: [1] * 9}
    vectors_df, queries_df = (
        with_conflicting_columns(
            make_df(spread_spark, side.items(), VECTOR_SCHEMA), "shard", "tile", "score"
        )
        for side in (vectors, queries)
    )
    result_df = top_scores.search(
        top_scores.build_sorted_list_index(vectors_df, shard_cells=400), queries_df, k=4
    )
    assert values(result_df.drop("depth")) == sorted(
        brute_force_top_k(vectors, queries, 4)
    )


def test_search_handles_nulls_duplicate_ids_and_int64_overflow(spark):
    rows = [(1, [2**40]), (2, [2**41]), (2, [2**40]), (4, [-3])]
    rows += [(2, None), (3, [None]), (None, [1])]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    result_df = top_scores.search(
        top_scores.build_sorted_list_index(vectors_df), vectors_df.where("vec_id <> 2")
    )
    assert values(result_df.drop("depth")) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, -3 * 2**40),
        (4, 1, 1, -3 * 2**40),
        (4, 2, 2, -3 * 2**40),
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(spark, sample_data, tmp_path, tables):
    edge_case_vectors = [
        *INVALID_VECTORS,
        [-0.001, 0.5],
        [0.25],
        [-0.001, 0.5],
        [1e6, -1e6],
    ]
    folder = str(sample_data / "sf0.1")
    if tables == "odd":
        folder = write_corpus(
            spark,
            tmp_path,
            vectors=[(50 * n, v, 0) for n, v in enumerate(edge_case_vectors)],
        )
    expected = run_corpus_sql(TOP_INNER_PRODUCTS_SQL, folder)
    assert_same_rows(top_inner_products(spark, folder).toArrow(), expected)
