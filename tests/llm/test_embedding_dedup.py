"""Tests that near-duplicate links and connected components match a brute-force comparison."""

import numpy as np
import pyarrow as pa
import pytest

from gavelpost.llm.components import condense_batches
from gavelpost.llm.embedding_dedup import RecallError, find_near_duplicate_vectors
from gavelpost.llm.neighbour_descent import (
    NNDescentConfig,
    _progress,
    _with_neighbour_list_stats,
)
from gavelpost.llm.sketches import cosine_upper_bounds, quantise
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    embeddings,
    with_conflicting_columns,
)
from tests.llm.plain import connected_components
from tests.support import make_df, values

AUDIT_COLUMNS = "audited_recall", "audited_links"


def make_cluster(rng, size, noise):
    return rng.standard_normal(24) + noise * rng.standard_normal((size, 24))


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, links, component_ids[n], component_ids[n] == n)
        for n, links in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("length", [1, 2, 24, 1536])
@pytest.mark.parametrize("dominance", [0, 5])
def test_sketches_give_tight_cosine_upper_bounds(length, dominance):
    vectors = np.random.default_rng(length).standard_normal((200, length))
    vectors[:, 0] += dominance * length**0.5
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = cosine_upper_bounds(quantise(unit_vectors)) - unit_vectors @ unit_vectors.T
    assert -1e-12 < slack.min() and slack.max() < 0.05


@pytest.mark.parametrize(
    ("most_held", "most_left"), [(100, 6000), (700, 300), (10**6, 300)]
)
def test_condensing_edges_preserves_components_and_row_counts(most_held, most_left):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 300, 3000)
    edges = pa.table(
        {"a": a, "b": a // 50 * 50 + rng.integers(0, 50, 3000), "rows": a % 3}
    )
    condensed = pa.Table.from_batches(condense_batches(edges.to_batches(64), most_held))

    def summarise(table):
        a, b, rows = (column.to_pylist() for column in table.columns)
        return (
            connected_components(range(300), list(zip(a, b))),
            np.bincount(a, rows, 300).tolist(),
        )

    assert summarise(condensed) == summarise(edges) and len(condensed) <= most_left
    assert not list(condense_batches([], most_held))


def test_pairs_chains_and_dense_clusters_match_brute_force(spread_spark):
    rng = np.random.default_rng(0)
    chain = np.zeros((20, 24))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(20) * 0.15), np.sin(
        np.arange(20) * 0.15
    )
    cluster_specs = [(2, 0.1)] * 40 + [(12, 0.05), (80, 0.01), (250, 0.13), (60, 0)]
    clusters = [make_cluster(rng, *spec) for spec in cluster_specs]
    vectors = np.vstack(
        [rng.standard_normal((300, 24)), chain, *clusters, clusters[-2][:9]]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    config = NNDescentConfig(neighbours=4, max_neighbours=32, block_rows=96)
    result_df = find_near_duplicate_vectors(
        embeddings(spread_spark, vectors, labels), effort=config
    )
    assert values(result_df.drop(*AUDIT_COLUMNS)) == brute_force_dedup(vectors, labels)
    assert set(values(result_df, "audited_recall")) == {1.0}


def test_linked_dense_clusters_form_one_component(spark):
    rng = np.random.default_rng(2)
    centres = make_cluster(rng, 3, 0.09)
    vectors = (
        centres.repeat(70, axis=0) + 0.002 * rng.standard_normal((210, 24))
    ).astype("f4")
    expected = brute_force_dedup(vectors, np.zeros(210))
    assert {component_id for _, _, component_id, _ in expected} == {0}
    result_df = find_near_duplicate_vectors(embeddings(spark, vectors))
    assert values(result_df.drop(*AUDIT_COLUMNS)) == expected


def test_nn_descent_recovers_from_poor_initialisation_and_audit_reports_recall(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([make_cluster(rng, 10, 0.1) for _ in range(40)]).astype(
        np.float32
    )
    true_links = [row[1] for row in brute_force_dedup(vectors, np.zeros(400))]

    def measure_recall(max_sweeps, **overrides):
        config = NNDescentConfig(
            neighbours=4, trees=1, block_rows=24, max_sweeps=max_sweeps, **overrides
        )
        rows = find_near_duplicate_vectors(
            embeddings(spark, vectors), effort=config
        ).collect()
        recall = np.mean(
            [r.n_links / true_links[r.vec_id] for r in rows if true_links[r.vec_id]]
        )
        assert abs(rows[0].audited_recall - recall) < 0.01
        return recall

    assert measure_recall(0, target_recall=0) < 0.9 and measure_recall(6) >= 0.99
    with pytest.raises(RecallError, match="recall is only"):
        measure_recall(0)


def test_audit_expands_sample_to_find_rare_links_or_reports_null_recall(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.standard_normal((300, 24)), make_cluster(rng, 2, 0.01)])

    def run_audit(input_vectors):
        config = NNDescentConfig(audit_size=20, max_sweeps=0)
        result_df = find_near_duplicate_vectors(
            embeddings(spark, input_vectors), effort=config
        )
        return set(values(result_df, *AUDIT_COLUMNS))

    assert run_audit(vectors[:-1]) == {(None, 0)} and run_audit(vectors) == {(1.0, 2)}


def test_links_dense_clusters_in_separate_leaves(spark):
    # Two similar directions, each scaled to twenty magnitudes, fill one tree leaf each.
    # Every vector appears twice.
    centres = make_cluster(np.random.default_rng(2), 2, 0.09)
    vectors = np.vstack([centres * scale for scale in range(1, 21)] * 2).astype(
        np.float32
    )
    assert {row[1] for row in brute_force_dedup(vectors, np.zeros(80))} == {79}
    config = NNDescentConfig(
        neighbours=4, max_neighbours=8, trees=1, block_rows=20, max_sweeps=0
    )
    result_df = find_near_duplicate_vectors(embeddings(spark, vectors), effort=config)
    assert (
        values(result_df, "n_links", "component_id", "audited_recall")
        == [(79, 0, 1.0)] * 80
    )


def test_finds_dense_cluster_links_missing_from_neighbour_lists(
    spread_spark, monkeypatch
):
    # Dense clusters on an arc, spaced so that few cross-cluster pairs link, each with one outlier.
    rng = np.random.default_rng(3)
    centres = np.zeros((6, 24))
    centres[:, 0], centres[:, 1] = np.cos(np.arange(6) * 0.204), np.sin(
        np.arange(6) * 0.204
    )
    clusters = centres.repeat(60, axis=0) + 0.001 * rng.standard_normal((360, 24))
    vectors = np.vstack([clusters, centres + 0.204 * np.eye(24)[2:8]]).astype(
        np.float32
    )
    expected = brute_force_dedup(vectors, np.zeros(366))
    assert {component_id for _, _, component_id, _ in expected} == {0}

    monkeypatch.setattr("gavelpost.llm.embedding_dedup._SEARCH_ROWS", 4, raising=False)
    config = NNDescentConfig(
        neighbours=4, max_neighbours=8, trees=3, block_rows=20, max_sweeps=0
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spread_spark, vectors), effort=config
    )
    assert values(result_df.drop(*AUDIT_COLUMNS)) == expected


def test_crowded_nodes_do_not_inflate_early_stopping_recall(spark):
    schema = "node long, crowded boolean, links int, entries array<struct<other: long>>"
    graph_df = make_df(spark, [(1, True, 1, [(5,)]), (2, False, 1, [(3,)])], schema)
    assert _progress(graph_df, {1: [5, 6], 2: [3, 4]}) == (2, 0.5)


def test_high_similarity_neighbour_list_still_accepts_links_at_threshold(spark):
    schema = "entries array<struct<other: long, cosine: double, fresh: boolean>>"
    neighbours_df = make_df(spark, [([(n, 0.999, False) for n in range(8)],)], schema)
    assert (
        _with_neighbour_list_stats(neighbours_df, 0.98, NNDescentConfig()).first().floor
        < 0.98
    )


def test_edge_case_rows_link_only_to_their_duplicates(spread_spark):
    invalid_rows = [
        (n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, start=10)
    ]
    rows = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (None, [1e-30, 2e-30], 1),
        (3, [1.0, 2.0], None),
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], 2),
        (6, [1.0, 2.0, 0.0], 1),
    ]
    df = with_conflicting_columns(
        make_df(spread_spark, rows + invalid_rows, EMBEDDING_SCHEMA),
        "node",
        "point",
        "kept",
    )
    assert values(find_near_duplicate_vectors(df).drop(*AUDIT_COLUMNS)) == [
        (None, 3, 1, False),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        *((n, 0, n, True) for n in (3, 4, 5, 6, *range(10, 22))),
    ]
