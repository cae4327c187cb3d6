"""Tests for weighted token budgets capped by supply, and for seeded sampling within each leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from gavelpost.llm.mixing import MixConfig, allocate_leaf_budgets, mix_documents
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, values

EVEN_SPLIT_RECIPE = MixConfig(
    domains={"a": "web", "b": "web", "c": "books"}, tokens=1000, max_epochs=1
)


@pytest.mark.parametrize(
    ("held", "changes", "budgets"),
    [
        ((900, 900, 900), {}, (250, 250, 500)),
        ((100, 900, 900), {}, (100, 400, 500)),
        ((100, 200, 900), {}, (100, 200, 700)),
        ((100, 200, 300), {}, (100, 200, 300)),
        ((100, 200, 900), {"max_epochs": 2}, (200, 300, 500)),
        (
            (900, 900, 900),
            {"weights": {("web",): 3, ("web", "en", "a"): 2}},
            (500, 250, 250),
        ),
        ((900, 100, 900), {"weights": {("web", "en", "a"): 0}}, (0, 100, 900)),
        ((900, 900, 900), {"weights": {("web",): 0, ("books", "en"): 0}}, (0, 0, 0)),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, held, changes, budgets
):
    paths = [["web", "en", "a"], ["web", "en", "b"], ["books", "en", "c"]]
    leaves_df = make_df(spark, zip(paths, held), "path array<string>, tokens bigint")
    budgets_df = allocate_leaf_budgets(leaves_df, replace(EVEN_SPLIT_RECIPE, **changes))
    assert {row.path[2]: row.budget for row in budgets_df.collect()} == dict(
        zip("abc", budgets)
    )


def reference_budgets(leaf_tokens, config, node, node_budget):
    """Recursively split a budget by weight, redistributing any excess over a child's supply."""

    def children(path):
        return {
            leaf[: len(path) + 1] for leaf in leaf_tokens if leaf[: len(path)] == path
        }

    def supply(path):
        return (
            leaf_tokens[path] * config.max_epochs
            if path in leaf_tokens
            else sum(map(supply, children(path)))
        )

    if node in leaf_tokens:
        return {node: node_budget}
    shares = dict.fromkeys(children(node), 0)
    for _ in shares:
        active_weights = {
            child: config.weights[child]
            for child in shares
            if shares[child] < supply(child)
        }
        remaining = node_budget - sum(shares.values())
        for child, weight in active_weights.items():
            shares[child] = min(
                supply(child),
                shares[child] + remaining * weight / sum(active_weights.values()),
            )
    subtree_budgets = (
        reference_budgets(leaf_tokens, config, child, share)
        for child, share in shares.items()
    )
    return {
        leaf: budget for budgets in subtree_budgets for leaf, budget in budgets.items()
    }


@pytest.mark.parametrize("seed", range(2))
def test_random_tree_budgets_match_iterative_redistribution(spark, seed):
    rng = random.Random(seed)
    paths = [
        (rng.choice("xyz"), rng.choice(["en", "de", "fr"]), str(n)) for n in range(30)
    ]
    leaf_tokens = {path: int(10 ** rng.uniform(2, 5)) for path in paths}
    weights = {
        path[:depth]: rng.uniform(0.2, 5) for path in paths for depth in (1, 2, 3)
    }
    config = MixConfig(weights=weights, tokens=sum(leaf_tokens.values()))
    leaves_df = make_df(spark, leaf_tokens.items(), "path array<string>, tokens bigint")
    budgets = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }
    assert sum(budgets.values()) == config.tokens
    # Each of the three levels rounds to whole tokens.
    assert budgets == pytest.approx(
        reference_budgets(leaf_tokens, config, (), config.tokens), abs=3
    )


def test_each_leaf_fills_budget_with_full_epochs_then_shortest_prefix(spread_spark):
    sources = ["a"] * 200 + ["b"] * 60 + ["c"] * 25
    rows = [
        (n, prose(n, 5 + n % 11), "en", source, 0) for n, source in enumerate(sources)
    ]
    docs = make_df(spread_spark, rows, DOCUMENT_SCHEMA)
    config = replace(EVEN_SPLIT_RECIPE, tokens=1200, max_epochs=3, seed=7)

    expected = []
    for source, budget in {"a": 300, "b": 300, "c": 600}.items():
        candidates = []
        for epoch in range(3):
            sort_key = xxhash64(lit(7), lit(epoch), xxhash64("doc_id", "text"))
            sorted_rows = (
                docs.where(col("source") == source).orderBy(sort_key).collect()
            )
            candidates += [
                (row.doc_id, epoch, len(row.text.split())) for row in sorted_rows
            ]
        token_offsets = accumulate((tokens for *_, tokens in candidates), initial=0)
        expected += [
            entry for entry, offset in zip(candidates, token_offsets) if offset < budget
        ]

    assert values(
        mix_documents(docs.repartition(5), config), "doc_id", "epoch", "tokens"
    ) == sorted(expected)
    reseeded_df = mix_documents(docs, replace(config, seed=8))
    assert values(reseeded_df, "doc_id", "epoch", "tokens") != sorted(expected)


def test_edge_case_documents_repeat_in_every_epoch(spread_spark):
    docs = with_conflicting_columns(
        make_df(spread_spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA),
        "path",
        "epoch",
        "rest",
    )
    counts_by_epoch = defaultdict(Counter)
    for row in mix_documents(docs, MixConfig(tokens=10**9)).collect():
        assert row.path == row["odd.name"] == "mine" and row.domain == "other"
        counts_by_epoch[row.epoch][row.doc_id] += 1
    expected_counts = Counter([1001, 1004, 1005, 1005, 1005, None])
    assert counts_by_epoch == {0: expected_counts, 1: expected_counts}


@pytest.mark.parametrize(
    "fault",
    [
        {"max_epochs": 0},
        {"tokens": -1},
        {"weights": {("a",): -1}},
        {"weights": {"a": 1}},
    ],
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        MixConfig(**fault)
