"""Tests for text statistics, rule ensemble training and quality scoring on held-out texts."""

import random
import re
import unicodedata
from itertools import pairwise

import numpy as np
import pytest

from gavelpost.llm import quality
from gavelpost.llm.examples import sample_labelled_examples
from gavelpost.llm.logistic import fit_lasso, sigmoid
from gavelpost.llm.rule_ensemble import _find_best_split, fit_rule_ensemble
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import is_single_native_scan
from tests.support import make_df, values

# Transformations that degrade text quality; the first two are no-ops.
TEXT_CORRUPTIONS = (
    str,
    str,
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: " ".join(text.split()[:3] * 40),
)


def reference_statistics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line]

    def fraction(items, predicate):
        return sum(map(predicate, items)) / max(len(items), 1)

    return {
        "words": len(words),
        "characters_per_word": len(text) / max(len(words), 1),
        "words_per_line": len(words) / max(len(lines), 1),
        "capital_share": fraction(
            text, lambda char: unicodedata.category(char) == "Lu"
        ),
        "digit_share": fraction(text, lambda char: char in "0123456789"),
        "symbol_share": fraction(text, lambda char: char in "#$%&*+/<=>@[\\]^_`{|}~"),
        "punctuation_share": fraction(text, lambda char: char in "!,.:;?"),
        "short_word_share": fraction(words, lambda word: len(word) in (2, 3)),
        "stutter_share": sum(a == b for a, b in pairwise(words)) / max(len(words), 1),
        "repeated_word_share": (len(words) - len(set(words))) / max(len(words), 1),
        "repeated_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        "finished_line_share": fraction(
            lines, lambda line: line.rstrip(" ").endswith((*'.!?"',))
        ),
    }


def test_statistics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    tokens = [
        *map(chr, range(32, 127)),
        *"ÄßЖж字😀\t\r\xa0",
        *[" ", "\n", " go ", ".\n"] * 15,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(200)]
    docs = documents(spark, texts, EDGE_CASE_DOCUMENTS)
    for text, stats in docs.select("text", quality.text_statistics()).collect():
        assert stats.asDict() == pytest.approx(reference_statistics(text or ""))


@pytest.mark.parametrize("seed", range(5))
def test_best_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    feature = rng.integers(0, 15, 60).astype(float)
    residuals = rng.standard_normal(60)

    def split_gain(threshold):
        sides = residuals[feature <= threshold], residuals[feature > threshold]
        sse_reduction = 60 * residuals.var() - sum(
            len(side) * side.var() for side in sides
        )
        return sse_reduction if min(map(len, sides)) >= 3 else 0

    best = max(
        ((low + high) / 2 for low, high in pairwise(np.unique(feature))), key=split_gain
    )
    assert _find_best_split(feature, residuals) == pytest.approx(
        (split_gain(best), best)
    )


def test_statistics_of_short_and_null_texts(spark):
    docs = documents(spark, ["Go go go #1.\nok\nok", None])
    text_stats, null_stats = (
        row[0].asDict() for row in docs.select(quality.text_statistics()).collect()
    )
    assert set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "words": 6,
            "characters_per_word": 3,
            "words_per_line": 2,
            **{
                f"{name}_share": 1 / 18
                for name in ("capital", "digit", "symbol", "punctuation")
            },
            "short_word_share": 1,
            "stutter_share": 2 / 6,
            "repeated_word_share": 2 / 6,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 30)) < 0.4
    targets = (
        rng.random(4000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso(features, targets, 0.02)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - targets) / 4000
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)
        and abs(gradient[2:]).max() < 0.02
    )


def test_rule_ensemble_learns_conjunction_and_ignores_noise():
    a, b, noise = np.random.default_rng(0).random((3, 3000))
    labels = ((a > 0.5) & (b <= 0.3)).astype(float)
    model = fit_rule_ensemble({"a": a, "b": b, "noise": noise}, labels, 30, 3, 1e-3)
    top_rule = sorted(
        (c.statistic, c.above, round(c.threshold, 1)) for c in [*model.weights][0]
    )
    assert top_rule == [("a", True, 0.5), ("b", False, 0.3)]
    assert len(model.weights) <= 10 and model.statistics == ["a", "b"]


def test_compiled_rules_score_held_out_texts(spark, sample_data):
    texts = [TEXT_CORRUPTIONS[n % 5](prose(n, 30 + n % 200)) for n in range(400)]
    docs = with_conflicting_columns(
        documents(spark, texts, EDGE_CASE_DOCUMENTS), "quality_score", "label", "words"
    )
    labels = make_df(
        spark, [(n, int(n % 5 < 2), None) for n in range(250)], LABEL_SCHEMA
    )
    model = quality.fit_quality(docs, labels)
    scored_df = quality.score_quality(docs, model).withColumn(
        "all", quality.text_statistics()
    )
    rows = scored_df.collect()
    assert (
        np.mean([(r.quality_score >= 0.5) == (r.doc_id % 5 < 2) for r in rows[250:400]])
        >= 0.98
    )
    for row in rows:
        matched_weights = [
            w
            for rule, w in model.weights.items()
            if all(c.holds(row.all) for c in rule)
        ]
        assert row.quality_score == pytest.approx(
            sigmoid(model.intercept + sum(matched_weights))
        )
        assert len(row.quality_rules) == len(matched_weights)
    parquet_df = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    assert is_single_native_scan(quality.score_quality(parquet_df, model))


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (1, 0.9), (0, 0.1)])
def test_single_class_or_null_labels_give_constant_score(spark, label, score):
    docs = documents(spark, map(prose, range(4)), EDGE_CASE_DOCUMENTS)
    model = quality.fit_quality(
        docs, make_df(spark, [(n, label, 0) for n in range(4)], LABEL_SCHEMA)
    )
    scores = values(quality.score_quality(docs, model), "quality_score")
    assert scores == pytest.approx([score] * 12, abs=1e-3)


def test_sampled_examples_respect_limits_and_include_duplicate_counts(spread_spark):
    docs = documents(
        spread_spark, [prose(n % 20) for n in range(60)], EDGE_CASE_DOCUMENTS
    )
    edge_case_labels = [
        (1001, 0, 0),
        (1001, 1, 0),
        (1002, None, 0),
        (None, 1, 0),
        (9999, 1, 0),
    ]
    labels = make_df(
        spread_spark, [(n, 0, 0) for n in range(60)] + edge_case_labels, LABEL_SCHEMA
    )
    examples = values(
        sample_labelled_examples(docs, labels, "quality", 100).drop("text")
    )
    assert examples == [*((n, 0, 3) for n in range(20)), (1001, 1, 1)]
    capped_texts = values(
        sample_labelled_examples(docs, labels, "quality", 100, most_bytes=3000), "text"
    )
    assert 2000 < sum(len(text.encode()) for text in capped_texts) <= 3000
    assert 1 <= sample_labelled_examples(docs, labels, "quality", 5).count() <= 5
