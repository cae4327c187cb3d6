"""Tests that the filter audit matches applying the filters sequentially in every order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from gavelpost.llm.filter_audit import PackedCounters, audit_filters, profile_documents
from gavelpost.llm.queries import filter_interactions
from gavelpost.llm.queries_sql import FILTER_INTERACTIONS_SQL
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    run_corpus_sql,
    documents,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, values


def filter_in_every_order(group, rows, filter_codes):
    """Return the expected audit rows, given (failed filter codes, is high-value) pairs."""
    steps, removed_by = [], Counter()
    for order in permutations(filter_codes):
        remaining = rows
        for step, code in enumerate(order, start=1):
            removed = [row for row in remaining if code in row[0]]
            remaining = [row for row in remaining if code not in row[0]]
            failing = [failed for failed, _ in rows if code in failed]
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                failing.count(code),
            )
            high_value_removed = sum(is_high_value for _, is_high_value in removed)
            steps.append(
                (code, (group, "".join(order), step, *counts, high_value_removed))
            )
            removed_by[code] += len(removed)
    return [(*row, removed_by[code]) for code, row in steps]


@pytest.mark.parametrize("letters", ["P", "PQR", "PQRST"])
def test_counters_match_sequential_filtering(spread_spark, letters):
    rng = random.Random(3)

    def random_row():
        return (
            "".join(letter for letter in letters if rng.random() < 0.4),
            rng.random() < 0.3,
        )

    groups = {
        "a": [random_row() for _ in range(300)],
        "b": [("", False)],
        None: [random_row() for _ in range(9)],
    }
    rows = [(group, *row) for group in groups for row in groups[group]]
    df = make_df(
        spread_spark, rows, "mask string, failed string, dear boolean"
    ).repartition(4)
    failures = {letter: col("failed").contains(letter) for letter in letters}
    audit_df = audit_filters(df, failures, col("mask"), {"dear_lost": col("dear")})
    expected = (
        filter_in_every_order(group or "", groups[group], letters) for group in groups
    )
    assert values(audit_df) == sorted(step for steps in expected for step in steps)


def test_packed_counters_hold_max_count_and_raise_on_overflow():
    counters = PackedCounters("ABCDE", [])
    max_count = (2**63 - 1) // 120
    columns = counters.unpack(counters.total([0b00001], [max_count]))
    assert set(columns["shapley"].tolist()) == {0, 120 * max_count}
    assert set(columns["kept"].tolist()) == {0, max_count}
    assert not columns["redundant"].any()
    with pytest.raises(OverflowError):
        counters.total([0b00001], [max_count + 1])


def test_profiles_edge_case_documents(spark):
    docs = documents(spark, ["Ab c ab\x0bab\r\nAB #"], EDGE_CASE_DOCUMENTS)
    labels = make_df(
        spark, [(0, 1, 0), (0, 0, None), (1002, None, 1), (None, 1, 1)], LABEL_SCHEMA
    )
    profiles = profile_documents(docs, labels).drop("lang", "characters")
    assert values(profiles) == [
        (None, 8, 8, 0, False, False, False, False),
        (0, 5, 4, 3, True, False, True, False),
        (1001, 0, 0, 0, False, False, False, False),
        (1002, 0, 0, 0, False, True, False, True),
        (1003, 0, 0, 0, False, False, False, False),
        (1004, 60_000, 977, 0, False, False, False, False),
        (1005, 4, 4, 0, False, False, False, False),
        (1005, 4, 4, 0, False, False, False, False),
        (1005, 7, 7, 1, False, False, False, False),
    ]


def test_query_matches_reference_sql_at_threshold_boundaries(spread_spark, tmp_path):
    texts = [prose(1, 199), prose(1, 200), "a b a b", "a b a b a", "a|b", prose(1, 200)]
    texts += ["ABC" + "😀" * 97, "ABC" + "😀" * 96]
    docs = documents(
        spread_spark, texts, [*EDGE_CASE_DOCUMENTS, (-1, "a|b", "", "a", 3)]
    ).collect()
    labels = [(0, 1, 1), (4, 1, 0), (4, 1, 0), (5, 0, 1)]
    data_dir = write_corpus(spread_spark, tmp_path, docs, labels)
    audit = filter_interactions(spread_spark, data_dir).toArrow()
    assert audit.num_rows == 4 * 600
    assert_same_rows(audit, run_corpus_sql(FILTER_INTERACTIONS_SQL, data_dir))


def test_query_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = run_corpus_sql(FILTER_INTERACTIONS_SQL, data_dir)
    assert_same_rows(filter_interactions(spark, data_dir).toArrow(), expected)
