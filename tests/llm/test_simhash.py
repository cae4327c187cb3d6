"""Tests that SimHash near-duplicate groups match a brute-force pairwise fingerprint comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelpost.llm import bk_tree, simhash
from gavelpost.llm.components import to_star_edges
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import connected_components
from tests.support import make_df, values


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_close_pairs(fingerprints, radius):
    fingerprints = np.array(fingerprints)
    a, b = np.nonzero(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    return list(zip(fingerprints[a].tolist(), fingerprints[b].tolist()))


@pytest.fixture(scope="module")
def docs(spread_spark):
    base = prose(0, 900)
    near_duplicates = [f"{base} {prose(n, n % 7)}" for n in range(40)]
    texts = [
        *map(prose, range(1, 30)),
        *near_duplicates,
        base.replace("a", "A"),
        "one",
        "one two",
        "ONE\vtwo",
    ]
    return documents(spread_spark, texts, EDGE_CASE_DOCUMENTS)


@settings(deadline=None)
@given(st.sets(st.integers(-600, 600), min_size=1), st.integers(0, 4))
def test_bk_tree_radius_search_matches_brute_force(fingerprints, radius):
    nodes = np.array(list(fingerprints))
    matches = bk_tree.search(nodes, np.array(bk_tree.build_tree(nodes)), nodes, radius)
    assert sorted(zip(*(side.tolist() for side in matches))) == sorted(
        find_close_pairs(nodes, radius)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_star_edges_preserve_connected_components(edges):
    star_edges = list(zip(*to_star_edges(*np.array(edges).T)))
    assert connected_components(range(-20, 21), star_edges) == connected_components(
        range(-20, 21), edges
    )


def test_groups_match_brute_force(docs):
    rows = [(row.doc_id, reference_fingerprint(row.text)) for row in docs.collect()]
    fingerprints = np.array([value for _, value in rows], np.uint64)
    components = connected_components(
        fingerprints.tolist(), find_close_pairs(fingerprints, 2)
    )
    assert len(set(components.values())) < len(components)

    def get_min_doc_id(value):
        return min(
            (
                n
                for n, v in rows
                if components[v] == components[value] and n is not None
            ),
            default=None,
        )

    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(docs, "fingerprint", "node", "identity")
    )
    assert Counter(
        (n, value % 2**64, c) for n, value, c in groups_df.collect()
    ) == Counter((n, value, get_min_doc_id(value)) for n, value in rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_bucket_preserves_connected_components(spread_spark, broadcast_bytes):
    rng = random.Random(1)
    varying_bits = rng.sample(range(63), 18)
    fingerprints = list(
        {sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(1500)}
    )
    fingerprints_df = make_df(
        spread_spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges_df = simhash.build_fingerprint_edges(
        fingerprints_df, 2, shard_size=2, broadcast_bytes=broadcast_bytes
    )
    expected = connected_components(fingerprints, find_close_pairs(fingerprints, 2))
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert connected_components(fingerprints, edges_df.collect()) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spread_spark):
    docs = documents(
        spread_spark, ["a b c d", "x y z", "A  b c D"], EDGE_CASE_DOCUMENTS
    )
    docs = with_conflicting_columns(docs, "row", "identity", "count")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 0, 1, 1001, 1004, 1005, 1005]
