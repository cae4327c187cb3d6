"""Tests that the manifest and its versions match Merkle trees rebuilt in pure Python."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gavelpost.llm import merkle
from gavelpost.llm.queries import manifest_proofs
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, values


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def group_by_source(rows):
    def nulls_first(value):
        return value is not None, value.encode() if isinstance(value, str) else value

    sorted_rows = sorted(rows, key=lambda row: (nulls_first(row[0]), hash_leaf(*row)))
    sources = sorted({row[3] for row in rows}, key=nulls_first)
    return [[row for row in sorted_rows if row[3] == source] for source in sources]


def build_tree_levels(nodes, fan_out):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        levels.append(nodes)
    return levels


def compute_proof_path(leaves, source_index, position, fan_out=3):
    """Return a leaf's subroot, the hashes on its path from leaf to root, and their siblings."""
    trees = [build_tree_levels(source_leaves, fan_out) for source_leaves in leaves]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees], fan_out)
    ancestors = [leaves[source_index][position]]
    siblings = []
    for levels, index in ((trees[source_index], position), (top_tree, source_index)):
        for level, parents in zip(levels, levels[1:]):
            start = index - index % fan_out
            siblings += level[start:index] + level[index + 1 : start + fan_out]
            index //= fan_out
            ancestors.append(parents[index])
    return trees[source_index][-1][0], ancestors, siblings


def replace_leaf(leaves, source_index, position, new_leaf):
    updated = [list(source_leaves) for source_leaves in leaves]
    updated[source_index][position] = new_leaf
    return updated


def expected_proofs(rows):
    groups = group_by_source(rows)
    leaves = [[hash_leaf(*row) for row in group] for group in groups]
    for source_index, group in enumerate(groups):
        for position, (doc_id, text, *rest) in enumerate(group):
            subroot, ancestors, siblings = compute_proof_path(
                leaves, source_index, position
            )
            if (
                text
                and doc_id is not None
                and zlib.crc32(str(doc_id).encode()) % 2 == 0
            ):
                text = text.replace("\n", "")
            tampered = replace_leaf(
                leaves, source_index, position, hash_leaf(doc_id, text, *rest)
            )
            root = ancestors[-1]
            recomputed_root = compute_proof_path(tampered, source_index, position)[1][
                -1
            ]
            yield doc_id, ancestors[0], subroot, root, digest(
                *siblings
            ), recomputed_root, recomputed_root == root


def make_rows_by_source_size(sizes):
    names = [None, "", "Z", "a", "é", "￿", "😀", *(f"s{n}" for n in range(len(sizes)))]
    sources = [name for name, size in zip(names, sizes) for _ in range(size)]
    return [
        (500 - 7 * n, f"line\n{n}", "en", source, n) for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "shape", [merkle.TreeShape(3, 1), merkle.TreeShape(3, 2), merkle.TreeShape(2, 3)]
)
def test_version_matches_tree_rebuilt_with_replaced_leaf(spread_spark, shape):
    rows = make_rows_by_source_size([1, 2, 3, 4, 8, 9, 10, 27, 28, 1, 82])
    docs = with_conflicting_columns(
        make_df(spread_spark, rows, DOCUMENT_SCHEMA),
        "leaf",
        "position",
        "tree",
        "_slice",
    )
    manifest = merkle.build_manifest(docs, shape=shape)
    new_leaf = digest("a leaf made up for the test")
    versions_df = merkle.revise(
        manifest, manifest.leaves.withColumn("new_leaf", lit(new_leaf))
    )
    versions_by_id = {version.doc_id: version for version in versions_df.collect()}

    groups = group_by_source(rows)
    leaves = [[hash_leaf(*row) for row in group] for group in groups]
    assert len(versions_by_id) == len(rows)
    for source_index, group in enumerate(groups):
        for position, row in enumerate(group):
            version, updated = versions_by_id[row[0]], replace_leaf(
                leaves, source_index, position, new_leaf
            )
            subroot, ancestors, siblings = compute_proof_path(
                leaves, source_index, position, shape.fan_out
            )
            assert (version.position, version.subroot) == (position, subroot)
            assert (version.leaf, version.root) == (ancestors[0], ancestors[-1])
            assert "".join(left + right for left, right in version.proof) == "".join(
                siblings
            )
            assert (
                version.copies
                == compute_proof_path(updated, source_index, position, shape.fan_out)[1]
            )
            assert version.new_root == version.copies[-1]


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_DOCUMENTS, *make_rows_by_source_size([5, 1, 4])],
        [(4, "one\nrow", None, None, None)],
    ],
    ids=["odd", "single"],
)
def test_query_matches_reference_on_edge_case_rows(spark, tmp_path, rows):
    result_df = manifest_proofs(spark, write_corpus(spark, tmp_path, rows)).drop(
        "copied_nodes"
    )
    assert sorted(values(result_df), key=repr) == sorted(
        expected_proofs(rows), key=repr
    )


def test_query_matches_reference_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    rows = [
        tuple(row.values())
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    actual = values(manifest_proofs(spark, str(data_dir)))
    assert [row[:-1] for row in actual] == sorted(expected_proofs(rows))
    outcomes = {(verified, copied_nodes > 0) for *_, verified, copied_nodes in actual}
    assert outcomes == {(True, False), (False, True)}


def test_persisted_manifest_verifies_only_its_original_rows(spark, out):
    docs = documents(spark, [f"text {n}" for n in range(20)])
    merkle.build_manifest(docs, shape=merkle.TreeShape(2, 2)).write(out)
    manifest = merkle.read_manifest(spark, out)

    modified_df = docs.replace("text 7", "text seven").join(
        merkle.build_proofs(manifest), ["doc_id", "source"]
    )
    recomputed_root = merkle.compute_root_from_proof(merkle.row_digest(), col("proof"))
    assert values(modified_df.where(recomputed_root != manifest.root()), "doc_id") == [
        7
    ]

    edits = [("a", 3, 3, None), ("a", 20, 20, "0"), ("b", 0, 0, "0")]
    edits = make_df(
        spark, edits, "source string, position long, doc_id long, new_leaf string"
    )
    assert values(merkle.revise(manifest, edits), "doc_id", "copies") == [(3, [])]


def test_empty_table_has_no_root(spark):
    assert merkle.build_manifest(documents(spark, [])).root() is None
