"""Merkle manifest of a dataset, with per-row inclusion proofs and cheap versioning of changed rows.

Each source has a Merkle tree over its row digests. A top-level tree over the per-source roots
(*subroots*) gives the dataset root. While a level has multiple nodes, each group of ``fan_out``
nodes (the last may be smaller) is hashed into a parent: the SHA-256 of their joined hex digests.

Trees are stored in aligned *blocks* of a few levels, so no task sees more than one block of a
source. They are persistent data structures: changing a leaf creates a *version* that copies only
the leaf's ancestors and shares all other nodes (Driscoll et al., 1989). Each leaf block stores its
proof path to the root, so versions are computed locally rather than in a single task at the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gavelpost.operators.ordered import add_row_numbers
from gavelpost.storage.scratch import stage, stage_and_count

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Proof path: the concatenated left and right sibling digests at each level, from a node upwards.
Path = list[tuple[str, str]]

_DIGEST_HEX_LENGTH = 64
_PROOF_PATH_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_BLOCK_KEY_FIELDS = {"tree": pa.string(), "block": pa.int64()}
_ROOT_FIELDS = {"subroot": pa.string(), "root": pa.string()}
_BLOCK_SCHEMA = pa.schema(
    {**_BLOCK_KEY_FIELDS, "levels": pa.list_(pa.binary()), "digest": pa.string()}
)
_BLOCK_PATH_SCHEMA = pa.schema(
    {**_BLOCK_KEY_FIELDS, "above": _PROOF_PATH_TYPE, **_ROOT_FIELDS}
)
_VERSION_FIELDS = {
    "leaf": pa.string(),
    **_ROOT_FIELDS,
    "proof": _PROOF_PATH_TYPE,
    "copies": pa.list_(pa.string()),
    "new_root": pa.string(),
}


@dataclass(frozen=True)
class TreeShape:
    """Children per node and levels per block. Only ``fan_out`` affects digests and proofs."""

    fan_out: int = 3
    height: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.height < 1:
            raise ValueError(
                f"a tree needs a fan-out of 2 and blocks of 1 level at least: {self}"
            )

    @property
    def width(self) -> int:
        """The number of nodes on the lowest level of a full block."""
        return self.fan_out**self.height

    def block(self) -> Column:
        """Return the index of the block that contains the node at ``position``."""
        return expr(f"position div {self.width}").alias("block")


@dataclass(frozen=True)
class Manifest:
    """The ``leaves``, each with its ``position`` in its source, and the blocks containing them."""

    leaves: DataFrame
    blocks: DataFrame
    shape: TreeShape

    def root(self) -> str | None:
        """Return the root digest of the dataset, or ``None`` if it is empty."""
        first_row = self.blocks.select("root").first()
        return first_row.root if first_row else None

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. The shape is written last as a completion marker."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.blocks.write.parquet(f"{folder}/blocks")
        shape_cols = (
            lit(value).alias(name) for name, value in vars(self.shape).items()
        )
        self.leaves.sparkSession.range(0, 1, 1, 1).select(*shape_cols).write.parquet(
            f"{folder}/shape"
        )


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by ``Manifest.write``."""
    shape = TreeShape(**spark.read.parquet(f"{folder}/shape").first().asDict())
    leaves, blocks = (
        spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "blocks")
    )
    return Manifest(leaves, blocks, shape)


def row_digest(fields: Sequence[str] = DOCUMENT_FIELDS, **overrides: Column) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<UTF-8 length>:<value>`` or ``-`` if null.

    ``overrides`` maps field names to expressions to hash in place of those columns.
    """

    def encode_field(name: str) -> Column:
        value = overrides.get(name, col(name)).cast("string")
        return nvl(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
    **extra_columns: Column,
) -> Manifest:
    """Build a Merkle tree with one leaf per row, ordered by ``doc_id`` within each ``source``.

    Sources are sorted by their UTF-8 bytes. Null sources and ids sort first, ties on id are broken
    by digest, and duplicate rows each get a leaf. A source with one leaf uses it as its subroot,
    and a single subroot is also the root. Null and empty values hash differently, and texts are
    hashed in full. Empty input has no leaves and no root. Other columns are ignored, but
    ``extra_columns`` are added to the leaves.
    """
    extras = (value.alias(name) for name, value in extra_columns.items())
    hashed = docs.select("source", "doc_id", row_digest(fields).alias("leaf"), *extras)
    # A unique tiebreaker lets even exact duplicates of one row be spread across many tasks.
    numbered = stage(hashed.withColumn("_serial", monotonically_increasing_id()))
    leaves = _with_position(numbered, ["source"], ["doc_id", "leaf", "_serial"]).drop(
        "_serial"
    )
    tiers = _build_tiers(
        leaves.select(_tree_key(), "position", col("leaf").alias("digest")), shape
    )
    block_paths = _propagate_paths(tiers[1:], _build_top_tree(tiers[-1], shape), shape)
    return Manifest(
        leaves,
        tiers[0].drop("digest").join(block_paths, list(_BLOCK_KEY_FIELDS)),
        shape,
    )


def revise(
    manifest: Manifest, edits: DataFrame, new_leaf_col: str = "new_leaf"
) -> DataFrame:
    """Return one tree version per edit: the original tree with that single leaf replaced.

    ``edits`` are rows of the manifest's leaves, at most a few per leaf, with the new digest in
    ``new_leaf_col``. A null digest is a no-op. Edits to positions not in the manifest are dropped.

    Each version has the edit's ``source``, ``position`` and ``doc_id`` and the original ``leaf``,
    ``subroot`` and ``root``. ``copies`` lists the new nodes from the leaf to ``new_root``, and is
    empty if the leaf is unchanged. ``proof`` holds their siblings, which link to all shared nodes.
    """
    shape = manifest.shape
    id_cols = ["source", "position", "doc_id"]
    edits = edits.select(
        *id_cols, col(new_leaf_col).alias("new_leaf"), _tree_key(), shape.block()
    )
    version_schema = pa.schema(_VERSION_FIELDS)

    def copy_paths(block_edits: pa.Table, block_table: pa.Table) -> pa.Table:
        matched_indices, versions = [], []
        for block in block_table.to_pylist() if len(block_edits) else ():
            paths = _get_paths_to_root(block, shape)
            leaves = block["levels"][0].hex()
            offsets = (
                position % shape.width
                for position in block_edits["position"].to_pylist()
            )
            for i, (offset, new_leaf) in enumerate(
                zip(offsets, block_edits["new_leaf"].to_pylist())
            ):
                if offset < len(paths):
                    old_leaf = leaves[
                        offset * _DIGEST_HEX_LENGTH : (offset + 1) * _DIGEST_HEX_LENGTH
                    ]
                    nodes = _compute_ancestor_hashes(
                        new_leaf or old_leaf, paths[offset]
                    )
                    copies = nodes if nodes[0] != old_leaf else []
                    roots = block["subroot"], block["root"]
                    matched_indices.append(i)
                    versions.append(
                        (old_leaf, *roots, paths[offset], copies, nodes[-1])
                    )
        matched_edits = block_edits.select(id_cols).take(
            pa.array(matched_indices, pa.int64())
        )
        version_arrays = pa.array(versions, pa.struct(version_schema)).flatten()
        return pa.table(
            [*matched_edits.columns, *version_arrays], [*id_cols, *version_schema.names]
        )

    output_schema = edits.select(*id_cols).schema.toNullable()
    for field in from_arrow_schema(version_schema):
        output_schema.add(field)
    by_block = edits.groupBy(*_BLOCK_KEY_FIELDS).cogroup(
        manifest.blocks.groupBy(*_BLOCK_KEY_FIELDS)
    )
    return by_block.applyInArrow(copy_paths, output_schema)


def build_proofs(manifest: Manifest) -> DataFrame:
    """Return every leaf with its Merkle inclusion ``proof``."""
    return revise(manifest, manifest.leaves, "leaf").drop("copies", "new_root")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, so a row can be verified without the tree."""
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.left, acc, step.right), 256)
    )


def _tree_key() -> Column:
    """Return a non-null key with the same sort order as ``source``."""
    return nvl(concat(lit("/"), col("source").cast("string")), lit("")).alias("tree")


def _with_position(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return add_row_numbers(rows, partition_by, order_by, "position").withColumn(
        "position", col("position") - 1
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Hash nodes into tiers of blocks, bottom-up, until each tree has a single block."""

    def hash_block(children: pa.Table) -> pa.Table:
        block_id = children["block"][0].as_py()
        levels = ["".join(children.sort_by("position")["digest"].to_pylist())]
        # Blocks after the first always have siblings, so even a single node is hashed to full height.
        while len(levels[-1]) > _DIGEST_HEX_LENGTH or (
            block_id and len(levels) <= shape.height
        ):
            level, stride = levels[-1], shape.fan_out * _DIGEST_HEX_LENGTH
            levels.append(
                "".join(
                    _sha256_hex(level[i : i + stride])
                    for i in range(0, len(level), stride)
                )
            )
        hash_columns = [list(map(bytes.fromhex, levels))], levels[-1:]
        return pa.table(
            [children["tree"][:1], [block_id], *hash_columns], schema=_BLOCK_SCHEMA
        )

    tiers, needs_next_tier = [], True
    while needs_next_tier:
        by_block = nodes.select("*", shape.block()).groupBy(*_BLOCK_KEY_FIELDS)
        blocks = by_block.applyInArrow(hash_block, from_arrow_schema(_BLOCK_SCHEMA))
        tier, needs_next_tier = stage_and_count(blocks, col("block") > 0)
        tiers.append(tier)
        nodes = tier.select("tree", col("block").alias("position"), "digest")
    return tiers


def _build_top_tree(top_blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the tree over the sources' top blocks and return each one's proof path to the root."""
    subroots = _with_position(top_blocks.select("tree", "digest"), [], ["tree"])
    tiers = _build_tiers(subroots.withColumn("tree", lit("crown")), shape)
    root_block = tiers[-1].select(
        *_BLOCK_KEY_FIELDS,
        array().cast(from_arrow_type(_PROOF_PATH_TYPE)).alias("above"),
        lit(None).cast("string").alias("subroot"),
        col("digest").alias("root"),
    )
    subroot_paths = _propagate_paths(tiers, root_block, shape).withColumnRenamed(
        "block", "position"
    )
    top_block_id = lit(0).cast("long").alias("block")
    return subroots.join(subroot_paths.drop("tree"), "position").select(
        "tree", top_block_id, "above", col("digest").alias("subroot"), "root"
    )


def _propagate_paths(
    tiers: Sequence[DataFrame], block_paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Extend the ``above`` proof paths from the last tier's blocks to the first tier's children."""

    def expand_to_children(block_table: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        paths = enumerate(
            _get_paths_to_root(block, shape), block["block"] * shape.width
        )
        children = [
            block | {"block": child_id, "above": path} for child_id, path in paths
        ]
        return pa.Table.from_pylist(children, _BLOCK_PATH_SCHEMA)

    for tier in reversed(tiers):
        by_block = tier.join(block_paths, list(_BLOCK_KEY_FIELDS)).groupBy(
            *_BLOCK_KEY_FIELDS
        )
        block_paths = by_block.applyInArrow(
            expand_to_children, from_arrow_schema(_BLOCK_PATH_SCHEMA)
        )
    return block_paths


def _get_paths_to_root(block: dict, shape: TreeShape) -> list[Path]:
    """Return the proof path to the root for each node on a block's lowest level."""
    paths = [[(step["left"], step["right"]) for step in block["above"]]]
    stride = shape.fan_out * _DIGEST_HEX_LENGTH
    for level_bytes in reversed(block["levels"][:-1]):
        level = level_bytes.hex()
        parent_paths = paths
        paths = []
        for offset in range(0, len(level), _DIGEST_HEX_LENGTH):
            group_start = offset - offset % stride
            siblings = (
                level[group_start:offset],
                level[offset + _DIGEST_HEX_LENGTH : group_start + stride],
            )
            paths.append([siblings, *parent_paths[offset // stride]])
    return paths


def _compute_ancestor_hashes(leaf: str, path: Path) -> list[str]:
    nodes = [leaf]
    for left, right in path:
        nodes.append(_sha256_hex(left + nodes[-1] + right))
    return nodes


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
