"""Find near-duplicate embeddings as the connected components of a nearest-neighbour graph.

Identical vectors are first deduplicated into one node, then NN-descent finds each node's links. In
a dense cluster, where nodes have more links than a neighbour list can hold, links are counted
exactly without materialising the pairs: by the triangle inequality within the cluster's core, and
by blockwise comparison elsewhere. External vectors close enough to link to a cluster are included
in its block comparisons, so a ``crowded`` node gets all its links regardless of its neighbour list.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    greatest,
    hypot,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gavelpost.llm.components import (
    compact_edges,
    min_value_per_component,
    to_star_edges,
)
from gavelpost.llm.frames import let, skew_aware_lookup_join
from gavelpost.llm.link_audit import audit_links
from gavelpost.llm.neighbour_descent import NNDescentConfig, build_neighbour_graph
from gavelpost.llm.vectors import is_valid_vector, to_matrix, to_unit_matrix
from gavelpost.operators.graphs import connected_components
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.storage.scratch import stage, stage_and_count

# Prevents rounding errors from adding a vector to a core or dropping a cross-cluster candidate.
_COSINE_TOLERANCE = 1e-9
# Approximate number of vectors, and of centroids, per block in the cross-cluster candidate search.
_SEARCH_ROWS = 2048


class RecallError(RuntimeError):
    """Raised when the audited recall is below the target."""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    effort: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. Returns one row per input row:

    - ``vec_id``.
    - ``n_links``: the number of other rows directly linked to it. Duplicate rows link to each other.
    - ``component_id``: the smallest ``vec_id`` in its connected component, including its own.
    - ``kept``: whether ``component_id`` equals ``vec_id``; false for a null id.
    - ``audited_recall``: the mean fraction of a sampled vector's true links to non-identical vectors
      that ``n_links`` includes, inside or outside dense clusters; null if the sample has no such links.
    - ``audited_links``: the number of true links that the estimate is based on.

    Rows with an invalid vector or a null label have no links, and vectors of different dimensions
    never link. Other columns are ignored, and empty input returns no rows.

    Raises:
        RecallError: The audited recall is still below its target after the last iteration.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_comparable = col("label").isNotNull() & is_valid_vector()
    point = when(is_comparable, struct("label", "embedding"))
    points = embeddings.select("vec_id", point.alias("point"))
    nodes, node_count = stage_and_count(
        points.where("point IS NOT NULL")
        .groupBy("point")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select(
            monotonically_increasing_id().alias("node"),
            xxhash64("point.label", size("point.embedding")).alias("scope"),
            "point.embedding",
            _vector_join_key("point"),
            "copies",
            "first_id",
        )
    )
    audit = audit_links(nodes, node_count, threshold, effort)
    graph = build_neighbour_graph(
        nodes.drop("digest", "first_id"), audit.links, threshold, effort
    )
    edges = stage(
        _build_spanning_edges(
            graph, nodes.select("node", "embedding"), threshold, effort
        )
    )

    link_counts = edges.groupBy(col("a").alias("node")).agg(F.sum("rows").alias("rows"))
    if (
        recall := audit.recall(link_counts)
    ) is not None and recall < effort.target_recall:
        raise RecallError(
            f"the audited recall is only {recall:.4f}; allow more trees or sweeps"
        )
    min_ids = min_value_per_component(nodes, compact_edges(edges), "first_id")
    node_results = (
        nodes.join(link_counts, "node", "left")
        .join(min_ids, "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("rows", lit(0))).alias("n_links"),
            coalesce("smallest", "first_id").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_aware_lookup_join(
        points.select("vec_id", _vector_join_key("point")),
        node_results,
        "digest",
        "left",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
        lit(sum(audit.rows.values())).cast("long").alias("audited_links"),
    )


def _vector_join_key(point_col: str) -> Column:
    """Hash a label and vector into a 128-bit join key."""
    return array(*(xxhash64(lit(seed), point_col) for seed in (0, 1))).alias("digest")


def _build_spanning_edges(
    graph: DataFrame, vectors: DataFrame, threshold: float, effort: NNDescentConfig
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the components; ``rows`` sums to each node's linked row count.

    Links between nodes that are not ``crowded`` come from the neighbour lists and are verified
    against ``vectors``. All links of a ``crowded`` node come from its dense cluster, which includes
    listed neighbours within twice the threshold angle, and from cross-cluster candidates.
    """
    neighbours = graph.select("node", "copies", "crowded", inline("entries")).where(
        col("cosine") >= 2 * threshold**2 - 1
    )
    neighbour_attrs = graph.select("node", "copies", "crowded").toDF(
        "other", "far_copies", "far_crowded"
    )
    is_dense = col("crowded") | col("far_crowded")
    edges, dense_edge_count = stage_and_count(
        lookup_join(neighbours, neighbour_attrs, "other"), is_dense
    )

    verified_edges = _verify_candidate_pairs(
        edges.where(~is_dense & (col("cosine") >= threshold)), vectors, threshold
    )
    if not dense_edge_count:
        return verified_edges
    dense_edges = (
        edges.where(is_dense)
        .select("node", "other", lit(0))
        .toDF(*verified_edges.columns)
    )
    clusters = connected_components(compact_edges(dense_edges))
    nodes = graph.select("node", "scope", "copies", "crowded").join(
        clusters, "node", "left"
    )
    nodes = nodes.join(vectors, "node")
    members = stage(nodes.where("component IS NOT NULL"))
    centroids = stage(_compute_centroids(members))
    members = stage(_with_core_flags(members, centroids, threshold))
    candidates = stage(
        _find_cross_cluster_candidates(
            nodes, _with_cosine_bounds(centroids, members, threshold)
        )
    )
    cluster_nodes = _with_cluster_sizes(members, candidates)
    other_core_copies = col("core_copies") - col("copies")
    core_edges = (
        cluster_nodes.where("core")
        .select("node", "core_node", other_core_copies)
        .toDF(*verified_edges.columns)
    )
    return union_all(
        [
            verified_edges,
            core_edges,
            _count_links_blockwise(cluster_nodes, threshold, effort),
        ]
    )


def _verify_candidate_pairs(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify each distinct pair by exact cosine similarity and emit each link in both directions."""
    endpoint_cols = (("node", "copies"), ("other", "far_copies"))
    src, dst = (
        struct(col(n).alias("node"), col(c).alias("copies")) for n, c in endpoint_cols
    )
    pairs = candidates.select(
        least(src, dst).alias("low"), greatest(src, dst).alias("high")
    )
    pairs = (
        pairs.select("low.*", "high.*")
        .toDF("a", "a_copies", "b", "b_copies")
        .distinct()
    )
    for endpoint in "ab":
        pairs = lookup_join(
            pairs, vectors.toDF(endpoint, f"{endpoint}_vector"), endpoint
        )
    links = pairs.where(
        _dot(_l2_normalise("a_vector"), _l2_normalise("b_vector")) >= threshold
    )
    both_directions = stack(lit(2), "a", "b", "b_copies", "b", "a", "a_copies")
    return links.select(both_directions.alias("a", "b", "rows"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's normalised centroid as ``centre``; zero if its unit vectors cancel out."""
    coordinate_cols = posexplode(_l2_normalise("embedding")).alias("axis", "part")
    coordinates = members.select("component", "scope", coordinate_cols)
    axis_sums = coordinates.groupBy("component", "scope", "axis").agg(
        F.sum("part").alias("part")
    )
    sum_vector = sort_array(collect_list(struct("axis", "part")))["part"]
    centroid = transform(_l2_normalise(sum_vector), lambda x: coalesce(x, lit(0.0)))
    return axis_sums.groupBy("component", "scope").agg(centroid.alias("centre"))


def _with_core_flags(
    members: DataFrame, centroids: DataFrame, threshold: float
) -> DataFrame:
    """Add each member's cosine similarity to its centroid as ``closeness``, and a ``core`` flag.

    Core members lie within half the threshold angle of the centroid, so they are pairwise linked.
    """
    within_core_radius = (
        col("closeness") > math.cos(math.acos(threshold) / 2) + _COSINE_TOLERANCE
    )
    return (
        lookup_join(members, centroids.drop("scope"), "component")
        .withColumn("closeness", _dot(_l2_normalise("embedding"), "centre"))
        .withColumn("core", col("crowded") & within_core_radius)
        .drop("centre")
    )


def _with_cosine_bounds(
    centroids: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Add ``limit``, a lower bound on the cosine to the centroid of any vector linked to a member.

    By the triangle inequality, the angle is at most the cluster radius plus the threshold angle.
    """
    radius = acos(greatest(F.min("closeness") - _COSINE_TOLERANCE, lit(-1.0)))
    min_cosine = (
        cos(least(radius + math.acos(threshold), lit(math.pi))) - _COSINE_TOLERANCE
    )
    return centroids.join(
        members.groupBy("component").agg(min_cosine.alias("limit")), "component"
    )


def _find_cross_cluster_candidates(nodes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return a row per node and other cluster whose ``limit`` it meets, with that ``component``.

    For any two clusters, only the one with the higher id supplies candidates to the other, so no
    pair is counted twice.
    """

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("scope").agg(
            ceil(count("*") / _SEARCH_ROWS).alias(output_col)
        )

    block_counts = stage(
        count_blocks(nodes, "slices").join(count_blocks(centroids, "packs"), "scope")
    )

    def group_by_block_pair(
        df: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        block = pmod(xxhash64(key), col(f"{block_col}s")).alias(block_col)
        other_blocks = explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
            other_block_col
        )
        # Both sides share lineage, so Spark needs fresh aliases to disambiguate their columns.
        aliased_cols = (col(name).alias(name) for name in df.columns)
        replicated = lookup_join(df, block_counts, "scope").select(
            *aliased_cols, block, other_blocks
        )
        return replicated.groupBy("scope", "slice", "pack")

    output_schema = nodes.select(
        "node", "copies", "crowded", "embedding", "component"
    ).schema

    def select_candidates(node_block: pa.Table, centroid_block: pa.Table) -> pa.Table:
        node_block = node_block.select(output_schema.names)
        if not len(node_block) or not len(centroid_block):
            return node_block.slice(0, 0)
        source_ids = (
            node_block["component"].fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        target_ids = centroid_block["component"].to_numpy()
        cosines = (
            to_unit_matrix(node_block["embedding"])
            @ to_matrix(centroid_block["centre"]).T
        )
        node_idx, target_idx = np.nonzero(
            (cosines >= centroid_block["limit"].to_numpy())
            & (source_ids[:, None] > target_ids)
        )
        return (
            node_block.drop_columns("component")
            .take(node_idx)
            .append_column("component", [target_ids[target_idx]])
        )

    sides = group_by_block_pair(nodes, "node", "slice", "pack"), group_by_block_pair(
        centroids, "component", "pack", "slice"
    )
    return sides[0].cogroup(sides[1]).applyInArrow(select_candidates, output_schema)


def _with_cluster_sizes(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union members and candidates, adding each cluster's core, non-core and candidate counts."""
    is_core = col("core")
    is_candidate = col("visitor")
    cluster_nodes = union_all(
        [
            members.withColumn("visitor", lit(False)),
            candidates.withColumns({"visitor": lit(True), "core": lit(False)}),
        ]
    )
    sizes = cluster_nodes.groupBy("component").agg(
        count_if(is_core).alias("core_size"),
        count_if(~is_core & ~is_candidate).alias("rim_size"),
        count_if(is_candidate).alias("visit_size"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("core_node"),
    )
    return lookup_join(cluster_nodes, sizes, "component")


def _dot(a: Column | str, b: Column | str) -> Column:
    products = zip_with(a, b, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _l2_normalise(vector: Column | str) -> Column:
    l2_norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return let(l2_norm, lambda norm: transform(vector, lambda x: try_divide(x, norm)))


def _count_links_blockwise(
    cluster_nodes: DataFrame, threshold: float, effort: NNDescentConfig
) -> DataFrame:
    """Count links by hashing each cluster's nodes into blocks and comparing the blocks pairwise.

    Blocks are numbered core first, then non-core members, then cross-cluster candidates.
    Core-to-core and candidate-to-candidate comparisons are unnecessary and are skipped.
    """
    size_cols = "core_size", "rim_size", "visit_size"
    n_core_blocks, n_non_core_blocks, n_candidate_blocks = (
        ceil(col(name) / effort.block_rows) for name in size_cols
    )

    def assign_block(
        offset: Column, n_blocks: Column, partner_start: Column, partner_end: Column
    ) -> Column:
        block = offset + pmod(xxhash64("node"), n_blocks)
        return struct(
            block.alias("block"),
            partner_start.alias("first"),
            (partner_end - 1).alias("last"),
        )

    assignment = (
        when(
            col("core"),
            assign_block(
                lit(0),
                n_core_blocks,
                n_core_blocks,
                n_core_blocks + n_non_core_blocks + n_candidate_blocks,
            ),
        )
        .when(
            col("visitor"),
            assign_block(
                n_core_blocks + n_non_core_blocks,
                n_candidate_blocks,
                lit(0),
                n_core_blocks + n_non_core_blocks,
            ),
        )
        .otherwise(
            assign_block(
                n_core_blocks,
                n_non_core_blocks,
                lit(0),
                n_core_blocks + n_non_core_blocks + n_candidate_blocks,
            )
        )
    )
    block_pairs = (
        cluster_nodes.where(n_non_core_blocks + n_candidate_blocks > 0)
        .select("*", inline(array(assignment)))
        .groupBy("component", "block", "first", "last")
        .agg(
            collect_list(struct("node", "copies", "crowded", "embedding")).alias(
                "members"
            )
        )
        .withColumn("partner", explode(sequence("first", "last")))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def compare_blocks(key: tuple, block_pair: pa.Table) -> pa.Table:
        blocks = block_pair["members"].combine_chunks()
        *columns, vectors = blocks.flatten().flatten()
        nodes, copies, is_dense = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        side_ids = (
            nodes if key[1] == key[2] else blocks.value_parent_indices().to_numpy()
        )
        unit_vectors = to_unit_matrix(vectors)
        is_eligible = (side_ids[:, None] != side_ids) & (is_dense[:, None] | is_dense)
        adjacency = is_eligible & (unit_vectors @ unit_vectors.T >= threshold)
        parents = np.arange(len(nodes))
        leaves, roots = to_star_edges(*np.nonzero(np.triu(adjacency)))
        parents[leaves] = roots
        return pa.table({"a": nodes, "b": nodes[parents], "rows": adjacency @ copies})

    by_block_pair = block_pairs.groupBy("component", "low", "high")
    return compact_edges(
        by_block_pair.applyInArrow(compare_blocks, "a long, b long, rows long")
    )
