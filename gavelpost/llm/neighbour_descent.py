"""Approximate k-nearest-neighbour graph by cosine similarity, built with NN-descent.

A neighbour of a neighbour is likely a neighbour (Dong, Charikar and Li, 2011). Each iteration
compares every node's forward and reverse neighbours with each other, and adds candidates that beat
the worst entry of a neighbour list. Random projection trees initialise the lists, and a few more
trees per iteration connect separate parts of the graph. A *link* is a pair whose similarity reaches
the threshold. A list that contains only links is *saturated* and doubles in length. Iteration stops
once recall against a brute-force sample reaches the target and few new links are found.

Iterations shuffle and compare only sketches, so a stored ``cosine`` is a tight upper bound. This
causes no false negatives, but the caller must verify the links against the full vectors.

All links rank equally, so a list that cannot hold them all keeps a random sample. The nearest ones
would all be in the node's own cluster and would displace its links to other clusters. Such a node
is flagged ``crowded``: it accepts no more candidates, and the caller must find its links another
way.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from gavelpost.llm.batches import coalesce_batches, iter_sorted_groups
from gavelpost.llm.sketches import cosine_upper_bounds, sketch, decode_sketches
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.storage.scratch import stage

log = logging.getLogger(__name__)

_NO_FLOOR, _CLOSED = -2.0, 2.0
_ENTRIES_TYPE = "array<struct<other: bigint, cosine: double, fresh: boolean>>"


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for NN-descent.

    Attributes:
        neighbours: Initial length of each neighbour list.
        max_neighbours: Maximum list length. A node saturated at this length is flagged ``crowded``.
        trees: Number of initial random projection trees. Each iteration adds a quarter as many.
        block_rows: Maximum number of vectors compared pairwise in one block.
        audit_size: Initial size of the sample that is collected and compared with all rows.
        audit_linked: The sample grows until this many of its vectors have a link.
        max_audit_size: Maximum size of the sample.
        target_recall: Fraction of the sample's true links that the lists must contain.
        settled_gain: Convergence tolerance, as the fraction of links that are new in an iteration.
        max_sweeps: Maximum number of iterations, even if the target recall is not reached.
        seed: Random seed for the projections and sampling.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 8
    block_rows: int = 256
    audit_size: int = 1024
    audit_linked: int = 32
    max_audit_size: int = 16_384
    target_recall: float = 0.99
    settled_gain: float = 0.001
    max_sweeps: int = 12
    seed: int = 0


def build_neighbour_graph(
    nodes: DataFrame,
    true_links: dict[int, list],
    threshold: float,
    config: NNDescentConfig,
) -> DataFrame:
    """Build each node's neighbour list, measuring recall against the sampled ``true_links``.

    ``nodes`` must have a unique ``node``, a ``scope`` and a valid ``embedding``. Nodes are compared
    only within a scope. The result replaces the embedding with ``entries`` (structs of ``other``
    and ``cosine``), ``links`` (the number of entries that reach ``threshold``) and ``crowded``
    (whether the node may have more links than are listed).
    """
    nodes = stage(nodes.withColumn("sketch", sketch()).drop("embedding"))
    graph = _with_neighbour_list_stats(
        nodes.withColumn("entries", lit(None).cast(_ENTRIES_TYPE)), threshold, config
    )
    num_links = 0
    for iteration in range(config.max_sweeps + 1):
        num_trees = max(1, config.trees // 4) if iteration else config.trees
        groups = [_build_tree_leaves(graph, num_trees, (config.seed, iteration))]
        if iteration:
            groups.append(_build_neighbourhoods(graph, config))
        candidates = union_all(
            _local_join(members, threshold, config) for members in groups
        )
        neighbour_lists = _merge(
            graph, candidates, threshold, config, has_hubs=iteration > 0
        )
        graph = stage(
            _with_neighbour_list_stats(
                nodes.join(neighbour_lists, "node", "left"), threshold, config
            )
        )

        prev_num_links, (num_links, recall) = num_links, _progress(graph, true_links)
        log.info(
            "sweep %d: %d links listed, audited recall %.4f",
            iteration,
            num_links,
            recall,
        )
        converged = (
            iteration > 0
            and num_links - prev_num_links <= config.settled_gain * num_links
        )
        if converged and recall >= config.target_recall:
            break
    return graph


def _with_neighbour_list_stats(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Add ``links``, ``crowded`` and ``floor``, the similarity a new candidate must exceed."""
    entries = coalesce("entries", array().cast(_ENTRIES_TYPE))
    num_links = size(F.filter(entries, lambda entry: entry["cosine"] >= threshold))
    is_crowded = col("links") >= config.max_neighbours
    is_full = size("entries") >= config.neighbours
    # A list that can still grow accepts any link, even one weaker than all its current entries.
    min_cosine = least(array_min("entries.cosine"), lit(math.nextafter(threshold, 0)))
    floor = when(is_crowded, _CLOSED).when(is_full, min_cosine).otherwise(_NO_FLOOR)
    with_counts = nodes.withColumns({"entries": entries, "links": num_links})
    return with_counts.withColumns({"crowded": is_crowded, "floor": floor})


def _build_tree_leaves(
    graph: DataFrame, num_trees: int, seed: tuple[int, int]
) -> DataFrame:
    """Sort each scope by random projection sign code, once per tree; contiguous rows form a leaf."""

    @arrow_udf("array<bigint>")
    def compute_sign_codes(sketches: pa.Array) -> pa.Array:
        lengths = pc.binary_length(sketches).to_numpy()
        codes = np.empty((len(sketches), num_trees), np.int64)
        for length in np.unique(lengths):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (length, 64 * num_trees)
            )
            signs = (
                decode_sketches(sketches.filter(lengths == length)) @ hyperplanes > 0
            )
            codes[lengths == length] = np.packbits(signs, axis=1).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), num_trees).cast(
            pa.list_(pa.int64())
        )

    codes = posexplode_outer(compute_sign_codes("sketch")).alias("tree", "code")
    members = graph.select("node", "scope", "sketch", "floor", codes).select(
        xxhash64("scope", "tree").alias("group"),
        "code",
        "node",
        "sketch",
        "floor",
        lit(True).alias("fresh"),
    )
    sort_cols = "group", "code", "node"
    return members.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _build_neighbourhoods(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build a sorted group for each node: itself, its neighbours and its nearest reverse neighbours.

    A hub appears in very many lists, so its group is capped at ``max_neighbours`` reverse
    neighbours. The rest are still compared with the hub in their own groups.
    """
    edges = graph.select("node", inline("entries"))
    reverse_window = Window.partitionBy("other").orderBy(
        desc("fresh"), desc("cosine"), "node"
    )
    reverse_edges = edges.withColumn("rank", row_number().over(reverse_window))
    memberships = union_all(
        df.toDF("group", "node", "fresh")
        for df in (
            graph.select("node", "node", lit(False)),
            edges.select("node", "other", "fresh"),
            reverse_edges.where(col("rank") <= config.max_neighbours).select(
                "other", "node", "fresh"
            ),
        )
    )
    members = lookup_join(memberships, graph.select("node", "sketch", "floor"), "node")
    return members.repartition("group").sortWithinPartitions(
        "group", "node", desc("fresh")
    )


def _local_join(
    members: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Compare the members of each group pairwise and return each one's best new candidates.

    Pairs where both members were listed before the last iteration were already compared, and are
    skipped.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        random_priority = 1 + np.random.default_rng(config.seed).random(
            (config.block_rows,) * 2
        )
        for group in iter_sorted_groups(batches, "group", config.block_rows):
            nodes, rows = np.unique(group["node"].to_numpy(), return_index=True)
            floor = group["floor"].to_numpy()[rows]
            is_old = ~group["fresh"].to_numpy(zero_copy_only=False)[rows]
            cosines = cosine_upper_bounds(decode_sketches(group["sketch"])[rows])
            cosines[is_old[:, None] & is_old | np.eye(len(nodes), dtype=bool)] = (
                _NO_FLOOR
            )
            priority = np.where(
                cosines >= threshold,
                random_priority[: len(nodes), : len(nodes)],
                cosines,
            )
            top_indices = np.argsort(-priority, axis=1)[:, : config.max_neighbours]
            cosines = np.take_along_axis(cosines, top_indices, axis=1)
            # An enlarged list also needs entries below the threshold to show it is not saturated.
            capacity = np.maximum(
                config.neighbours, 2 * (cosines >= threshold).sum(axis=1)
            )
            within_capacity = np.arange(top_indices.shape[1]) < capacity[:, None]
            row, rank = np.nonzero(within_capacity & (cosines > floor[:, None]))
            other = top_indices[row, rank]
            yield {
                "node": nodes[row],
                "other": nodes[other],
                "cosine": cosines[row, rank],
            }

    schema = "node long, other long, cosine double"
    return members.mapInArrow(
        lambda batches: coalesce_batches(generate_candidates(batches)), schema
    )


def _merge(
    graph: DataFrame,
    candidates: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    has_hubs: bool,
) -> DataFrame:
    """Keep each node's best entries and candidates, in a list just long enough not to saturate.

    Hubs receive many candidates, so these are deduplicated by pair before being partitioned by
    node. Tree leaves alone give a node at most one list per tree, so without hubs the candidates
    are partitioned directly by node, in a single shuffle.
    """
    existing = graph.select("node", inline("entries")).withColumn("fresh", lit(False))
    combined = existing.unionByName(candidates.withColumn("fresh", lit(True)))
    pairs = (
        (combined if has_hubs else combined.repartition("node"))
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh"))
    )
    node_window = Window.partitionBy("node")
    rank_window = node_window.orderBy(
        least("cosine", lit(threshold)).desc(), xxhash64("node", "other")
    )
    ranked = pairs.withColumn("rank", row_number().over(rank_window))
    num_links = count_if(col("cosine") >= threshold).over(node_window)
    doublings = greatest(ceil(log2((num_links + 1) / config.neighbours)), lit(0))
    return (
        ranked.where(col("rank") <= config.max_neighbours)
        .withColumn("length", config.neighbours * F.pow(2, doublings))
        .where("rank <= length")
        .groupBy("node")
        .agg(collect_list(struct("other", "cosine", "fresh")).alias("entries"))
    )


def _progress(graph: DataFrame, true_links: dict[int, list]) -> tuple[int, float]:
    """Return the total link count and the mean recall over the sampled nodes.

    A crowded node counts as one link and is excluded from recall, so that dense clusters do not
    mask missed pairs.
    """
    neighbour_list = struct("node", "crowded", "entries.other")
    sampled_list = when(col("node").isin(list(true_links)), neighbour_list)
    link_count = when(col("crowded"), 1).otherwise(col("links"))
    total_links, sample_rows = graph.agg(
        F.sum(link_count), collect_list(sampled_list)
    ).first()
    recalls = [
        np.isin(true_links[node], neighbours).mean()
        for node, crowded, neighbours in sample_rows
        if not crowded
    ]
    return total_links or 0, fmean(recalls or [1.0])
