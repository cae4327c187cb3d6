"""Chain resolution and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.storage.scratch import stage, stage_and_count


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` link until reaching a target with no outgoing link.

    Returns each ``node`` with that final ``target``, the ``last_node`` before it and the number of
    ``steps``. If the path runs into a cycle, all three are null and ``cyclic`` is true.

    Uses pointer jumping: each iteration joins a path to the path starting at its target, doubling
    its length. A finite chain has a node at every distance from its end, so once an iteration
    resolves no new paths, all remaining paths are cyclic.
    """
    is_done = col("done")
    pending_df = links.select(
        "node",
        "target",
        col("node").alias("last_node"),
        lit(1).cast("bigint").alias("steps"),
        lit(False).alias("done"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        successors_df = union_all([pending_df, *resolved_dfs]).select(
            col("node").alias("target"),
            struct("target", "last_node", "steps", "done").alias("rest"),
        )
        extended_df = lookup_join(pending_df, successors_df, "target", "left").select(
            "node",
            coalesce("rest.target", "target").alias("target"),
            coalesce("rest.last_node", "last_node").alias("last_node"),
            (col("steps") + coalesce("rest.steps", lit(0))).alias("steps"),
            coalesce("rest.done", lit(True)).alias("done"),
        )
        staged_df, resolved_count = stage_and_count(extended_df, is_done)
        pending_df = staged_df.where(~is_done)
        resolved_dfs.append(staged_df.where(is_done))
        if not resolved_count:
            break
    paths_df = union_all([*resolved_dfs, pending_df.select("node", "done")])
    return paths_df.withColumn("cyclic", ~is_done).drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    The label is the ID of one of the component's nodes. Nodes with only self-loops are omitted.
    Each iteration contracts every node into the lowest-hashing node among itself and its
    neighbours. This shrinks the graph by a constant factor regardless of how the IDs are
    distributed (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    contractions = []
    edges = stage(_simplify_edges(edges))
    while True:
        contractions.append(_find_min_hash_neighbours(edges))
        for endpoint in ("a", "b"):
            joined_df = lookup_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined_df.withColumn(endpoint, col("component")).drop("component")
        edges, edge_count = stage_and_count(_simplify_edges(edges))
        if not edge_count:
            break

    labels_df = contractions.pop()
    for contraction_df in reversed(contractions):
        lookup_df = labels_df.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels_df = lookup_join(contraction_df, lookup_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return stage(labels_df)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest-hashing node among itself and its neighbours.

    Hashing a single long is collision-free, so the result is deterministic when recomputed.
    """
    min_endpoint = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(col("b"))
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer", xxhash64("offer")).alias("component")
    )
