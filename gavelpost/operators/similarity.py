"""Exact Jaccard similarity self-join, using prefix filtering to limit pairs from frequent members.

Each set's members are ranked by ascending frequency. Two sets can only be similar if their
prefixes (their rarest few members) overlap, so only prefixes are joined. A very frequent member is
in a prefix only if it and the members ranked after it could meet the required overlap. Pairs
without a second prefix match are pruned, and the rest are verified exactly. See Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", and Wang, Li and Feng, "Can we beat
the prefix filtering?".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, greatest, least, lit, struct

from gavelpost.operators.joins import lookup_join
from gavelpost.operators.ordered import add_row_numbers
from gavelpost.storage.scratch import stage

# Number of prefix members two sets must share before their full overlap is computed.
_MIN_PREFIX_MATCHES = 2
# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-6


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    Args:
        members: Integer columns ``set_id`` and ``member``; may contain duplicates.
        min_similarity: Similarity threshold in the range (0, 1].
        min_size: Sets with fewer members are excluded.

    Returns:
        Columns ``set_a``, ``set_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``,
        with ``set_a < set_b``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    members = stage(members.select("set_id", "member").distinct())
    ranked_df = rank_members_by_rarity(members, min_size)
    pairs_df = _filter_by_prefix_overlap(
        generate_candidate_pairs(ranked_df, min_similarity), ranked_df, min_similarity
    )

    small_members_df = lookup_join(
        members.withColumnRenamed("set_id", "small"), pairs_df, "small"
    )
    large_members_df = members.withColumnRenamed("set_id", "large")
    overlaps_df = (
        lookup_join(small_members_df, large_members_df, ["large", "member"])
        .groupBy(*pairs_df.columns)
        .agg(count("*").alias("shared"))
    )
    small_set, large_set = (
        struct(col(side).alias("id"), col(f"{side}_size").alias("size"))
        for side in ("small", "large")
    )
    set_a = least(small_set, large_set)
    set_b = greatest(small_set, large_set)
    similarity = col("shared") / (col("small_size") + col("large_size") - col("shared"))
    return overlaps_df.where(similarity >= min_similarity).select(
        set_a["id"].alias("set_a"),
        set_b["id"].alias("set_b"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
        "shared",
        similarity.alias("similarity"),
    )


def rank_members_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's members by ascending frequency, then drop those found in only one set.

    Adds the set's ``size`` and ``left``, the number of its members at or after the current rank.
    """
    sizes_df = members.groupBy("set_id").agg(count("*").alias("size"))
    frequencies_df = members.groupBy("member").agg(count("*").alias("sets"))
    with_size_df = lookup_join(
        members, sizes_df.where(col("size") >= min_size), "set_id"
    )
    with_frequency_df = lookup_join(with_size_df, frequencies_df, "member")
    ranked_df = add_row_numbers(
        with_frequency_df, ["set_id"], ["sets", "member"], "rank"
    )
    return ranked_df.where(col("sets") > 1).withColumn(
        "left", col("size") - col("rank") + 1
    )


def generate_candidate_pairs(ranked_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return (``small``, ``large``) pairs, with sizes, that pass prefix and positional filters."""
    small_prefix_df, large_prefix_df = _get_prefix_members(
        ranked_df, min_similarity, witnesses=1
    )
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered_pair = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    return (
        lookup_join(large_prefix_df, small_prefix_df, "member")
        .where(is_ordered_pair & _passes_positional_filter(min_similarity, witnesses=1))
        .select("small", "large", small_size, large_size)
        .distinct()
    )


def _filter_by_prefix_overlap(
    pairs_df: DataFrame, ranked_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep pairs with enough prefix matches. Lookups are per pair, so no new pairs are created."""
    small_prefix_df, large_prefix_df = _get_prefix_members(
        ranked_df, min_similarity, _MIN_PREFIX_MATCHES
    )
    small_members_df = lookup_join(
        small_prefix_df.drop("small_size"), pairs_df, "small"
    )
    required_overlap = _min_overlap(
        col("small_size"), col("large_size"), min_similarity
    )
    return (
        lookup_join(
            small_members_df, large_prefix_df.drop("large_size"), ["large", "member"]
        )
        .where(_passes_positional_filter(min_similarity, _MIN_PREFIX_MATCHES))
        .groupBy(*pairs_df.columns)
        .count()
        .where(col("count") >= least(required_overlap, lit(_MIN_PREFIX_MATCHES)))
        .drop("count")
    )


def _get_prefix_members(
    ranked_df: DataFrame, min_similarity: float, witnesses: int
) -> tuple[DataFrame, DataFrame]:
    """Return each set's prefix members as the ``small`` and as the ``large`` side of a pair.

    ``witnesses`` is the required number of prefix matches; higher values lengthen the prefixes.
    """

    def select_prefix(side: str, min_other_size: Column) -> DataFrame:
        required_overlap = _min_overlap(col("size"), min_other_size, min_similarity)
        prefix_df = ranked_df.where(col("left") + witnesses > required_overlap)
        projected_df = prefix_df.select("member", "set_id", "size", "left")
        return projected_df.toDF("member", side, f"{side}_size", f"{side}_left")

    return select_prefix("small", col("size")), select_prefix(
        "large", col("size") * min_similarity
    )


def _passes_positional_filter(min_similarity: float, witnesses: int) -> Column:
    required_overlap = _min_overlap(
        col("small_size"), col("large_size"), min_similarity
    )
    return least("small_left", "large_left") + witnesses > required_overlap


def _min_overlap(size: Column, other_size: Column, min_similarity: float) -> Column:
    return ceil(
        (size + other_size) * (min_similarity / (1 + min_similarity)) - _EPSILON
    )
