"""Top-k recommendations of open auctions for each bidder.

Every auction belongs to three item groups (the ``shelf`` column): its account, its category and a
global group. The model learns each bidder's affinity for a group (``interest``), which is the share
of their registrations in that group, and each open auction's popularity within a group
(``appeal``), which is its share of the group's recent registrations. An auction's score is the
maximum of affinity times popularity over its groups.

Within a group the ranking is the same for all bidders. A bidder's overall top k is therefore among
the top k auctions they have not registered for in each of their groups, and only those need scoring.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    nvl,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from gavelpost.domain import DEFAULT_RUN_TIME
from gavelpost.functions.times import days_between, moment
from gavelpost.models.quality import save_metrics
from gavelpost.operators.deadlines import get_first_registrations
from gavelpost.operators.eligibility import is_open
from gavelpost.operators.joins import lookup_join
from gavelpost.operators.ordered import add_row_numbers
from gavelpost.session import run_concurrently
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.scratch import resolve_output_folder, stage
from gavelpost.storage.versions import new_version, publish

__all__ = ["auction_recommendations"]

HALF_LIFE_DAYS = 5

_GLOBAL_GROUP_ID = 0
_INTERACTION_KEY = ["user_id", "auction_id"]
_PAGE_SIZE = 16


def auction_recommendations(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
    held_out_days: int = 7,
    places: int = 10,
) -> DataFrame:
    """Recommend to each bidder the top ``places`` open auctions they have not registered for.

    The model and recommendations are saved under ``auction_recommendations``. Registrations from
    the last ``held_out_days`` are excluded from training and used to count hits, both for the
    model and for a baseline that recommends the most popular auctions to everyone.
    """
    tables = read_tables(spark, source)
    train_cutoff = now - timedelta(days=held_out_days)
    output_dir = resolve_output_folder(spark, out) / "auction_recommendations"
    history = stage(_build_interaction_history(tables, train_cutoff))
    candidates = (
        history.where(col("is_open"))
        .groupBy("auction_id", "account_id", "category")
        .agg(
            count("*").alias("bidders"),
            F.round(F.sum("freshness"), 9).alias("momentum"),
        )
    )
    with new_version(output_dir / "model") as version_dir:
        affinities, ranked_pages = run_concurrently(
            spark,
            [
                lambda: publish(
                    _compute_user_affinities(history), version_dir / "interests"
                ),
                lambda: publish(
                    _build_ranked_pages(_compute_popularity_scores(candidates)),
                    version_dir / "shelves",
                ),
            ],
        )

    registered_pairs = history.where(col("is_open")).select(_INTERACTION_KEY)
    holdout_df = tables.auction_bidder.where(
        col("registered_on") >= moment(train_cutoff)
    )

    def count_hits(recommended_df: DataFrame) -> int:
        return recommended_df.join(
            holdout_df.select(_INTERACTION_KEY).distinct(),
            _INTERACTION_KEY,
            "left_semi",
        ).count()

    def count_baseline_hits() -> int:
        baseline_columns = {
            "shelf": lit(_GLOBAL_GROUP_ID).cast("bigint"),
            "appeal": col("bidders"),
        }
        global_affinities = affinities.where(col("shelf") == _GLOBAL_GROUP_ID)
        baseline_pages = stage(
            _build_ranked_pages(candidates.withColumns(baseline_columns))
        )
        return count_hits(
            _generate_recommendations(
                global_affinities, baseline_pages, registered_pairs, places
            )
        )

    publish_task = partial(
        publish,
        _generate_recommendations(affinities, ranked_pages, registered_pairs, places),
        output_dir / "suggestions",
    )
    recommendations, baseline_hits = run_concurrently(
        spark, [publish_task, count_baseline_hits]
    )
    save_metrics(
        output_dir / "model",
        {"hits": count_hits(recommendations), "popularity_hits": baseline_hits},
    )
    return recommendations


def _build_interaction_history(tables: Tables, train_cutoff: datetime) -> DataFrame:
    """Build user-auction training pairs with auction attributes and a time-decay ``freshness``."""
    registered_on = col("registered_on")
    cutoff = moment(train_cutoff)
    auctions = tables.auction.withColumn("is_open", is_open(tables.codes)).select(
        col("id").alias("auction_id"), "account_id", "category", "is_open"
    )
    interactions = get_first_registrations(
        tables.auction_bidder.where(registered_on < cutoff)
    )
    decay_weight = F.pow(0.5, days_between(registered_on, cutoff) / HALF_LIFE_DAYS)
    return lookup_join(
        interactions.select(*_INTERACTION_KEY, decay_weight.alias("freshness")),
        auctions,
        "auction_id",
    )


def _explode_item_groups(auctions: DataFrame) -> DataFrame:
    def hash_group_id(column_name: str) -> Column:
        return xxhash64(lit(column_name), column_name)

    group_ids = array(
        lit(_GLOBAL_GROUP_ID), hash_group_id("account_id"), hash_group_id("category")
    )
    return auctions.withColumn("shelf", explode(group_ids))


def _compute_user_affinities(history: DataFrame) -> DataFrame:
    """Compute ``interest`` and the number of open auctions ``joined`` per bidder and item group."""
    interaction_counts = (
        _explode_item_groups(history)
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("visits"), count_if("is_open").alias("joined"))
    )
    return lookup_join(
        interaction_counts, history.groupBy("user_id").count(), "user_id"
    ).select(
        "user_id", "shelf", "joined", (col("visits") / col("count")).alias("interest")
    )


def _compute_popularity_scores(candidates: DataFrame) -> DataFrame:
    """Compute ``appeal``, adding one to each group's total so inactive groups score near zero."""
    exploded = _explode_item_groups(candidates)
    group_totals = exploded.groupBy("shelf").agg(
        F.round(F.sum("momentum") + 1, 9).alias("total")
    )
    popularity = col("momentum") / col("total")
    return lookup_join(exploded, group_totals, "shelf").withColumn("appeal", popularity)


def _build_ranked_pages(popularity_scores: DataFrame) -> DataFrame:
    """Rank each group's auctions by descending ``appeal``, then id, into fixed-size pages."""
    entries = popularity_scores.select(
        "shelf", "auction_id", "appeal", (-col("appeal")).alias("falling")
    )
    return (
        add_row_numbers(entries, ["shelf"], ["falling", "auction_id"], "rank")
        .groupBy("shelf", ceil(col("rank") / _PAGE_SIZE).alias("page"))
        .agg(collect_list(struct("rank", "auction_id", "appeal")).alias("entries"))
    )


def _with_score_threshold(
    affinities: DataFrame, ranked_pages: DataFrame, places: int
) -> DataFrame:
    """Add the rank ``depth`` at which one group fills a bidder's top k, and their score ``floor``.

    The floor is the highest score at that depth across the bidder's groups; no lower score can
    reach the top k. A bidder has one row per group here, regardless of their registration count.
    """
    ranks = ranked_pages.select("shelf", inline("entries")).withColumnRenamed(
        "rank", "depth"
    )
    threshold = F.max(col("interest") * col("appeal")).over(
        Window.partitionBy("user_id")
    )
    return (
        affinities.withColumn("depth", col("joined") + places)
        .transform(lookup_join, ranks, ["shelf", "depth"], "left")
        .select(
            "user_id",
            "shelf",
            "interest",
            "depth",
            nvl(threshold, lit(0.0)).alias("floor"),
        )
    )


def _generate_recommendations(
    affinities: DataFrame,
    ranked_pages: DataFrame,
    registered_pairs: DataFrame,
    places: int,
) -> DataFrame:
    page_numbers = sequence(lit(1).cast("bigint"), ceil(col("depth") / _PAGE_SIZE))
    score = col("interest") * col("appeal")
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "auction_id")
    return (
        _with_score_threshold(affinities, ranked_pages, places)
        .withColumn("page", explode(page_numbers))
        .transform(lookup_join, ranked_pages, ["shelf", "page"])
        .select("user_id", "interest", "depth", "floor", inline("entries"))
        .where((col("rank") <= col("depth")) & (score >= col("floor")))
        .groupBy(_INTERACTION_KEY)
        .agg(F.max(score).alias("score"))
        .join(registered_pairs, _INTERACTION_KEY, "left_anti")
        .select(
            "user_id",
            row_number().over(rank_window).alias("place"),
            "auction_id",
            "score",
        )
        .where(col("place") <= places)
    )
