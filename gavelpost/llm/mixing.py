"""Weighted training data mix, with token budgets allocated by domain, language and source.

Each node in this hierarchy splits its budget among its children by weight. A child's shortfall is
redistributed to its siblings, and only their combined shortfall moves up a level. Each leaf fills
its budget with full epochs of its documents plus a prefix of one more epoch, in seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gavelpost.llm.frames import (
    broadcast_if_small,
    skew_aware_lookup_join,
    text_or_empty,
    unpack,
)
from gavelpost.operators.ordered import scan_in_order
from gavelpost.storage.scratch import stage

_LEVELS = 3
_PLAN_ROW_BYTES = 128


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a training data mix.

    Attributes:
        domains: Mapping from source to domain.
        other_domain: The fallback domain for null and unlisted sources.
        weights: Each node's weight relative to its siblings, keyed by path: ``(domain,)``,
            ``(domain, lang)`` or ``(domain, lang, source)``. Unlisted nodes default to 1, and a
            weight of 0 excludes a node.
        tokens: The target token count; defaults to the corpus size. The mix is smaller if
            ``max_epochs`` passes over the data cannot reach it.
        max_epochs: The maximum number of times a document may appear.
        seed: Random seed for the document order of each epoch.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and tokens must not be negative"
            )
        for path, weight in self.weights.items():
            if (
                not isinstance(path, tuple)
                or not 1 <= len(path) <= _LEVELS
                or not weight >= 0
            ):
                raise ValueError(
                    f"{path!r} must be a path of the tree, with a weight of 0 or more"
                )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, as a token estimate that needs no tokenizer."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def mix_documents(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the mix, one row per document occurrence, with ``domain``, ``epoch`` and ``tokens``.

    ``docs`` must have ``doc_id``, ``text``, ``lang`` and ``source``. ``tokens`` is each row's token
    count and defaults to ``word_count()``. Each leaf takes the shortest prefix that meets its
    budget, so it overshoots by less than one document. Rows with the same id and text are sampled
    as one document.

    A null language or source forms its own node. Null or empty texts count as zero tokens, and a
    leaf with no tokens gets no budget. Epochs are zero-based, and the new columns overwrite any
    with the same names. The prefix is selected by a hash filter, so texts are not shuffled as long
    as the leaves are small enough to broadcast. Empty input returns no rows.
    """
    token_count = greatest(word_count() if tokens is None else tokens, lit(0)).cast(
        "long"
    )
    path = array(
        _map_source_to_domain(config),
        col("lang").cast("string"),
        col("source").cast("string"),
    )
    sampling_cols = (
        path.alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        token_count.alias("tokens"),
    )
    doc_sizes = stage(docs.select(*sampling_cols))
    sort_key = xxhash64(lit(config.seed), "epochs", "identity")

    cutoffs = _compute_epoch_cutoffs(doc_sizes, sort_key, config)
    with_cutoffs = _join_leaves(
        docs.select(struct("*").alias("row"), *sampling_cols), cutoffs
    )
    repeat_count = col("epochs") + when(sort_key <= col("last_place"), 1).otherwise(0)
    epochs = posexplode(array_repeat(lit(True), repeat_count)).alias("epoch", "taken")
    exploded = with_cutoffs.select("row", "path", "tokens", epochs)
    return unpack(
        exploded, domain=col("path")[0], epoch=col("epoch"), tokens=col("tokens")
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and available ``tokens``."""
    levels = []
    nodes = leaves.select(
        "path", "tokens", (col("tokens") * config.max_epochs).alias("supply")
    )
    for depth in range(_LEVELS, 0, -1):
        weight = _weight_at_depth(config, depth)
        level = nodes.select(
            "path",
            "tokens",
            F.slice("path", 1, depth - 1).alias("parent"),
            weight.alias("weight"),
            when(weight > 0, col("supply")).otherwise(0).alias("supply"),
        )
        levels.append(level)
        nodes = level.groupBy(col("parent").alias("path")).agg(
            F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply")
        )

    target_tokens = col("tokens") if config.tokens is None else lit(config.tokens)
    allocated = nodes.withColumn("budget", least(target_tokens, "supply"))
    for level in reversed(levels):
        parent_budgets = allocated.select(
            col("path").alias("parent"), col("budget").alias("purse")
        )
        allocated = _allocate_sibling_budgets(level.join(parent_budgets, "parent"))
    return allocated.select("path", "tokens", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (``purse``) by weight, in whole tokens, up to a child's ``supply``.

    Uses water-filling: siblings are sorted by supply per unit of weight. For each sibling, assuming
    all earlier ones are exhausted gives a candidate rate per unit of weight for the rest. The
    actual rate is the maximum of these candidates.
    """
    supply, weight = col("supply"), col("weight")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(try_divide(supply, weight), "path")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = sibling_window.orderBy(
        try_divide(supply, weight).desc(), desc("path")
    )
    remaining_budget = col("purse") - F.sum(supply).over(cumulative_window) + supply
    with_rate = nodes.withColumn(
        "rate", try_divide(remaining_budget, F.sum(weight).over(reverse_window))
    )
    with_share = with_rate.withColumn(
        "share", least(supply, weight * F.max("rate").over(sibling_window))
    )
    rounded = with_share.withColumn(
        "upto", F.round(F.sum("share").over(cumulative_window)).cast("long")
    )
    budget = col("upto") - lag("upto", 1, 0).over(ordered_window)
    return rounded.withColumn("budget", least(budget, supply))


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, sort_key: Column, config: MixConfig
) -> DataFrame:
    """Return each leaf's full ``epochs`` and its partial epoch's last sort key (``last_place``)."""
    leaves = stage(
        doc_sizes.groupBy("path")
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0")
    )
    budgets = stage(
        allocate_leaf_budgets(leaves, config).select(
            "path",
            expr("budget div tokens").cast("int").alias("epochs"),
            (col("budget") % col("tokens")).alias("rest"),
        )
    )
    tokens_by_key = (
        _join_leaves(doc_sizes, budgets.where("rest > 0"))
        .groupBy("path", "rest", sort_key.alias("place"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    running_totals = scan_in_order(
        tokens_by_key, ["path"], ["place"], sums={"spent": col("tokens")}
    )
    selected = running_totals.where(col("spent") - col("tokens") < col("rest"))
    cutoffs = selected.groupBy("path").agg(F.max("place").alias("last_place"))
    return stage(budgets.join(cutoffs, "path", "left").drop("rest"))


def _join_leaves(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    size_bytes = leaves.agg(
        F.sum(octet_length(array_join("path", "")) + _PLAN_ROW_BYTES)
    ).first()[0]
    return skew_aware_lookup_join(
        rows, broadcast_if_small(leaves, size_bytes or 0), "path"
    )


def _map_source_to_domain(config: MixConfig) -> Column:
    domain = lit(config.other_domain)
    for name in sorted(set(config.domains.values())):
        sources = [
            source
            for source, source_domain in config.domains.items()
            if source_domain == name
        ]
        domain = when(col("source").isin(sources), name).otherwise(domain)
    return domain


def _weight_at_depth(config: MixConfig, depth: int) -> Column:
    configured_weights = (
        when(col("path") == lit(list(path)).cast("array<string>"), float(weight))
        for path, weight in config.weights.items()
        if len(path) == depth
    )
    return coalesce(*configured_weights, lit(1.0))
