"""Text quality scoring with a small set of interpretable rules over text statistics.

The statistics and the fitted rules are built-in column expressions, so scoring a corpus takes one
scan with no shuffle or Python UDFs, and computes only the statistics that the rules use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    get,
    greatest,
    inline,
    lit,
    regexp_replace,
    right,
    rtrim,
    size,
    struct,
    transform,
    xxhash64,
)

from gavelpost.llm.examples import sample_labelled_examples
from gavelpost.llm.frames import let, text_or_empty
from gavelpost.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble


class _TextParts(NamedTuple):
    text: Column
    words: Column
    lines: Column


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _character_share(pattern: str) -> Callable[[_TextParts], Column]:
    def compute_share(parts: _TextParts) -> Column:
        length = F.length(parts.text)
        return _ratio(
            length - F.length(regexp_replace(parts.text, pattern, "")), length
        )

    return compute_share


def _share(items: Column, predicate: Callable[..., Column]) -> Column:
    return _ratio(size(F.filter(items, predicate)), size(items))


def _repeated_share(items: Column) -> Column:
    hashes = transform(items, lambda item: xxhash64(item))
    return _ratio(size(items) - size(array_distinct(hashes)), size(items))


# All of these statistics are language-agnostic.
STATISTICS: dict[str, Callable[[_TextParts], Column]] = {
    "words": lambda p: size(p.words),
    "characters_per_word": lambda p: _ratio(F.length(p.text), size(p.words)),
    "words_per_line": lambda p: _ratio(size(p.words), size(p.lines)),
    "capital_share": _character_share(r"\p{Lu}+"),
    "digit_share": _character_share("[0-9]+"),
    "symbol_share": _character_share(r"[#-&*+/<->@\[-`{-~]+"),
    "punctuation_share": _character_share("[!,.:;?]+"),
    "short_word_share": lambda p: _share(
        p.words, lambda word: F.length(word).isin(2, 3)
    ),
    "stutter_share": lambda p: _share(
        p.words, lambda word, i: word == get(p.words, i + 1)
    ),
    "repeated_word_share": lambda p: _repeated_share(p.words),
    "repeated_line_share": lambda p: _repeated_share(p.lines),
    "finished_line_share": lambda p: _share(
        p.lines, lambda line: right(rtrim(line), lit(1)).isin(*'.!?"')
    ),
}


def text_statistics(
    text: Column | str = "text", names: Sequence[str] = (*STATISTICS,)
) -> Column:
    """Return a struct of the named statistics over the full text; all 0 if it is null or empty."""
    text = text_or_empty(text)
    words, lines = (array_remove(F.split(text, sep), "") for sep in (r"\s+", "\n"))

    def compute_statistics(split: Column) -> Column:
        parts = _TextParts(text, split["words"], split["lines"])
        return struct(
            *(STATISTICS[name](parts).cast("double").alias(name) for name in names)
        )

    return let(struct(words.alias("words"), lines.alias("lines")), compute_statistics)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble that classifies texts as high or low quality.

    Args:
        docs: The documents that the labels refer to.
        labels: Rows of ``doc_id`` and ``quality`` (0 or 1); see ``sample_labelled_examples``.
        max_examples: The size of the labelled sample whose statistics are collected to the driver.
        num_trees: The number of trees used to generate candidate rules.
        max_depth: The maximum number of conditions in a rule.
        penalty: The L1 regularisation strength; higher values keep fewer rules.
    """
    examples = sample_labelled_examples(docs, labels, "quality", max_examples)
    features = examples.select(
        "doc_id", "label", "copies", inline(array(text_statistics()))
    )
    table = features.toArrow().sort_by("doc_id")
    table = table.take(np.arange(len(table)).repeat(table["copies"].to_numpy()))
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy().astype(np.float64)
    return fit_rule_ensemble(statistics, targets, num_trees, max_depth, penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and the matching ``quality_rules``, strongest first.

    Null and empty texts are scored with all statistics set to zero. A model fitted without labels
    returns 0.5. Duplicate rows get the same score, and existing columns with the output names are
    replaced. Empty input returns no rows.
    """
    statistics = text_statistics("text", model.statistics)
    prediction = let(statistics, lambda features: struct(*model.compile(features)))
    output_cols = "quality_score", "quality_rules"
    return docs.drop(*output_cols).select(
        "*", inline(array(prediction)).alias(*output_cols)
    )
