"""Personal data in texts, found by weak supervision. Executors run built-in functions only.

Patterns propose spans, and regex, gazetteer and context labelers vote on each. The votes of the
whole corpus tell how reliable each labeler is, and the resulting probabilities train a classifier
that also weighs a span's shape and its neighbouring words. Base spans, which have an exact format,
are always kept; the classifier decides on all others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gavelpost.llm import spans
from gavelpost.llm.frames import typed_literal, let, text_or_empty
from gavelpost.llm.label_model import LabelModel, fit_label_model
from gavelpost.llm.logistic import fit_ridge, probability
from gavelpost.llm.pii_labelers import KINDS, LABELERS, PiiKind
from gavelpost.storage.scratch import stage

# A span's shape and the words on both sides are hashed into this many weights.
_FEATURE_BUCKETS = 256
_VOTE_PENALTY, _TRAIT_PENALTY = 0.01, 2.0


@dataclass(frozen=True)
class SpanClassifier:
    """For one kind: what the votes showed about the labelers, and the final logistic weights."""

    label_model: LabelModel
    bias: float
    vote_weights: list[float]
    trait_weights: list[float]


PiiModel = dict[str, SpanClassifier]


def fit_pii(docs: DataFrame, max_examples: int = 5000) -> PiiModel:
    """Train a classifier for each kind on a corpus without labels.

    Reliabilities are estimated from the votes on all spans, counted by combination. The final
    classifier is fitted on a hash sample of about ``max_examples`` distinct cases of each kind.
    Where the corpus has no spans, it follows the prior trust in the labelers.
    """
    proposed = docs.select(inline_outer(_find_candidate_spans(text_or_empty()))).where(
        "kind IS NOT NULL"
    )
    cases = stage(proposed.groupBy("kind", "votes", "traits").count())
    counts = F.sum("count").alias("count"), count("*").alias("cases")
    tallies = cases.groupBy("kind", "votes").agg(*counts).collect()
    sizes = [
        sum(row.cases for row in tallies if row.kind == n) or 1
        for n in range(len(KINDS))
    ]
    draw = pmod(xxhash64("votes", "traits"), lit(sizes)[col("kind")])
    examples = cases.where(draw < max_examples).collect()

    def of_kind(rows: list[Row], number: int) -> list[Row]:
        return sorted(row for row in rows if row.kind == number)

    return {
        kind.name: _fit_span_classifier(
            of_kind(tallies, number), of_kind(examples, number)
        )
        for number, kind in enumerate(KINDS)
    }


def pii_spans(
    model: PiiModel, text: Column | str = "text", threshold: float = 0.5
) -> Column:
    """The personal data in a whole text, in the order of ``KINDS`` and then by position.

    A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive), ``base`` and
    the classifier's ``probability``. Base spans are always listed. Others must reach the threshold
    and not overlap a base span of their kind. A null or empty text has no spans.
    """
    weights = typed_literal(
        [
            {
                "bias": fitted.bias,
                "votes": fitted.vote_weights,
                "traits": fitted.trait_weights,
            }
            for fitted in (model[kind.name] for kind in KINDS)
        ],
        "array<struct<bias: double, votes: array<double>, traits: array<double>>>",
    )
    names = lit([kind.name for kind in KINDS])

    def judged(span: Column) -> Column:
        def margin(own: Column) -> Column:
            votes = zip_with(
                span["votes"], own["votes"], lambda vote, weight: vote * weight
            )
            traits = transform(span["traits"], lambda bucket: own["traits"][bucket])
            return aggregate(concat(votes, traits), own["bias"], lambda a, b: a + b)

        chance = probability(let(weights[span["kind"]], margin))
        return span.dropFields("votes", "traits").withField("probability", chance)

    def without_echoes(ordered: Column) -> Column:
        def echoes(span: Column, other: Column) -> Column:
            overlaps = (other["start"] < span["end"]) & (span["start"] < other["end"])
            return (
                other["base"] & (other["kind"] == span["kind"]) & overlaps
            ).eqNullSafe(True)

        def is_own(span: Column, i: Column) -> Column:
            return ~echoes(span, get(ordered, i - 1)) & ~echoes(
                span, get(ordered, i + 1)
            )

        return F.filter(ordered, is_own)

    scored = transform(_find_candidate_spans(text_or_empty(text)), judged)
    accepted = F.filter(
        scored, lambda span: span["base"] | (span["probability"] >= threshold)
    )
    listed = let(sort_array(accepted), without_echoes)
    return transform(listed, lambda span: span.withField("kind", names[span["kind"]]))


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add each row's ``pii_spans`` as the column ``pii``, in place of any of that name.

    There is one row for each given, repeats included, and no shuffle.
    """
    found = struct(pii_spans(model, "text", threshold).alias("pii"))
    return docs.drop("pii").select("*", inline(array(found)))


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Replace personal data in ``text`` by marks such as ``[EMAIL]``. There is no shuffle.

    Every row stays, and a text without spans, null included, is left as it is.
    """

    def marked(span: Column) -> Column:
        mark = concat(lit("["), upper(span["kind"]), lit("]"))
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), mark.alias("mark")
        )

    marks = transform(pii_spans(model, "text", threshold), marked)
    return docs.withColumn("text", spans.replace_spans(col("text"), marks))


def _find_candidate_spans(text: Column) -> Column:
    """The base matches that pass their check and all loose ones, with votes and traits."""

    def scan(number: int, pattern: str, base: bool) -> Column:
        found = spans.matches(text, pattern).alias("matches")
        return struct(lit(number).alias("kind"), lit(base).alias("base"), found)

    def scans_that_need(hint: str) -> Column:
        scans = (
            scan(number, pattern, base)
            for number, kind in enumerate(KINDS)
            for pattern, base in ((kind.base, True), (kind.loose, False))
            if pattern and kind.needs == hint
        )
        return when(text.rlike(hint), array(*scans)).otherwise(array())

    def described(scan: Column) -> Column:
        def by_kind(
            value: Callable[[PiiKind], Column], kinds: tuple[PiiKind, ...] = KINDS
        ) -> Column:
            return coalesce(
                *(when(scan["kind"] == KINDS.index(k), value(k)) for k in kinds)
            )

        def stands(span: Column) -> Column:
            checked = tuple(kind for kind in KINDS if kind.base)
            return ~scan["base"] | by_kind(
                lambda kind: kind.base_check(span["value"]), checked
            )

        def candidate(span: Column) -> Column:
            return struct(
                scan["kind"].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                scan["base"].alias("base"),
                by_kind(lambda kind: kind.votes(span)).alias("votes"),
                _hash_span_features(span).alias("traits"),
            )

        found = spans.build_match_spans(
            scan["matches"]["found"], scan["matches"]["gaps"]
        )
        return transform(F.filter(found, stands), candidate)

    scans = concat(*map(scans_that_need, dict.fromkeys(kind.needs for kind in KINDS)))
    fruitful = F.filter(scans, lambda scan: size(scan["matches"]["found"]) > 0)
    return flatten(transform(fruitful, described))


def _hash_span_features(span: Column) -> Column:
    """What the final classifier sees beyond the votes, as hash buckets."""
    shape = regexp_replace(regexp_replace(span["value"], r"\p{L}+", "a"), "[0-9]", "9")
    previous = regexp_extract(lower(span["before"]), r"(\p{L}++)\P{L}*+\z", 1)
    following = regexp_extract(lower(span["after"]), r"\p{L}+", 0)
    hashes = (
        xxhash64(lit(n), trait) for n, trait in enumerate((shape, previous, following))
    )
    return array(
        *(pmod(hashed, lit(_FEATURE_BUCKETS)).cast("int") for hashed in hashes)
    )


def _fit_span_classifier(tallies: list[Row], examples: list[Row]) -> SpanClassifier:
    def votes_of(rows: list[Row]) -> np.ndarray:
        return np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))

    label_model = fit_label_model(
        votes_of(tallies), np.array([row["count"] for row in tallies])
    )

    # Each possible combination of votes is one more example, so that unseen ones are judged too.
    votes = np.vstack(
        [votes_of(examples), list(product((-1, 0, 1), repeat=len(LABELERS)))]
    )
    weights = np.ones(len(votes))
    traits = np.zeros((len(votes), _FEATURE_BUCKETS))
    for number, row in enumerate(examples):
        # A span without any vote teaches nothing, and a thousand copies little more than ten.
        weights[number] = any(row.votes) * (1 + np.log(row["count"]))
        np.add.at(traits[number], row.traits, 1)
    design = np.column_stack([np.ones(len(votes)), votes, traits])
    penalty = np.repeat(
        [_VOTE_PENALTY, _TRAIT_PENALTY], [1 + len(LABELERS), _FEATURE_BUCKETS]
    )
    bias, *rest = fit_ridge(
        design, label_model.posterior(votes), weights, penalty
    ).tolist()
    return SpanClassifier(
        label_model, bias, rest[: len(LABELERS)], rest[len(LABELERS) :]
    )
