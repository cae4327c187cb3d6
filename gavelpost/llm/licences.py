"""Licence notices, recognised sentence by sentence with built-in functions alone.

A text is cut into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then read licences off the sequence of identifiers (after German, Manabe
and Inoue, "A sentence-matching method for automatic license identification").
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from gavelpost.llm.frames import typed_literal, let, text_or_empty
from gavelpost.llm.licence_rules import (
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenceRule,
)

UNKNOWN = "unknown"

_PROSE = "prose"
# Notices wrap their lines, so only an empty line ends a sentence without a full stop.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s++|\n[ \t\r*#/]*+\n"
_UNKNOWN_GRANT = (
    r"\blicensed under\b|\bunder (?:\S+ ){1,8}license\b|\bspdx license identifier\b"
)
# An operator on the line of a licence tag. Each licence that it joins is read as a tag of its own.
_OPERATOR = r" (?:AND|OR) (?!LATER)(?<=(?i:identifier|licen[cs]e):[^\n]{1,300})"
_NORMALISATION_RULES = (
    (r"(?m)^[ \t*#/-]{0,16}+licen[cs]e ?:", " spdx license identifier "),
    (r"n['’]t\b", " not"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " "),
    ("licence", "license"),
    (r"(?<=gpl)v(?=\d)", " version "),
    (r"\bv(?:er)? ?(?=\d)", "version "),
)


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Add what each whole text says about its licence. There is no shuffle.

    The new columns, which replace any of the same names:

    - ``licence_sentences``: the identifiers of the known sentences, in the order of the text,
      with ``unknown`` for a sentence that speaks of a licence in words that are not known.
    - ``licences``: what the rules found, sorted, each once.
    - ``licence_terms``: the most restrictive of their ``TERMS``; ``unknown`` if there are such
      sentences but no rule matches; ``none`` otherwise, also for null and empty texts. Of a
      choice such as "MIT OR GPL-3.0" too, both are listed and the stricter one counts.

    Args:
        docs: Rows with a ``text``. Each gives one row, repeated or not; an empty table none.
        sentences: A pattern over normalised text for each identifier.
        rules: The licences, in order of precedence.
        stems: Lower-case word stems, of which each of the sentences holds at least one.
    """
    text = text_or_empty()
    sequence = when(_has_stem(text, stems), _to_sentence_ids(text, sentences, stems))
    scan = let(sequence.otherwise(array()), lambda found: _match_rules(found, rules))
    names = "licence_sentences", "licences", "licence_terms"
    return docs.drop(*names).select("*", inline(array(scan)).alias(*names))


def normalise(sentence: Column) -> Column:
    """A sentence without the differences of case, punctuation, wrapping and comment marks."""
    sentence = lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _has_stem(text: Column, stems: Sequence[str]) -> Column:
    """A look at the first three letters spares most places the trial of every stem."""
    starts = (
        re.escape("".join(sorted(set(letters)))) for letters in list(zip(*stems))[:3]
    )
    ahead = "".join(f"[{letters}]" for letters in starts)
    return text.rlike(f"(?i)(?={ahead})(?:{'|'.join(map(re.escape, stems))})")


def _to_sentence_ids(
    text: Column, sentences: Mapping[str, str], stems: Sequence[str]
) -> Column:
    """The text as identifiers. Numbering and unlisted legal wording do not break a sequence."""
    names = typed_literal(list(sentences), "array<string>")

    def known(sentence: Column) -> Column:
        places = (
            regexp_instr(sentence, lit(rf"\b(?:{p})\b")) for p in sentences.values()
        )
        placed = arrays_zip(array(*places).alias("place"), names.alias("name"))
        found = sort_array(F.filter(placed, lambda entry: entry["place"] > 0))["name"]
        unknown = when(sentence.rlike(_UNKNOWN_GRANT), lit([UNKNOWN])).otherwise(
            array()
        )
        return let(found, lambda ids: when(size(ids) > 0, ids).otherwise(unknown))

    def identify(sentence: Column) -> Column:
        return (
            when(_has_stem(sentence, stems), let(normalise(sentence), known))
            .when(sentence.rlike(r"\p{L}{2}"), lit([_PROSE]))
            .otherwise(array())
        )

    tagged = regexp_replace(text, _OPERATOR, ". License: ")
    return flatten(transform(split(tagged, _SENTENCE_END), identify))


def _match_rules(identifiers: Column, rules: Sequence[LicenceRule]) -> Column:
    """Try the rules in order; each one strikes out the sentences that it has matched."""
    table = typed_literal(
        [
            {
                "licence": rule.licence,
                "rank": TERMS.index(rule.terms),
                "pattern": _rule_to_regex(rule),
            }
            for rule in rules
        ],
        "array<struct<licence: string, rank: int, pattern: string>>",
    )

    def state(unread: Column, matched: Column) -> Column:
        return struct(unread.alias("unread"), matched.alias("matched"))

    def apply(before: Column, rule: Column) -> Column:
        struck = regexp_replace(before["unread"], rule["pattern"], lit("<>"))
        after = state(struck, array_append(before["matched"], rule))
        return when(rlike(before["unread"], rule["pattern"]), after).otherwise(before)

    legal = array_remove(identifiers, _PROSE)
    nothing = F.slice(table, 1, 0)
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    applied = aggregate(table, state(sequence, nothing), apply)["matched"]

    def summary(matched: Column) -> Column:
        strictest = get(lit(list(TERMS)), array_max(matched["rank"]))
        terms = coalesce(strictest, when(size(legal) > 0, UNKNOWN).otherwise("none"))
        return struct(legal, sort_array(array_distinct(matched["licence"])), terms)

    return let(when(size(legal) > 0, applied).otherwise(nothing), summary)


def _rule_to_regex(rule: LicenceRule) -> str:
    def step(item: str) -> str:
        choices = "|".join(
            f"<{re.escape(name)}>" for name in item.removesuffix("?").split("|")
        )
        return f"(?:{choices})" + "?" * item.endswith("?")

    return "".join(map(step, rule.sentences.split()))
