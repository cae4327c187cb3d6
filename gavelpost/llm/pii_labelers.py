"""PII types, regexes that find candidate spans, and labeling functions that vote on them.

The regexes use possessive quantifiers and match character runs only from their start, so that no
input can cause quadratic backtracking or a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from gavelpost.llm.frames import let

LABELERS = ("format", "isolation", "gazetteer", "words_before", "words_after")

# Gazetteers. Common given names in English, German, French and Spanish:
GIVEN_NAMES = """
    Alejandro Alice Amanda Ana Andreas Andrew Anna Anthony Antonio Barbara Bob Brian Camille Carlos
    Carmen Catherine Charles Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma
    Francisco François George Hannah Hans Helen Isabel Isabelle Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Katrin Kevin Klaus Laura Linda Lisa
    Lucía Luis Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Monika
    Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Peter Petra Philippe Pierre Richard Robert
    Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
"""
# Common suffixes of place and organisation names:
INSTITUTIONS = """
    Airport Avenue Bank Bridge Center Centre Church College Company Corp Foundation Hall Hospital
    Hotel Inc Institute Library License Ltd Museum Park Prize Road School Square Street University
"""
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info io co us uk de fr es it nl ch at ca au br mx jp in"
)
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster"
)


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type. Omitted patterns never match.

    Attributes:
        name: The label given to spans of this type.
        needs: A cheap prefilter regex that any text containing this type must match.
        loose: High-recall regex for candidate spans, which the labeling functions vote on.
        well_formed: Validates the exact format of a value; returns null to abstain.
        listed: Regex for values that contain an entry from this type's gazetteer.
        excluded: Regex for values that are known not to be PII.
        cues: Context words shortly before a span that trigger a positive vote.
        counter_cues: Context words immediately before a span that trigger a negative vote.
        followers: Context words immediately after a span that trigger a positive vote.
        counter_followers: Context words immediately after a span that trigger a negative vote.
        base: Regex for spans that skip voting and only need to pass ``base_check``.
        base_check: Validates a ``base`` match.
    """

    name: str
    needs: str
    loose: str
    well_formed: Callable[[Column], Column]
    listed: str = "(?!)"
    excluded: str = "(?!)"
    cues: str = "(?!)"
    counter_cues: str = "(?!)"
    followers: str = "(?!)"
    counter_followers: str = "(?!)"
    base: str | None = None
    base_check: Callable[[Column], Column] | None = None

    def votes(self, span: Column) -> Column:
        """Return one vote per entry in ``LABELERS``: 1 (positive), -1 (negative) or 0 (abstain)."""
        value = span["value"]
        before = lower(span["before"])
        after = lower(span["after"])
        is_embedded = before.rlike(r"[\p{L}_/#$€£]\z") | after.rlike(r"^[\p{L}_%]")
        return array(
            let(self.well_formed(value), lambda is_valid: _vote(is_valid, ~is_valid)),
            _vote(lit(False), is_embedded),
            _vote(value.rlike(self.listed), value.rlike(self.excluded)),
            _vote(
                before.rlike(
                    rf"(?U)\b{any_word_pattern(self.cues)}\W++(?:\w++\W++){{0,2}}\z"
                ),
                before.rlike(
                    rf"(?U)\b{any_word_pattern(self.counter_cues)}\W*+(?:(?:no|number|id)\W++)?\z"
                ),
            ),
            _vote(
                after.rlike(rf"(?U)^[\s,(]*+{any_word_pattern(self.followers)}\b"),
                after.rlike(rf"(?U)^ ?{any_word_pattern(self.counter_followers)}\b"),
            ),
        )


def _vote(positive: Column, negative: Column) -> Column:
    return when(negative, -1).when(positive, 1).otherwise(0)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column, min_digits: int) -> Column:
    """Check that the value has ``min_digits`` to 19 digits and passes the Luhn check."""

    def validate(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(digits), ""), luhn_term)
        passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        return when(length(digits).between(min_digits, 19), passes_luhn).otherwise(
            False
        )

    return let(_extract_digits(value), validate)


_DIGIT = "[0-9]"
_LOCAL_PART = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_AT = r"(?i: ?[\[({]at[\])}] ?| @ )"
_DOT = r"(?i:\.| ?[\[({]dot[\])}] ?| dot )"
_OCTET = "(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2}))"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
_HEXTETS = "[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4})"
_IPV6 = rf"^(?:{_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}})\z"
_NUMBER_START = r"(?<![0-9])(?<![0-9][.,-])"
_NUMBER_END = r"(?![0-9]|[.,-][0-9])"
_REFERENCE_KEYWORDS = (
    "order invoice isbn issn serial sku part model ref reference tracking item lot doi"
)
_UNITS = "usd eur gbp dollars euros kg km units items bytes"

# The order here determines the output order of spans.
KINDS = (
    PiiKind(
        "email",
        needs=r"@|[aA][tT][\])}]",
        base=rf"{_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base_check=lambda value: lit(True),
        loose=rf"{_LOCAL_PART}{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        well_formed=lambda value: value.rlike(
            rf"^[A-Za-z0-9].*{_DOT}[A-Za-z]{{2,12}}\z"
        ),
        listed=rf"(?i)\b{any_word_pattern(TOP_LEVEL_DOMAINS)}\z",
        excluded=rf"(?i)^{any_word_pattern(ROLE_MAILBOXES)}{_AT}",
        cues="mail email contact write reach courriel correo",
    ),
    PiiKind(
        "ip",
        needs=_DIGIT,
        base=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        base_check=lambda value: value.rlike(_IPV4),
        loose=r"(?<![\w:])[0-9a-fA-F]{1,4}+(?:::?[0-9a-fA-F]{1,4}+){2,7}+(?![\w:])",
        well_formed=lambda value: value.rlike(f"{_IPV4}|{_IPV6}"),
        listed=r"(?i)^(?:[23][0-9a-f]{3}|f[cde][0-9a-f]{2}):",
        excluded=r"^(?:0|127|255)\.",
        cues="ip ipv4 ipv6 address host server client ping adresse dirección",
        counter_cues="v version release build section",
        followers="port",
    ),
    PiiKind(
        "card",
        needs=_DIGIT,
        base=r"[0-9](?:[\x20-]?[0-9])++",
        base_check=lambda value: _is_card_number(value, 16),
        loose=(
            rf"(?=[0-9]){_NUMBER_START}[0-9]{{4}}"
            rf"(?:[0-9]{{9,15}}|([ .-])[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}"
            rf"|[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_NUMBER_END}"
        ),
        well_formed=lambda value: _is_card_number(value, 13),
        # Match the prefixes of the major card networks; exclude prefixes that no bank card uses.
        listed="^(?:4|5[1-5]|2[2-7]|3[04-8]|6[0245])",
        excluded="^[01789]",
        cues="card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
        counter_cues=f"{_REFERENCE_KEYWORDS} imei ean barcode timestamp",
        followers="exp expires expiry cvv cvc valid",
        counter_followers=_UNITS,
    ),
    PiiKind(
        "phone",
        needs=_DIGIT,
        base=r"\+[0-9][\x20().0-9-]+[0-9]",
        base_check=lambda value: length(_extract_digits(value)).between(8, 15),
        loose=(
            rf"(?=[0-9+(]){_NUMBER_START}"
            r"(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|(?<![0-9] )0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})"
            rf"{_NUMBER_END}"
        ),
        well_formed=lambda value: _extract_digits(value).rlike(
            r"^(?:1?[2-9]..[2-9].{6}|0.{9,13})\z"
        ),
        # Match international, bracketed area code and European mobile prefixes; exclude toll-free.
        listed=r"^(?:\+|00[1-9]|\([2-9]|0[67]|01[5-7])",
        excluded=r"^(?:\+?1\W*)?\(?0?8(?:00|88|77|66)",
        cues="phone telephone tel call mobile cell fax dial telefon téléphone teléfono",
        counter_cues=_REFERENCE_KEYWORDS,
        followers="ext extension",
        counter_followers=_UNITS,
    ),
    PiiKind(
        "ssn",
        needs=_DIGIT,
        loose=rf"(?=[0-9]){_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        excluded="^(?:123-45-6789|111-11-1111)",
        cues="ssn security taxpayer",
        counter_cues=_REFERENCE_KEYWORDS,
        counter_followers=_UNITS,
    ),
    PiiKind(
        "person",
        needs="",
        # Two capitalised words. Skip the pair if its second word is a given name that starts
        # another pair, so that the later pair matches instead.
        loose=(
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?(?=\p{Lu})"
            rf"(?!{any_word_pattern(GIVEN_NAMES)} \p{{Lu}}\p{{Ll}})(?:-?\p{{Lu}}\p{{Ll}}++)++"
        ),
        well_formed=lambda value: when(value.rlike(r"^(\S++) \1\z"), False).when(
            value.contains("."), True
        ),
        listed=f"^{any_word_pattern(GIVEN_NAMES)} ",
        excluded=rf" {any_word_pattern(INSTITUTIONS)}\z",
        cues="mr mrs ms dr prof dear named name signed regards herr frau madame monsieur señora?",
        counter_cues="the a an in at der die das le la el",
        followers="said says wrote writes lives born aged phd jr",
        counter_followers=INSTITUTIONS.lower(),
    ),
)
