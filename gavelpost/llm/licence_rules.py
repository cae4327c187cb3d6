"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised text: lower case, canonical spellings of "license" and "version", and all
punctuation except the dot inside a number replaced by single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "share_alike",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenceRule(NamedTuple):
    """A licence, its terms category, and the consecutive sentence ids that identify it.

    In ``sentences``, "a|b" matches either id and "a?" is optional.
    """

    licence: str
    terms: str
    sentences: str


# Phrases like "subject to" are common in prose, so they only count as a grant before a licence keyword.
_LICENCE_LOOKAHEAD = (
    r"(?= (?:\S+ ){0,10}(?:license|[al]?gpl|mpl|cc0?|creative commons)\b)"
)
_GRANT = (
    "(?<!not )(?<!never )(?<!no longer )(?<!not be )(?<!not been )"
    "(?:(?:licensed|released|distributed|published|available|provided|shared|modify it) under"
    f"|(?:governed by|covered by|subject to){_LICENCE_LOOKAHEAD}) (?:the terms of )?(?:the |an? )?"
)
_SPDX_TAG = "spdx license identifier "
_GRANT_OR_TAG = f"(?:{_GRANT}|{_SPDX_TAG})"
_PUBLISHER = "(?:as published by the free software foundation )?(?:either )?"

# GNU licences as (short name, full name pattern, versions).
_GNU_LICENCES = (
    ("AGPL", "affero general public license", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    ("GPL", "general public license", ("2.0", "3.0")),
)

# Creative Commons licences: terms categories, versions, and a pattern for each licence element.
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "share_alike",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}


def _version_pattern(number: str) -> str:
    major, minor = number.split(".")
    return rf"(?:version )?{major}(?:\.{minor}){'?' if minor == '0' else ''}(?!\.)"


def _expand_versions(
    name: str, terms: str, base_pattern: str, versions: tuple[str, ...]
) -> Iterator[tuple]:
    """Yield a grant pattern per version, plus a fallback for a missing or unknown version."""
    for version in versions:
        yield f"{name}-{version}", terms, f"{base_pattern} {_PUBLISHER}{_version_pattern(version)}"
    yield name, terms, f"{base_pattern}(?! {_PUBLISHER}(?:{'|'.join(map(_version_pattern, versions))})\\b)"


def _iter_grant_patterns() -> Iterator[tuple[str, str, str]]:
    """Yield ``(licence, terms, pattern)`` for each licence that a single sentence can grant by name."""
    mit0_suffix = "(?: 0| no attribution)"
    yield "MIT", "permissive", rf"(?:{_GRANT_OR_TAG}mit(?!{mit0_suffix}\b)|^(?:the )?mit license)"
    yield "MIT-0", "permissive", f"{_GRANT_OR_TAG}mit{mit0_suffix}"
    yield "ISC", "permissive", f"{_GRANT_OR_TAG}isc"
    yield "BSD-3-Clause", "permissive", f"{_GRANT_OR_TAG}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"
    yield "BSD-2-Clause", "permissive", f"{_GRANT_OR_TAG}(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    yield "BSD", "permissive", f"{_GRANT_OR_TAG}bsd(?! [23] clause)"
    yield "CC0-1.0", "public_domain", f"{_GRANT_OR_TAG}(?:creative commons (?:cc0|zero)|cc0|cc zero)"
    yield from _expand_versions(
        "Apache", "permissive", f"{_GRANT_OR_TAG}apache(?: license)?+", ("1.1", "2.0")
    )
    mpl_pattern = f"{_GRANT_OR_TAG}(?:mozilla public license|mpl)"
    yield from _expand_versions("MPL", "share_alike", mpl_pattern, ("1.1", "2.0"))
    for short_name, full_name, versions in _GNU_LICENCES:
        base_pattern = f"{_GRANT_OR_TAG}(?:gnu )?(?:{full_name}|{short_name.lower()})"
        yield from _expand_versions(short_name, "share_alike", base_pattern, versions)
    any_element = "|".join(_CC_ELEMENTS.values())
    for short_name, terms in _CC_TERMS.items():
        elements = " ".join(_CC_ELEMENTS[element] for element in short_name.split("-"))
        base_pattern = f"{_GRANT_OR_TAG}(?:cc|creative commons) {elements}(?! (?:{any_element})\\b)(?: license)?+"
        yield from _expand_versions(
            f"CC-{short_name}", terms, base_pattern, _CC_VERSIONS
        )


# Distinctive phrases from standard licence texts and headers, keyed by sentence id.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "no-reproduction": r"no part of this \w+ may be (?:reproduced|copied)",
    "public-domain": "(?<!not )(?:released|dedicated|placed) (?:into|to|in) the public domain",
    "unlicense-freedom": "anyone is free to copy modify publish use compile sell or distribute",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "as-is": r"software is provided (?:\w+ ){0,12}as is",
    "x11-no-advertising": "shall not be used in advertising or otherwise to promote the sale",
    "isc-permission": "distribute this software for any purpose with or without fee is hereby",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-no-endorsement": "be used to endorse or promote products derived from this software",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing permissions",
    "gnu-later": r"(?:at your option any later version|(?<=\d )or later)",
    "gnu-no-warranty": "is distributed in the hope that it will be useful",
    "gnu-see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    **{f"grant-{licence}": pattern for licence, _, pattern in _iter_grant_patterns()},
}

# "All rights reserved" before a licence text or grant is boilerplate and does not restrict it.
_OPTIONAL_HEADER = "all-rights-reserved?"
_BSD = f"{_OPTIONAL_HEADER} bsd-permission bsd-source bsd-binary"

# Rules consume the sentences they match, so a longer sequence must precede any that it contains.
RULES = (
    LicenceRule("BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising"),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-no-endorsement"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD),
    LicenceRule(
        "X11",
        "permissive",
        f"{_OPTIONAL_HEADER} mit-permission mit-notice as-is x11-no-advertising",
    ),
    LicenceRule("MIT", "permissive", f"{_OPTIONAL_HEADER} mit-permission mit-notice"),
    LicenceRule("MIT-0", "permissive", f"{_OPTIONAL_HEADER} mit-permission as-is"),
    LicenceRule("ISC", "permissive", f"{_OPTIONAL_HEADER} isc-permission as-is"),
    LicenceRule("Unlicense", "public_domain", "public-domain unlicense-freedom"),
    *(
        LicenceRule(
            f"{name}-or-later",
            "share_alike",
            f"{_OPTIONAL_HEADER} grant-{name} gnu-later",
        )
        for name in (
            f"{short_name}-{version}"
            for short_name, _, versions in _GNU_LICENCES
            for version in versions
        )
    ),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        f"{_OPTIONAL_HEADER} grant-Apache-2.0 apache-compliance",
    ),
    *(
        LicenceRule(licence, terms, f"{_OPTIONAL_HEADER} grant-{licence}")
        for licence, terms, _ in _iter_grant_patterns()
    ),
    LicenceRule("public-domain", "public_domain", "public-domain"),
    LicenceRule(
        "all-rights-reserved", "reserved", "all-rights-reserved|no-reproduction"
    ),
)

# Every known sentence contains one of these stems; sentences with none are treated as prose.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "reproduc",
    "copied",
    "software",
    "domain",
    "advertising",
    "released",
    "published",
    "available",
    "provided",
    "shared",
    "modify",
    "governed",
    "covered",
    "subject",
    "gnu",
)
