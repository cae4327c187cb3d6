"""Tests for detecting licences from sentence sequences, regardless of line wrapping or spelling."""

import random

import pytest

from gavelpost.llm.licence_rules import RULES, SENTENCE_PATTERNS, TERMS
from gavelpost.llm.licences import scan_licences
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    with_conflicting_columns,
)
from tests.llm.plain import is_single_native_scan

# Shortened licence notices with a fictitious copyright holder.
BSD = """/* Copyright (c) 2001 Example Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS". '
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version."""
ALL_RIGHTS_RESERVED = "Copyright (c) 2020 Example Corp. All rights reserved.\n"
SPDX_TAG = "SPDX-License-Identifier:"

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (f"{BSD} Then it rained. {ENDORSEMENT_CLAUSE}", ["BSD-2-Clause"], "permissive"),
    (MIT_PERMISSION + MIT_NOTICE + AS_IS_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_PERMISSION + AS_IS_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_PERMISSION, [], "unknown"),
    (GPL_HEADER, ["GPL-2.0-or-later"], "share_alike"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "share_alike",
    ),
    ("released under LGPLv2.1+", ["LGPL-2.1-or-later"], "share_alike"),
    ("Distributed under the GPL.", ["GPL"], "share_alike"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "share_alike",
    ),
    (
        "no stop\nLICENCED UNDER THE APACHE LICENCE, V2.0\nmore",
        ["Apache-2.0"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Shared under Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "share_alike",
    ),
    (
        "Released under MIT. Hm. All rights reserved.",
        ["MIT", "all-rights-reserved"],
        "reserved",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Example Fair Licence.", [], "unknown"),
    ("She studied at MIT and lost her driving licence.", [], "none"),
    (f"{LONG_TEXT}\nReleased under the MIT License.", ["MIT"], "permissive"),
    (f"{ALL_RIGHTS_RESERVED}Licensed under the MIT License.", ["MIT"], "permissive"),
    (f"All Rights Reserved.\n{SPDX_TAG} Apache-2.0", ["Apache-2.0"], "permissive"),
    (
        f"{ALL_RIGHTS_RESERVED}Use of this code is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    (f"{SPDX_TAG} MIT AND GPL-3.0-only", ["GPL-3.0", "MIT"], "share_alike"),
    (f"{SPDX_TAG} (MIT OR ISC)\nHARVARD AND GPL", ["ISC", "MIT"], "permissive"),
    (f"{SPDX_TAG} MIT-0", ["MIT-0"], "permissive"),
    ("License: CC BY-NC 4.0", ["CC-BY-NC-4.0"], "non_commercial"),
    ("Students are subject to MIT policies.", [], "none"),
    ("This work isn't licensed under the MIT License.", [], "unknown"),
]

# Example text for a subset of the sentence patterns. The None key holds non-licence prose.
CLAUSE_TEXTS = {
    "all-rights-reserved": "All rights reserved.",
    "mit-permission": MIT_PERMISSION,
    "mit-notice": MIT_NOTICE,
    "as-is": AS_IS_DISCLAIMER,
    "bsd-permission": "Redistribution and use in source and binary forms, with or without change.",
    "bsd-source": "Redistributions of source code must retain the above copyright notice.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice.",
    "bsd-no-endorsement": "No name may be used to endorse or promote products derived from this "
    "software.",
    "grant-GPL-3.0": "Released under GPLv3.",
    "grant-CC-BY-ND-4.0": "Licence: CC BY-ND 4.0.",
    "public-domain": "It is dedicated to the public domain.",
    None: "Then it rained.",
}


def reference_rule_matches(names):
    """Return the rules that match a list of sentence names, using one linear scan per rule."""
    names, matched = list(names), []
    for rule in RULES:
        for start in range(len(names)):
            end = start
            for step in rule.sentences.split():
                if end < len(names) and names[end] in step.removesuffix("?").split("|"):
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                names[start:end] = [None] * (end - start)
                matched.append(rule)
    return matched


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(spark, [text for text, *_ in CASES], EDGE_CASE_DOCUMENTS)
    return scan_licences(with_conflicting_columns(docs, "licences")).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licences_and_terms(scanned, number):
    assert (scanned[number].licences, scanned[number].licence_terms) == CASES[number][
        1:
    ]


def test_random_sentence_sequences_match_reference_matcher(spark):
    rng, names = random.Random(0), list(CLAUSE_TEXTS)

    def random_sequence():
        starts = rng.choices(range(len(names)), k=rng.randint(1, 4))
        return [
            name
            for start in starts
            for name in names[start : start + rng.randint(1, 4)]
        ]

    sequences = [random_sequence() for _ in range(200)]
    texts = (
        rng.choice(" \n").join(map(CLAUSE_TEXTS.get, sequence))
        for sequence in sequences
    )
    for sequence, row in zip(
        sequences, scan_licences(documents(spark, texts)).collect()
    ):
        rules, known_sentences = reference_rule_matches(sequence), [
            name for name in sequence if name
        ]
        fallback = "unknown" if known_sentences else "none"
        terms = max((rule.terms for rule in rules), key=TERMS.index, default=fallback)
        assert row.licence_sentences == known_sentences
        assert (row.licences, row.licence_terms) == (
            sorted({r.licence for r in rules}),
            terms,
        )


def test_reports_matched_sentences(scanned):
    expected = [
        "copyright",
        "all-rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
    ]
    assert scanned[0].licence_sentences == expected


def test_edge_case_documents_have_no_licence(scanned):
    actual = [
        (r.licence_sentences, r.licences, r.licence_terms)
        for r in scanned[len(CASES) :]
    ]
    assert actual == [([], [], "none")] * len(EDGE_CASE_DOCUMENTS)


def test_rules_reference_only_defined_sentence_patterns():
    referenced = (
        " ".join(rule.sentences for rule in RULES)
        .replace("?", "")
        .replace("|", " ")
        .split()
    )
    assert set(referenced) <= set(SENTENCE_PATTERNS)


def test_plan_is_single_native_scan(spark, sample_data):
    docs = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    assert is_single_native_scan(scan_licences(docs))
