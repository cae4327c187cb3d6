"""Tests that base PII spans match reference regexes and label votes add more. PII is synthetic."""

import random
import re

import numpy as np
import pytest

from gavelpost.llm import pii
from gavelpost.llm.label_model import fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import is_single_native_scan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a.b@x.org @ . . + - _ ( ) é 😀 z 0 7 255 256 001 10.0.0.1 4111111111111111".split(),
    *(" ", " ", "\n", "+1 (555) 010-9999", "4111-1111 1111 1111"),
]

REDACTIONS = {
    "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
    "Call (415) 555-0133 or 415-555-0134.": "Call [PHONE] or [PHONE].",
    "Amex 3782 822463 10005 exp 01/30": "Amex [CARD] exp 01/30",
    "Her SSN is 219-09-9999.": "Her SSN is [SSN].",
    "the server 2001:db8::8a2e:370:7334 is down": "the server [IP] is down",
    "Dear Maria Okafor, hello": "Dear [PERSON], hello",
    "as Dr. Ngozi Okafor said": "as Dr. [PERSON] said",
    "x +1 (269) 555-3296 4111111111111111 y": "x [PHONE] [CARD] y",
    "😀 a@b.org10.0.0.1 é 10.0.0.2": "😀 [EMAIL] é [IP]",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
}
NON_PII_TEXTS = [
    "order 123-456-7890 has shipped",
    "ISBN 9780306406157",
    "at 12:30:45 on 03.04.2021",
    "the General Public License and Apache License",
    "they met at the John Hall",
    "Anna Anna Anna",
    "part 000-12-3456",
]


def find_base_spans(text):
    candidates = (
        (kind, m, is_valid)
        for kind, (p, is_valid) in BASE_DETECTORS.items()
        for m in re.finditer(p, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(
        documents(spark, [*REDACTIONS, *NON_PII_TEXTS, *map(prose, range(20))])
    )


def test_base_spans_and_redaction_match_python_reference(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(400)]
    docs = with_conflicting_columns(
        documents(spark, texts, EDGE_CASE_DOCUMENTS), "pii", "kind"
    )
    rows = pii.find_pii(docs, model).collect()
    assert {span.kind for row in rows for span in row.pii} >= set(BASE_DETECTORS)
    for row, redacted in zip(rows, pii.redact_pii(docs, model).collect(), strict=True):
        assert [span[:3] for span in row.pii if span.base] == find_base_spans(row.text)
        pii_offsets = {
            offset for span in row.pii for offset in range(span.start, span.end)
        }
        non_pii_text = row.text and "".join(
            c for offset, c in enumerate(row.text) if offset not in pii_offsets
        )
        assert (
            redacted.text and re.sub(r"\[[A-Z]+\]", "", redacted.text)
        ) == non_pii_text


def test_label_model_adds_spans_without_redacting_non_pii(spark, model):
    redacted_df = pii.redact_pii(documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), model)
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_handles_long_runs_and_many_spans_without_truncation(spark, model):
    long_runs = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
        "1 " * 100_000,
    ]
    texts = [*long_runs, "x@" + "y." * 50_000 + "z", "é a@b.org " * 20_000]
    redacted_df = pii.redact_pii(documents(spark, texts), model)
    assert [row.text for row in redacted_df.collect()] == [
        *long_runs,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    fitted = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert fitted.share == pytest.approx(0.4, abs=0.02)


def test_detection_and_redaction_plans_are_single_native_scans(
    spark, sample_data, model
):
    docs = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    assert is_single_native_scan(pii.find_pii(docs, model))
    assert is_single_native_scan(pii.redact_pii(docs, model))
