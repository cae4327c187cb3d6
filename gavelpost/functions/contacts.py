"""Validation and normalisation of email addresses and phone numbers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

# Sentinel values that the application treats as missing.
UNSET_TEXTS = ("", "0")

_VALID_EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"
_MIN_PHONE_DIGITS = 7


def is_populated(text: Column) -> Column:
    """Check that a string is neither null nor one of the ``UNSET_TEXTS``.

    The result is never null. The value is not trimmed or validated.
    """
    return text.isNotNull() & ~text.isin(*UNSET_TEXTS)


def mailbox(email: Column) -> Column:
    """Normalise an email address by trimming spaces and lowercasing ASCII letters only."""
    trimmed = trim(email)
    # ``lower`` is much faster than ``translate`` and equivalent for ASCII-only input.
    return when(octet_length(email) == length(email), lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


def email_class(email: Column) -> Column:
    """Classify an address as 'missing', 'valid', 'padded' (valid once trimmed) or 'malformed'."""
    return (
        when(~is_populated(email), "missing")
        .when(email.rlike(_VALID_EMAIL_PATTERN), "valid")
        .when(trim(email).rlike(_VALID_EMAIL_PATTERN), "padded")
        .otherwise("malformed")
    )


def email_key(email: Column) -> Column:
    """Return the normalised address as a match key, or null if it has no '@'."""
    return when(email.contains("@"), mailbox(email))


def phone_key(phone: Column) -> Column:
    """Return a phone number's digits as a match key, or null if they are too few or all zero."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when((length(digits) >= _MIN_PHONE_DIGITS) & phone.rlike("[1-9]"), digits)
