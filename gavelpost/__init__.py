"""Reminder targeting and receivables analytics for auction platforms, on PySpark."""

from gavelpost.domain import (
    CURRENT_RULES,
    LEGACY_RULES,
    TENANT_RULES,
    Codes,
    Rules,
    Run,
)
from gavelpost.session import build_session
from gavelpost.sources.tables import Tables, read_tables

__all__ = [
    "CURRENT_RULES",
    "LEGACY_RULES",
    "TENANT_RULES",
    "Codes",
    "Rules",
    "Run",
    "Tables",
    "build_session",
    "read_tables",
]
