"""Schemas and key constraints for the application's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructType

ID = "bigint"
MONEY = "decimal(14,4)"
TIME = "timestamp_ntz"


class SourceError(ValueError):
    """A source table is missing or violates its schema or key constraints."""


def as_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, optional unique key and other non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return as_ddl(self.columns)

    @property
    def first_column(self) -> str:
        return next(iter(self.columns))

    def check(self, schema: StructType) -> None:
        """Raise ``SourceError`` on a missing column or type mismatch. Extra columns are allowed."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        errors = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise SourceError(f"table {self.name}: {'; '.join(errors)}")


INVOICE_FIELDS = {
    "invoice_no": "string",
    "account_id": ID,
    "bidder_id": ID,
    "invoice_status_id": "int",
    "bid_total": MONEY,
    "buyers_premium": MONEY,
    "tax": MONEY,
    "shipping_fees": MONEY,
    "extra_charges": MONEY,
    "total_payment": MONEY,
    "cash_discount": "boolean",
    "auction_id": ID,
    "invoice_date": TIME,
    "paid_on": TIME,
    "replaces_id": ID,
    "note": "string",
}

_TEMPLATE_FIELDS = {"template_key": "string", "subject": "string", "body": "string"}

_TABLE_SPECS = (
    TableSpec(
        "accounts",
        {
            "id": ID,
            "active": "boolean",
            "time_zone": "string",
            "email_templates": "array<struct<template_key:string,disabled:boolean>>",
        },
        key=("id",),
    ),
    TableSpec(
        "auction_parameters",
        {
            "account_id": ID,
            "cash_discount": "decimal(7,4)",
            "reg_reminder_email": "int",
            "payment_frequency_hours": "int",
            "pickup_frequency_hours": "int",
        },
        key=("account_id",),
    ),
    TableSpec(
        "reminder_state",
        {
            "account_id": ID,
            "kind": "string",
            "last_run": TIME,
            "script_interval_hours": "int",
        },
        key=("account_id", "kind"),
    ),
    TableSpec(
        "reminder_run",
        {
            "run_id": "string",
            "kind": "string",
            "run_at": TIME,
            "last_run": TIME,
            "script_interval_hours": "int",
        },
        key=("run_id",),
        required=("kind", "run_at"),
    ),
    TableSpec(
        "users",
        {
            "id": ID,
            "username": "string",
            "email": "string",
            "user_status_id": "int",
            "flag": "int",
            "phone": "string",
        },
        key=("id",),
    ),
    TableSpec(
        "auction",
        {
            "id": ID,
            "account_id": ID,
            "auction_status_id": "int",
            "auction_type": "string",
            "start_date_gmt": TIME,
            "sale_no": "string",
            "has_cache": "boolean",
            "category": "string",
        },
        key=("id",),
        required=("account_id",),
    ),
    TableSpec(
        "auction_bidder",
        {"auction_id": ID, "user_id": ID, "registered_on": TIME},
        required=("auction_id", "user_id"),
    ),
    TableSpec(
        "lot_item",
        {"id": ID, "account_id": ID, "active": "boolean"},
        key=("id",),
        required=("account_id",),
    ),
    TableSpec(
        "auction_lot_item",
        {
            "id": ID,
            "auction_id": ID,
            "lot_item_id": ID,
            "lot_status_id": "int",
            "end_date_gmt": TIME,
        },
        key=("id",),
        required=("auction_id", "lot_item_id"),
    ),
    TableSpec(
        "invoice",
        {"id": ID, **INVOICE_FIELDS},
        key=("id",),
        required=("account_id", "bidder_id"),
    ),
    TableSpec(
        "invoice_item",
        {
            "id": ID,
            "invoice_id": ID,
            "lot_item_id": ID,
            "active": "boolean",
            "hammer_price": MONEY,
        },
        key=("id",),
        required=("invoice_id", "lot_item_id"),
    ),
    TableSpec(
        "invoice_change",
        {
            "change_id": ID,
            "op": "string",
            "changed_on": TIME,
            "invoice_id": ID,
            **INVOICE_FIELDS,
        },
        required=(
            "change_id",
            "op",
            "changed_on",
            "invoice_id",
            "account_id",
            "bidder_id",
        ),
    ),
    TableSpec(
        "account_wording",
        {"account_id": ID, **_TEMPLATE_FIELDS},
        key=("account_id", "template_key"),
    ),
    TableSpec(
        "auction_wording",
        {"auction_id": ID, **_TEMPLATE_FIELDS},
        key=("auction_id", "template_key"),
    ),
)

SPECS = {spec.name: spec for spec in _TABLE_SPECS}

# The template override tables are optional for deployments that use only the default templates.
REQUIRED_TABLES = tuple(name for name in SPECS if not name.endswith("_wording"))

# The application's point-in-time state. The two excluded tables are logs.
SNAPSHOT_TABLES = tuple(
    name for name in REQUIRED_TABLES if name not in ("reminder_run", "invoice_change")
)
