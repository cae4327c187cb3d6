"""Test helpers for building small tables and comparing results."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelpost.domain import DEFAULT_RUN_TIME, DEFAULT_RUN
from gavelpost.sources.schemas import SPECS
from gavelpost.sources.tables import Tables

NOW = DEFAULT_RUN_TIME
# A copy of the default run, because jobs with an output folder require an explicitly passed run.
RUN = replace(DEFAULT_RUN)


def hours(count):
    """Return the timestamp ``count`` hours after the default run time."""
    return NOW + timedelta(hours=count)


def days(count):
    """Return the timestamp ``count`` days after the default run time."""
    return NOW + timedelta(days=count)


_INVOICE_DEFAULTS = {
    "invoice_no": "1001",
    "account_id": 1,
    "bidder_id": 1,
    "invoice_status_id": 1,
    "bid_total": 100,
    "buyers_premium": 0,
    "tax": 0,
    "invoice_date": days(-10),
}

# Default column values per table, which tests can override. The user and email are fictitious.
DEFAULT_ROWS = {
    "accounts": {"active": True},
    "auction_parameters": {
        "cash_discount": 2.5,
        "reg_reminder_email": 24,
        "payment_frequency_hours": 24,
        "pickup_frequency_hours": 24,
    },
    "reminder_state": {"account_id": 1},
    "reminder_run": {"kind": "registration", "script_interval_hours": 24},
    "users": {
        "username": "ada",
        "email": "ada@example.com",
        "user_status_id": 1,
        "flag": 0,
    },
    "auction": {
        "account_id": 1,
        "auction_status_id": 1,
        "auction_type": "live",
        "start_date_gmt": hours(12),
        "sale_no": "042",
        "has_cache": True,
    },
    "auction_bidder": {"auction_id": 1, "user_id": 1, "registered_on": days(-3)},
    "lot_item": {"account_id": 1, "active": True},
    "auction_lot_item": {"auction_id": 1, "lot_item_id": 1, "lot_status_id": 2},
    "invoice": _INVOICE_DEFAULTS,
    "invoice_item": {
        "invoice_id": 1,
        "lot_item_id": 1,
        "active": True,
        "hammer_price": 100,
    },
    "invoice_change": {
        "op": "update",
        "changed_on": hours(1),
        "invoice_id": 1,
        **_INVOICE_DEFAULTS,
    },
    "account_wording": {"template_key": "payment_reminder"},
    "auction_wording": {"template_key": "registration_reminder"},
}

_ONE_ROW_TABLES = ("accounts", "auction_parameters", "users")


def make_arrow_table(table_name, rows):
    """Build a declared table in Arrow, with defaults from ``DEFAULT_ROWS`` and ids starting at 1."""
    spec = SPECS[table_name]

    def apply_defaults(row_number, row):
        row_id = (
            str(row_number)
            if spec.columns[spec.first_column] == "string"
            else row_number
        )
        record = {spec.first_column: row_id, **DEFAULT_ROWS[table_name], **row}
        return {
            column: Decimal(str(value)) if "decimal" in spec.columns[column] else value
            for column, value in record.items()
            if value is not None
        }

    schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
    return pa.Table.from_pylist(
        [apply_defaults(*pair) for pair in enumerate(rows, start=1)], schema
    )


def make_tables(spark, **rows):
    """Build ``Tables`` from rows. Omitted tables are empty, except for one account and one user."""
    dfs = {name: _make_table_df(spark, name, rows[name]) for name in rows}
    return Tables(spark, frames=_make_default_dfs(spark) | dfs)


def _make_table_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SPECS[table_name].ddl
    )


@cache
def _make_default_dfs(spark):
    return {
        name: _make_table_df(spark, name, [{}] if name in _ONE_ROW_TABLES else [])
        for name in SPECS
    }


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_tables(folder, **rows):
    """Write all declared tables, each as up to three Parquet files, and return their folder."""
    for name in SPECS:
        table = make_arrow_table(name, rows.get(name, []))
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True)
        rows_per_file = len(table) // 3 + 1
        for start in range(0, max(len(table), 1), rows_per_file):
            pq.write_table(table.slice(start, rows_per_file), path / f"{start}.parquet")
    return str(folder)


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted scalars if one column is given."""
    rows = df.select(*columns).collect() if columns else df.collect()
    sorted_rows = sorted(
        map(tuple, rows), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_file_mtimes(folder):
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def watched(rows):
    """Return a pass-through DataFrame and an accumulator counting rows read across all its scans."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


@contextmanager
def running(spark, stream, *arguments):
    """Run a streaming job in the background and yield a function that polls for a condition."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done(), future.result()
            assert time.monotonic() < deadline, "the stream did not get there"
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream, spark, *arguments)
        try:
            wait_until(lambda: spark.streams.active)
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def get_reference_sql(query):
    """Return the ``<NAME>_SQL`` constant from a query's sibling ``_sql`` module, or None."""
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name):
        return getattr(
            import_module(module_name), f"{query.__name__.upper()}_SQL", None
        )
    return None


def run_sql(sql, folder):
    """Run DuckDB SQL over a folder of tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SPECS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""

    def get_column_types(table):
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    def to_tuples(table, columns):
        return [tuple(row.values()) for row in table.select(columns).to_pylist()]

    assert get_column_types(actual) == get_column_types(expected)
    float_columns = [
        name for name, dtype in get_column_types(actual) if dtype == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    assert Counter(map(repr, to_tuples(actual, exact_columns))) == Counter(
        map(repr, to_tuples(expected, exact_columns))
    )
    for name in float_columns:
        actual_sorted, expected_sorted = (
            t.sort_by([(c, "ascending") for c in exact_columns])
            for t in (actual, expected)
        )
        assert actual_sorted[name].to_pylist() == pytest.approx(
            expected_sorted[name].to_pylist(), rel=1e-9
        )
