"""Ingest a validated snapshot of the application's tables for the reminder jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, isnull, lit

from gavelpost.operators.joins import union_all
from gavelpost.session import run_concurrently
from gavelpost.sources.arrangement import LAYOUT_TABLES, write_arranged
from gavelpost.sources.schemas import SNAPSHOT_TABLES, SPECS, SourceError, TableSpec
from gavelpost.sources.tables import Tables
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import new_version, publish

REPORT_COLUMNS = (
    "table_name",
    "row_count",
    "repeated_rows",
    "distinct_keys",
    "rows_with_null",
)


def ingest_snapshot(
    tables: Tables, snapshots: StoragePath, rows_per_file: int | None = None
) -> DataFrame:
    """Copy the tables unchanged into the next version of ``snapshots`` and return a load report.

    Keys are validated on the copy, so the source is read once and validation covers exactly the
    data the jobs will read. The version is marked complete only if all tables pass.

    If ``rows_per_file`` is set, the large tables are also sorted or bucketed, at the cost of one
    shuffle each, so later jobs can skip files on id lookups and join lots to listings without a
    shuffle.

    Raises:
        SourceError: A table or column is missing, a type is wrong, or a key is null or duplicated.
    """
    tables.validate(SNAPSHOT_TABLES)
    with new_version(snapshots) as version:
        snapshot = Tables(tables.spark, version.path)
        layout_tables = (
            {name: tables[name] for name in LAYOUT_TABLES} if rows_per_file else {}
        )
        plain_table_names = (
            name for name in SNAPSHOT_TABLES if name not in layout_tables
        )
        writes = [
            partial(tables[name].write.parquet, snapshot.path(name))
            for name in plain_table_names
        ]
        if layout_tables:
            writes.append(
                partial(write_arranged, layout_tables, version, rows_per_file)
            )
        run_concurrently(tables.spark, writes)
        profiles = union_all(
            _profile_table(snapshot[name], SPECS[name]) for name in SNAPSHOT_TABLES
        )
        report = publish(profiles, version / "load_report")
        _validate_keys(report)
    return report.select(*REPORT_COLUMNS)


def open_source(spark: SparkSession, folder: str) -> Tables:
    """Open the latest complete snapshot in a folder, falling back to the folder's own tables."""
    folder = str(folder).rstrip("/")
    root_tables = Tables(spark, folder, snapshots=StoragePath(spark, folder))
    return root_tables.reopened(root_tables.newest_snapshot())


def _profile_table(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute a single row of data quality metrics for a table.

    Duplicate rows imply duplicate keys, which fail the load. A keyed table is therefore grouped by
    its key alone, and only a table without a key is grouped by all columns.
    """
    group_counts = table.groupBy(*(spec.key or spec.columns)).agg(
        count("*").alias("row_count"),
        (count("*") - 1).alias("repeated_rows"),
        count_if(_any_null(spec.columns)).alias("rows_with_null"),
        count_if(_any_null((*spec.key, *spec.required))).alias("null_keys"),
    )
    first_column = spec.first_column
    distinct_keys = (
        count(first_column)
        if spec.key == (first_column,)
        else count_distinct(first_column)
    )
    count_columns = ("row_count", "repeated_rows", "rows_with_null", "null_keys")
    return group_counts.agg(
        lit(spec.name).alias("table_name"),
        distinct_keys.alias("distinct_keys"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
    )


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def _validate_keys(report: DataFrame) -> None:
    errors = []
    for profile in report.take(len(SNAPSHOT_TABLES)):
        if profile.null_keys:
            errors.append(
                f"table {profile.table_name}: {profile.null_keys} rows with a null key"
            )
        if profile.repeated_rows and SPECS[profile.table_name].key:
            errors.append(
                f"table {profile.table_name}: {profile.repeated_rows} rows repeat a key"
            )
    if errors:
        raise SourceError("; ".join(sorted(errors)))
