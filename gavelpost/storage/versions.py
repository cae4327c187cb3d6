"""Tables versioned as full snapshots: ``<table>/v000001``, ``<table>/v000002`` and so on.

Readers use the latest version that has a completion marker. The previous version therefore stays
readable while the next is being written, and partial writes are never visible.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from gavelpost.storage.files import StoragePath

_COMPLETE = "_COMPLETE"
_VERSION_PATTERN = "v[0-9]*"


@contextmanager
def new_version(table: StoragePath) -> Iterator[StoragePath]:
    """Yield the next version's folder, and mark it complete if the block succeeds."""
    existing_versions = [int(name[1:]) for (name,) in table.find(_VERSION_PATTERN)]
    version_folder = table / f"v{max(existing_versions, default=0) + 1:06d}"
    yield version_folder
    (version_folder / _COMPLETE).create()


def find_latest_version(table: StoragePath) -> StoragePath | None:
    """Return the folder of the latest complete version, or None if there is none."""
    markers = table.find(f"{_VERSION_PATTERN}/{_COMPLETE}")
    return table / markers[-1][0] if markers else None


def require_latest_version(table: StoragePath) -> StoragePath:
    """Return the folder of the latest complete version, or raise ``FileNotFoundError``."""
    version_folder = find_latest_version(table)
    if version_folder is None:
        raise FileNotFoundError(f"no complete version in {table.path}")
    return version_folder


def publish(rows: DataFrame, table: StoragePath) -> DataFrame:
    """Write rows as the table's next version and return them read back from storage."""
    with new_version(table) as version_folder:
        rows.write.parquet(version_folder.path)
    return table.spark.read.schema(rows.schema).parquet(version_folder.path)


def publish_and_count(rows: DataFrame, table: StoragePath) -> int:
    """Write rows as the table's next version and return the row count."""
    observation = Observation()
    publish(rows.observe(observation, count("*").alias("rows")), table)
    return observation.get["rows"]


def read_published(table: StoragePath) -> DataFrame:
    """Read the latest complete version."""
    return table.spark.read.parquet(require_latest_version(table).path)
