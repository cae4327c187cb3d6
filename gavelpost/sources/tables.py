"""A catalog of the source tables that every plan, job and report reads from."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from copy import copy
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from gavelpost.domain import Codes
from gavelpost.session import run_concurrently
from gavelpost.sources.arrangement import ColocatedLots, read_snapshot_layout
from gavelpost.sources.schemas import SPECS, SourceError
from gavelpost.storage.files import StoragePath, read_folders
from gavelpost.storage.scratch import stage
from gavelpost.storage.versions import find_latest_version


class Tables:
    """Exposes each declared table as an attribute, such as ``tables.invoice``.

    DataFrames in ``frames`` take precedence. Any other table is read lazily, with its declared
    schema, from the file or folder ``<folder>/<table>.parquet``. If the folder is one of several
    versioned ``snapshots``, ``reopened`` can switch to a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        codes: Codes = Codes(),
        snapshots: StoragePath | None = None,
    ) -> None:
        self.spark = spark
        self.codes = codes
        self._folder = folder
        self._snapshots = snapshots
        self._arrangement = cache(
            lambda: folder and read_snapshot_layout(StoragePath(spark, folder))
        )
        self._given = dict(frames or {})
        self._opened: dict[str, DataFrame] = {}
        self._validated: set[str] = set()
        self._steady: set[str] = set()
        self._derived: dict[Hashable, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self._read(
                name, self.spark.read.schema(SPECS[name].ddl)
            )
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS:
            raise AttributeError(name)
        return self[name]

    def optional(self, name: str) -> DataFrame:
        """Validate and return an optional table, or return an empty DataFrame if it is missing."""
        on_disk = self._folder and StoragePath(self.spark, self.path(name)).exists()
        if self.is_stored(name) and not on_disk:
            return read_folders(self.spark, [], SPECS[name].ddl)
        self.validate([name])
        return self[name]

    def is_stored(self, name: str) -> bool:
        """Return whether a table is read from the folder rather than supplied as a DataFrame."""
        return name not in self._given

    def path(self, name: str) -> str:
        """Return the Parquet path of a stored table."""
        if self._folder is None:
            raise SourceError(f"table {name} is missing")
        return f"{self._folder}/{name}.parquet"

    def replace(self, **frames: DataFrame) -> Tables:
        """Return a copy with some tables overridden, for example for one streaming micro-batch."""
        clone = copy(self)
        clone._given, clone._validated = (
            self._given | frames,
            self._validated - frames.keys(),
        )
        clone._steady = self._steady - frames.keys()
        return clone

    def for_series(self) -> Tables:
        """Return a copy that caches ``derived`` results for reuse across several runs."""
        clone = copy(self)
        clone._steady, clone._derived = set(SPECS), {}
        return clone

    def knowing(
        self, precomputed: Mapping[Hashable, DataFrame], dependencies: Iterable[str]
    ) -> Tables:
        """Return a copy whose ``derived`` cache is seeded with results from ``dependencies``."""
        clone = copy(self)
        clone._steady, clone._derived = set(dependencies), dict(precomputed)
        return clone

    def derived(
        self,
        cache_key: Hashable,
        dependencies: Iterable[str],
        compute: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return a result that depends only on ``cache_key`` and the tables in ``dependencies``.

        If caching is enabled (see ``for_series``), the result is staged on first use and then
        reused. The cache is bypassed if a dependency has been replaced.
        """
        if not self._steady.issuperset(dependencies):
            return compute()
        if cache_key not in self._derived:
            self._derived[cache_key] = stage(compute())
        return self._derived[cache_key]

    def newest_snapshot(self) -> str | None:
        """Return the path of the latest snapshot, or None if the source has no snapshots."""
        latest = self._snapshots and find_latest_version(self._snapshots)
        return latest.path if latest else None

    def reopened(self, snapshot_path: str | None = None) -> Tables:
        """Reopen the source with fresh file listings, optionally at a different snapshot."""
        folder = snapshot_path or self._folder
        return Tables(self.spark, folder, self._given, self.codes, self._snapshots)

    def matching(self, name: str, ids_df: DataFrame) -> DataFrame:
        """Return a table to join with a column of ids, skipping files known to contain none."""
        layout = self.is_stored(name) and self._arrangement()
        is_sorted = layout and name in layout.files
        return layout.matching(name, ids_df) if is_sorted else self[name]

    def colocated_lots(self) -> ColocatedLots | None:
        """Return lots and listings that join without a shuffle, if the snapshot layout allows."""
        both_stored = self.is_stored("lot_item") and self.is_stored("auction_lot_item")
        layout = both_stored and self._arrangement()
        return layout.lots if layout else None

    def validate(self, names: Iterable[str]) -> None:
        """Raise ``SourceError`` unless the tables exist with their declared columns and types.

        A read with a declared schema fills a missing column with nulls, so jobs call this before
        they write anything. Only Parquet footers are read.
        """
        unvalidated = [name for name in names if name not in self._validated]
        run_concurrently(
            self.spark, [partial(self._validate, name) for name in unvalidated]
        )
        self._validated.update(unvalidated)

    def _validate(self, name: str) -> None:
        if self.is_stored(name):
            validate_table_files(
                name, self.path(name), self._read(name, self.spark.read)
            )
        else:
            SPECS[name].check(self[name].schema)

    def _read(self, name: str, reader: DataFrameReader) -> DataFrame:
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            raise SourceError(
                f"table {name} is missing or unreadable: {error}"
            ) from error


Source = str | Tables


def validate_table_files(name: str, path: str, df: DataFrame) -> None:
    """Validate the schema of a table read from ``path``.

    Partition columns come from folder names and have no stored type, so they are cast to their
    declared types first.
    """
    spec = SPECS[name]
    if StoragePath(df.sparkSession, path).is_folder():
        file_cols = df.sparkSession.read.parquet(path, recursiveFileLookup=True).columns
        partition_cols = spec.columns.keys() & set(df.columns) - set(file_cols)
        df = df.withColumns(
            {col: df[col].cast(spec.columns[col]) for col in partition_cols}
        )
    spec.check(df.schema)


def read_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a folder of Parquet tables, or return an existing ``Tables`` instance unchanged."""
    return (
        source if isinstance(source, Tables) else Tables(spark, str(source).rstrip("/"))
    )
