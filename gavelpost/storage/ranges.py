"""Parquet files sorted by an integer key, with a manifest of each file's key range.

The manifest has one entry per file, like Spark's own file listing, and is used to prune files for a
set of keys. It also lets table versions share files: a new version references unchanged files
instead of rewriting them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    from_json,
    lit,
    posexplode,
    struct,
    substring_index,
    try_element_at,
    when,
)

from gavelpost.operators.changes import get_latest_by_key, replace_by_key
from gavelpost.storage.files import StoragePath, read_folders
from gavelpost.storage.journal import Journal

ROWS_PER_FILE = 1_000_000

_SPLIT_PARENT_KEY = "piece_of"
_TASK_COLUMN = "_task"


class KeyRangeFile(NamedTuple):
    """A file's min key (``first``), max key (``last``), row count and table-relative path."""

    first: int
    last: int
    rows: int
    path: str


def write_sorted(
    rows: DataFrame,
    root: StoragePath,
    name: str,
    order: Sequence[str],
    files: float,
    **options: object,
) -> list[KeyRangeFile]:
    """Write about ``files`` sorted files to the new folder ``root/name``, keyed by ``order[0]``."""
    partitioned_df = rows.repartitionByRange(max(math.ceil(files), 1), *order)
    return _write_partitions(partitioned_df, root, name, order, **options)


def read_files(
    root: StoragePath, files: Iterable[KeyRangeFile], schema: str
) -> DataFrame:
    """Read the given data files of a table."""
    return read_folders(root.spark, [root / file.path for file in files], schema)


def find_files_for_keys(
    sorted_runs: Sequence[Sequence[KeyRangeFile]], keys: DataFrame
) -> list[KeyRangeFile]:
    """Return the files in the sorted runs whose key range contains any of ``keys``.

    The lookup runs on the executors, so it scales to any number of keys.
    """
    key = col(keys.columns[0])

    def find_index_range(files: Sequence[KeyRangeFile]) -> Column:
        start = _bisect_count(
            [file.last for file in files], lambda max_key: max_key < key
        )
        end = _bisect_count(
            [file.first for file in files], lambda min_key: min_key <= key
        )
        return struct(start.alias("start"), end.alias("end"))

    if not any(sorted_runs):
        return []
    index_ranges = (
        keys.select(posexplode(array(*map(find_index_range, sorted_runs))))
        .distinct()
        .collect()
    )
    return sorted(
        {
            file
            for run_index, (start, end) in index_ranges
            for file in sorted_runs[run_index][start:end]
        }
    )


class RangePartitionedTable:
    """A versioned copy-on-write table with one row per key. Versions share unchanged files.

    Each file covers the keys from its min key up to the next file's min key. A version is committed
    atomically by writing its manifest, and earlier versions remain readable. An instance works on
    the ``versions`` that existed at construction, and fails if another writer commits in between.
    """

    def __init__(
        self,
        folder: StoragePath,
        schema: str,
        key: str,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._key = key
        self._rows_per_file = rows_per_file
        self._journal = Journal(folder / "versions")
        self.versions = len(self._journal)

    def files(self, version: int | None = None) -> list[KeyRangeFile]:
        """Return the files of a version (the latest by default) in key order."""
        version = self.versions - 1 if version is None else version
        return (
            [KeyRangeFile(*file) for file in self._journal[version]["files"]]
            if version >= 0
            else []
        )

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a version. If ``keys`` is given, skip files that cannot contain any of them."""
        files = self.files(version)
        files_to_read = files if keys is None else find_files_for_keys([files], keys)
        return read_files(self._folder, files_to_read, self._schema)

    def fill(self, rows: DataFrame, estimated_count: int) -> None:
        """Overwrite the table with ``rows`` as a new version that reuses no existing files."""
        num_files = estimated_count / self._rows_per_file
        self._commit(
            write_sorted(rows, self._folder, self._new_name(), [self._key], num_files)
        )

    def upsert(self, rows: DataFrame, added: str | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, as a new version.

        Only the files covering those keys are rewritten, and empty input creates no version. A file
        that could exceed twice the target size is split. ``rows`` is scanned several times, so
        stage it first.

        ``added`` optionally names an extra boolean column of ``rows`` that is true for inserts.
        Statistics for a rewritten file can then be computed up front, without reading it back.
        """
        files = self.files()
        key = col(self._key)
        file_index = _bisect_count(
            [file.first for file in files[1:]], lambda min_key: min_key <= key
        )
        incoming_stats = _arrivals(
            rows, key, file_index, col(added) if added else lit(False)
        )
        rows = rows.drop(added) if added else rows
        max_row_counts = {
            i: stats.rows + (files[i].rows if files else 0)
            for i, stats in incoming_stats.items()
        }
        split_indices = [
            i for i in max_row_counts if max_row_counts[i] > 2 * self._rows_per_file
        ]
        rewrite_indices = sorted(max_row_counts.keys() - split_indices)

        def read_existing(indices: list[int]) -> DataFrame:
            return read_files(
                self._folder, (files[i] for i in indices if files), self._schema
            )

        updated_files = [
            file for i, file in enumerate(files) if i not in max_row_counts
        ]
        if rewrite_indices:
            partition_id = _bisect_count(
                [files[i].first for i in rewrite_indices[1:]],
                lambda min_key: min_key <= key,
            )
            existing_df = read_existing(rewrite_indices).withColumn(
                "_is_new", lit(False)
            )
            updates_df = rows.where(~file_index.isin(split_indices)).withColumn(
                "_is_new", lit(True)
            )
            # Deduplication reuses the shuffle and sort that are needed to write each file.
            partitioned_df = (
                existing_df.unionByName(updates_df)
                .withColumn(_TASK_COLUMN, partition_id)
                .repartitionById(len(rewrite_indices), _TASK_COLUMN)
            )
            deduplicated_df = get_latest_by_key(
                partitioned_df, [_TASK_COLUMN, self._key], ["_is_new"]
            ).drop("_is_new")
            if added and files:
                file_stats = [
                    _merge_file_stats(files[i], incoming_stats[i])
                    for i in rewrite_indices
                ]
                updated_files += _write_with_known_stats(
                    deduplicated_df,
                    self._folder,
                    self._new_name(),
                    self._key,
                    file_stats,
                )
            else:
                updated_files += _write_partitions(
                    deduplicated_df, self._folder, self._new_name(), [self._key]
                )
        if split_indices:
            # Partition the output by source file so new key ranges never overlap unchanged files.
            merged_df = replace_by_key(
                read_existing(split_indices),
                rows.where(file_index.isin(split_indices)),
                [self._key],
            )
            tagged_df = merged_df.withColumn(_SPLIT_PARENT_KEY, file_index)
            num_partitions = math.ceil(
                sum(max_row_counts[i] for i in split_indices) / self._rows_per_file
            )
            rebalanced_df = tagged_df.repartitionByRange(num_partitions, self._key)
            updated_files += _write_partitions(
                rebalanced_df, self._folder, self._new_name(), [self._key]
            )
        if max_row_counts:
            self._commit(updated_files)

    def _new_name(self) -> str:
        return f"{self.versions:09d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, files: list[KeyRangeFile]) -> None:
        if not self._journal.claim(self.versions, {"files": sorted(files)}):
            raise RuntimeError(
                f"another writer has changed {self._folder.path}; start again"
            )
        self.versions += 1


def _arrivals(
    rows: DataFrame, key: Column, file_index: Column, added: Column
) -> dict[int, Row]:
    """Return the incoming row count, min/max key (``ends``) and insert count per target file."""
    stats_df = rows.groupBy(file_index.alias("owner")).agg(
        F.count("*").alias("rows"),
        array_compact(array(F.min(key), F.max(key))).alias("ends"),
        F.count(when(added, key)).alias("added"),
    )
    return {row.owner: row for row in stats_df.collect()}


def _merge_file_stats(file: KeyRangeFile, incoming_stats: Row) -> KeyRangeFile:
    """Return a file's post-upsert statistics. ``rows`` is an upper bound if it had duplicates."""
    bounds = [file.first, file.last, *incoming_stats.ends]
    return file._replace(
        first=min(bounds), last=max(bounds), rows=file.rows + incoming_stats.added
    )


def _write_with_known_stats(
    rows: DataFrame,
    root: StoragePath,
    name: str,
    key: str,
    file_stats: Sequence[KeyRangeFile],
) -> list[KeyRangeFile]:
    """Write exactly one sorted file per task and return ``file_stats`` with the new paths."""
    sorted_df = rows.withColumnRenamed(
        _TASK_COLUMN, _SPLIT_PARENT_KEY
    ).sortWithinPartitions(_SPLIT_PARENT_KEY, key)
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
        _SPLIT_PARENT_KEY
    ).parquet((root / name).path)
    return [
        file_stats[int(folder.split("=")[1])]._replace(path=f"{name}/{folder}/{file}")
        for folder, file in (root / name).find(f"{_SPLIT_PARENT_KEY}=*/part-*.parquet")
    ]


def _write_partitions(
    rows: DataFrame,
    root: StoragePath,
    name: str,
    order: Sequence[str],
    **options: object,
) -> list[KeyRangeFile]:
    """Sort and write each partition, then read the keys back to compute per-file statistics."""
    key, path = order[0], (root / name).path
    partition_columns = [_SPLIT_PARENT_KEY] if _SPLIT_PARENT_KEY in rows.columns else []
    # Spark skips this sort when it knows the rows are already ordered by task and key.
    task_columns = [_TASK_COLUMN] if _TASK_COLUMN in rows.columns else []
    writer = (
        rows.sortWithinPartitions(*task_columns, *partition_columns, *order)
        .drop(_TASK_COLUMN)
        .write
    )
    writer = writer.options(**options)
    writer.partitionBy(partition_columns).parquet(path)
    keys_df = (
        root.spark.read.schema(f"{key} bigint")
        .parquet(path)
        .where(col(key).isNotNull())
    )
    relative_path = substring_index(
        "_metadata.file_path", "/", -1 - len(partition_columns)
    )
    stats_df = keys_df.groupBy(relative_path).agg(F.min(key), F.max(key), F.count("*"))
    return sorted(
        KeyRangeFile(*stats, f"{name}/{file}") for file, *stats in stats_df.collect()
    )


def _bisect_count(values: list[int], predicate: Callable[[Column], Column]) -> Column:
    """Count the values matching ``predicate`` by binary search. Matches must form a prefix."""
    values_array = from_json(lit(json.dumps(values)), "array<bigint>")
    strides = lit([1 << bit for bit in reversed(range(len(values).bit_length() or 1))])

    def advance(count: Column, stride: Column) -> Column:
        next_count = count + stride
        return when(
            predicate(try_element_at(values_array, next_count)), next_count
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
