"""Log-structured tables updated in batches, at a cost that does not grow with their history.

Rows are partitioned by the week of a time column, if the table has one. A batch adds a *segment* to
each partition it touches, then commits a manifest listing all current segments. When a partition
accumulates several segments of the same tier, the batch compacts them with its own. Reads prune
partitions by time range. Batches are numbered from 0, and writing a batch is idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from gavelpost.functions.times import EPOCH, day_number, moment
from gavelpost.operators.changes import get_latest_by_key, replace_by_key
from gavelpost.operators.joins import union_all
from gavelpost.storage.files import StoragePath, read_folders
from gavelpost.storage.journal import Journal

_PERIODS = {"day": timedelta(days=1), "week": timedelta(days=7)}


class TimeRange(NamedTuple):
    """An inclusive time range from ``first`` to ``last``."""

    first: datetime = datetime.min
    last: datetime = datetime.max


EMPTY_RANGE = TimeRange(datetime.max, datetime.min)


class _Segment(NamedTuple):
    """A segment's folder name and the number of batches compacted into it for one partition."""

    name: str
    batches: int


# Maps each partition to its segments, oldest first.
Manifest = dict[int, list[_Segment]]


class SegmentStore:
    """Manages a table's segment files. The caller commits a change by persisting its manifest.

    Args:
        folder: The table's root folder.
        schema: The table's schema as a DDL string.
        time_column: A non-null time column used for partitioning and time range filters.
        merge_at: The number of same-tier segments that triggers a compaction.
        period: The partition granularity, either 'week' or 'day'.
    """

    def __init__(
        self,
        folder: StoragePath,
        schema: str,
        time_column: str | None = None,
        merge_at: int = 8,
        period: str = "week",
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._time = time_column
        self._merge_at = merge_at
        self._period = period

    def add(self, manifest: Manifest, batch_id: int, rows: DataFrame) -> Manifest:
        """Write rows as a new segment, compact if needed, and return an updated manifest."""
        new_manifest = self.select(manifest)
        segment_name = self._write(batch_id, rows)
        partition_dirs = (self._folder / segment_name).find(f"{self._period}=*")
        to_compact = {}
        for partition in (
            int(dir_name.split("=")[1]) for (dir_name,) in partition_dirs
        ):
            segments = new_manifest.setdefault(partition, [])
            segments.append(_Segment(segment_name, 1))
            if (count := self._mergeable(segments)) > 1:
                new_manifest[partition], to_compact[partition] = (
                    segments[:-count],
                    segments[-count:],
                )
        if to_compact:
            compacted_name = self._write(batch_id, self._compact(self.open(to_compact)))
            for partition, inputs in to_compact.items():
                new_manifest[partition].append(
                    _Segment(compacted_name, sum(segment.batches for segment in inputs))
                )
        return new_manifest

    def select(self, manifest: Manifest, during: TimeRange | None = None) -> Manifest:
        """Prune a manifest, possibly loaded from JSON, to the partitions overlapping ``during``."""
        first, last = (
            (bound - EPOCH) // _PERIODS[self._period] for bound in during or TimeRange()
        )
        return {
            int(partition): [_Segment(*segment) for segment in segments]
            for partition, segments in manifest.items()
            if first <= int(partition) <= last
        }

    def open(self, manifest: Manifest) -> DataFrame:
        """Read all segments listed in a manifest."""
        folders = [
            self._folder / segment_name / f"{self._period}={partition}"
            for partition, segments in manifest.items()
            for segment_name, _ in segments
        ]
        return read_folders(self._folder.spark, folders, self._schema)

    def _mergeable(self, segments: list[_Segment]) -> int:
        """Return how many of the newest segments to compact.

        Compaction is tiered: ``merge_at`` segments with equal batch counts form one segment of the
        next tier, which can cascade into compacting that tier as well.
        """
        count, tier_size = 1, 1
        while True:
            peer_sizes = [
                segment.batches for segment in segments[:-count][1 - self._merge_at :]
            ]
            if peer_sizes != [tier_size] * (self._merge_at - 1):
                return count
            count, tier_size = count + len(peer_sizes), tier_size * self._merge_at

    def _compact(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, batch_id: int, rows: DataFrame) -> str:
        segment_name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        if self._time:
            partition = floor(day_number(self._time) / _PERIODS[self._period].days)
            rows = rows.withColumn(self._period, partition).hint(
                "rebalance", self._period
            )
        else:
            rows = rows.withColumn(self._period, lit(0))
        rows.write.partitionBy(self._period).parquet((self._folder / segment_name).path)
        return segment_name


class AppendTable(SegmentStore):
    """An append-only table with one manifest per batch."""

    @cached_property
    def _manifests(self) -> Journal:
        return Journal(self._folder / "manifests")

    def batches(self) -> int:
        """Return the number of committed batches, which is also the next batch id."""
        return len(self._manifests)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append the next batch, or do nothing if it is already committed."""
        if batch_id < self.batches():
            return
        if not self._manifests.claim(
            batch_id, self.add(self._weeks(batch_id - 1), batch_id, rows)
        ):
            raise RuntimeError(
                f"another writer has added batch {batch_id} to {self._folder.path}"
            )

    def read(
        self, as_of: int | None = None, during: TimeRange | None = None
    ) -> DataFrame:
        """Read the table at batch ``as_of`` (default: latest), optionally within a time range."""
        return self._limit(self.open(self._weeks(as_of, during)), during)

    def read_spans(self, as_of: int, time_ranges: Iterable[TimeRange]) -> DataFrame:
        """Read all rows, up to batch ``as_of``, of the partitions overlapping any time range."""
        manifest, pruned_manifest = self._weeks(as_of), {}
        for time_range in time_ranges:
            pruned_manifest |= self.select(manifest, time_range)
        return self.open(pruned_manifest)

    def _weeks(self, as_of: int | None, during: TimeRange | None = None) -> Manifest:
        as_of = self.batches() - 1 if as_of is None else as_of
        return self.select(self._manifests[as_of] if as_of >= 0 else {}, during)

    def _limit(self, rows: DataFrame, during: TimeRange | None) -> DataFrame:
        return (
            rows.where(col(self._time).between(*map(moment, during)))
            if during
            else rows
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key. An upsert appends only changed rows.

    ``time_column``, if given, must be one of the keys.
    """

    def __init__(
        self,
        folder: StoragePath,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
        merge_at: int = 8,
    ) -> None:
        super().__init__(
            folder, f"{schema}, batch bigint, present boolean", time_column, merge_at
        )
        self._keys = list(keys)

    def upsert(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``rows``, which must be unique by key."""
        self.append(batch_id, self._changes(batch_id, rows, removed))

    def revise(
        self,
        manifest: Manifest,
        batch_id: int,
        rows: DataFrame,
        removed: DataFrame | None = None,
    ) -> Manifest:
        """Write an uncommitted upsert and return the new manifest for the caller to persist."""
        return self.add(manifest, batch_id, self._changes(batch_id, rows, removed))

    def read(
        self,
        as_of: int | None = None,
        during: TimeRange | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table at batch ``as_of`` (default: latest), optionally within a time range.

        ``within`` holds a subset of the key columns. It is applied as a semi-join before merging,
        so only matching rows are merged and returned.
        """
        return self.merged(self._weeks(as_of, during), during, within)

    def versions(
        self, as_of: int | None = None, during: TimeRange | None = None
    ) -> DataFrame:
        """Read current rows without a shuffle. May also return superseded or deleted rows."""
        return (
            super().read(as_of, during).where(col("present")).drop("batch", "present")
        )

    def merged(
        self,
        manifest: Manifest,
        during: TimeRange | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a manifest's segments into the current rows, filtered as in ``read``."""

        def read_segments(segment_slice: slice) -> DataFrame:
            rows = self._limit(
                self.open({week: manifest[week][segment_slice] for week in manifest}),
                during,
            )
            return (
                rows
                if within is None
                else rows.join(within, within.columns, "left_semi")
            )

        # A partition's oldest segment is by far its largest, so it is left out of the sort by key.
        updates_df = self._compact(read_segments(slice(1, None)))
        merged_df = replace_by_key(read_segments(slice(1)), updates_df, self._keys)
        return merged_df.where(col("present")).select(self.open({}).columns[:-2])

    def _changes(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None
    ) -> DataFrame:
        changes_df = rows.withColumn("present", lit(True))
        if removed is not None:
            tombstones_df = removed.select(*self._keys, lit(False).alias("present"))
            changes_df = union_all([changes_df, tombstones_df])
        return changes_df.withColumn("batch", lit(batch_id).cast("bigint"))

    def _compact(self, rows: DataFrame) -> DataFrame:
        return get_latest_by_key(rows, self._keys, ["batch", "present"])
