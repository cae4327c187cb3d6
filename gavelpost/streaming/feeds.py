"""Input sources and lifecycle management (start, stop, resume) for streaming jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, to_date

from gavelpost.sources.schemas import SPECS
from gavelpost.sources.snapshot import open_source
from gavelpost.sources.tables import Source, Tables, validate_table_files
from gavelpost.storage.batches import EMPTY_RANGE, TimeRange
from gavelpost.storage.files import StoragePath
from gavelpost.storage.journal import Journal
from gavelpost.storage.scratch import resolve_output_folder, stage, staging_scope
from gavelpost.storage.versions import find_latest_version, new_version

SLICED, IN_PLACE = REPLAYS = "sliced", "in_place"

# Target file size as a fraction of a batch. Files are split by row count and row sizes vary,
# so this leaves headroom.
_SLICE_FRACTION = 1 / 4

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# These jobs accept arbitrarily late data, so their state has no watermark and must be kept on disk.
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FeedConfig:
    """Input and trigger configuration for a streaming job.

    Attributes:
        folder: Landing folder for Parquet files, with one subfolder per table. If unset, the
            stored table is replayed to backfill the job. A later call with a folder continues
            from the same state.
        bytes_per_batch: Maximum bytes of Parquet per batch, regardless of backlog. Applies to the
            replay and the landing folder separately. A larger file is processed as its own batch.
        replay: 'sliced' first rewrites the table into files that fit in a batch. 'in_place' skips
            the copy and reads the table's own files, which suits tables with many small files.
        replay_batches: Number of batches to split a replay into, even if it is small.
        updates: Folder where new versions of the static tables are published, one subfolder per
            table, as written by ``load_dump``. They override the source from the next batch on.
        every: Trigger interval, such as '1 minute', for a continuously running job. If unset, the
            job processes the available data and returns; the next call resumes from there.
        idle_seconds: How often a running job processes pending rows when no new data arrives.
        state_partitions: Number of state store partitions, which cannot be changed later.
            Defaults to the session's shuffle partitions.
    """

    folder: str | None = None
    bytes_per_batch: int = 16 << 30
    replay: str = SLICED
    replay_batches: int = 3
    updates: str | None = None
    every: str | None = None
    idle_seconds: float = 60
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.replay not in REPLAYS:
            raise ValueError(f"a replay is one of {list(REPLAYS)}, not {self.replay!r}")
        if min(self.bytes_per_batch, self.replay_batches) < 1:
            raise ValueError("a feed needs at least one batch, of at least one byte")


class StaticSnapshot(NamedTuple):
    """A point-in-time view of a job's static tables, with a version fingerprint for each."""

    tables: Tables
    stamps: dict[str, str]

    def stamp(self, *names: str) -> str:
        """Return a combined fingerprint that changes when any of the named tables changes."""
        return " ".join(self.stamps[name] for name in names)


class StreamJob:
    """A streaming job with its static tables and a dedicated subfolder of the output folder.

    The ``static`` tables are validated before anything is written. A job is ``stateful`` if its
    stream aggregates or joins in Spark's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        out: str | None,
        feed: FeedConfig,
        name: str,
        static: Iterable[str],
        stateful: bool = False,
    ) -> None:
        self._spark = spark
        self._feed = feed
        self._source = (
            source if isinstance(source, Tables) else open_source(spark, source)
        )
        self._static = sorted(static)
        self._source.validate(self._static)
        self._start_id = uuid.uuid4().hex
        self._edition = StaticSnapshot(self._source, self._stamps(self._source, {}))
        self._stateful = stateful
        self._stream_session = _stream_session(spark, feed) if stateful else spark
        self.tables = self.current().tables if feed.updates else self._source
        self.out = resolve_output_folder(spark, out)
        self.folder = self.out / name

    def current(self) -> StaticSnapshot:
        """Return the latest static tables. ``self.tables`` holds the versions from job start."""
        return self._open(**self._newest())

    def tables_of(self, batch_id: int) -> Tables:
        """Return the latest tables or, for a retried batch, the versions its first attempt used.

        Pinning the versions keeps a batch's outputs consistent if it fails between two writes.
        """
        version_journal = Journal(self.folder / "editions")
        # Fail on invalid tables here, before the batch is permanently pinned to them.
        self._open(**(latest_versions := self._newest()))
        version_journal.claim(batch_id, latest_versions)
        return self._open(**version_journal[batch_id]).tables

    def read(self, table: str) -> DataFrame:
        """Read a table's replayed and incoming rows as one stream with the declared schema.

        A checkpoint is tied to its sources, so both are always defined, even if one has no files.
        """
        reader = self._stream_session.readStream.schema(SPECS[table].ddl)
        # Moved files keep their original modification time and must not be skipped as too old.
        reader = reader.options(
            maxFileAge="36500d", maxBytesPerTrigger=self._feed.bytes_per_batch
        )
        empty_glob = (self.folder / "no_files" / "*").path
        incoming_df = reader.parquet(self._arrivals(table) or empty_glob)
        replay_df = reader.options(**self._replay(table) or {"path": empty_glob}).load(
            format="parquet"
        )
        return incoming_df.unionByName(replay_df)

    def run(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
        idle: Callable[[], bool] | None = None,
    ) -> None:
        """Call ``process_batch`` with each batch and its ID, resuming from the job's checkpoint.

        After a restart, the last batch may be redelivered with the same ID and rows. ``idle`` is a
        callback for work that needs no new rows. It runs between batches and after the last one,
        and is called repeatedly until it returns False.
        """
        callback_lock = Lock()

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with callback_lock, staging_scope():
                # Committing state requires one full read of the batch. Staging does that, and
                # moves the rows back to a session where adaptive execution can split skewed keys.
                process_batch(
                    stage(batch_df, self._spark) if self._stateful else batch_df,
                    batch_id,
                )

        def on_idle() -> bool:
            with callback_lock, staging_scope():
                return idle is not None and idle()

        trigger_interval = self._feed.every
        query = (
            rows.writeStream.outputMode(mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(on_batch)
            .start()
        )
        try:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(self._feed.idle_seconds)
                while on_idle():
                    pass
        finally:
            query.stop()

    def _newest(self) -> dict:
        """Return the paths of the latest ``snapshot`` and of each ``updated`` table version."""
        updated = {}
        if self._feed.updates:
            folder = StoragePath(self._spark, self._feed.updates)
            versions = {
                name: find_latest_version(folder / name) for name in self._static
            }
            updated = {
                name: version.path for name, version in versions.items() if version
            }
        return {"snapshot": self._source.newest_snapshot(), "updated": updated}

    def _open(self, snapshot: str | None, updated: dict[str, str]) -> StaticSnapshot:
        tables = self._source.reopened(snapshot)
        if (fingerprints := self._stamps(tables, updated)) != self._edition.stamps:
            updated_dfs = {
                name: self._spark.read.parquet(path) for name, path in updated.items()
            }
            tables = tables.replace(**updated_dfs)
            tables.validate(self._static)
            self._edition = StaticSnapshot(tables, fingerprints)
        return self._edition

    def _stamps(self, tables: Tables, updated: dict[str, str]) -> dict[str, str]:
        """Fingerprint each static table. DataFrame inputs count as changed on every job start."""

        def get_source_fingerprint(name: str) -> str:
            is_stored = tables.is_stored(name)
            return (
                StoragePath(self._spark, tables.path(name)).stamp()
                if is_stored
                else self._start_id
            )

        return {
            name: updated.get(name) or get_source_fingerprint(name)
            for name in self._static
        }

    def _arrivals(self, table: str) -> str | None:
        """Return a table's landing path, if any, validating existing files against its schema."""
        if not self._feed.folder:
            return None
        folder = StoragePath(self._spark, self._feed.folder) / table
        if not folder.exists():
            return _to_glob_pattern(folder.path)
        if folder.find("[!_.]*"):
            validate_table_files(
                table, folder.path, self._spark.read.parquet(folder.path)
            )
        return folder.path

    def _replay(self, table: str) -> dict | None:
        """Return reader options to replay the stored table, if the job first ran without a feed.

        The first call's choice is persisted, so later calls finish the same replay and never start
        another, even if a newer snapshot exists.
        """
        journal = Journal(self.folder / "filled_from" / table)
        if not len(journal):
            journal.claim(0, {} if self._feed.folder else self._prepare_replay(table))
        if not (replay_source := journal[0]):
            return None
        path = replay_source["path"]
        max_bytes = self._feed.bytes_per_batch
        target_bytes = replay_source.get("bytes", math.inf) / self._feed.replay_batches
        return {
            "path": _to_glob_pattern(path),
            "maxBytesPerTrigger": max(1, math.ceil(min(max_bytes, target_bytes))),
            **(
                {"basePath": path} if StoragePath(self._spark, path).is_folder() else {}
            ),
        }

    def _prepare_replay(self, table: str) -> dict:
        """Return the ``path`` and ``bytes`` to replay, writing a DataFrame input to disk first."""
        self.tables.validate([table])
        if self.tables.is_stored(table):
            replay_path = StoragePath(self._spark, self.tables.path(table))
        else:
            with new_version(self.folder / "replay" / table) as replay_path:
                self.tables[table].write.parquet(replay_path.path)
        if self._feed.replay == SLICED:
            replay_path = self._slice(table, replay_path)
        return {"path": replay_path.path, "bytes": replay_path.size()}

    def _slice(self, table: str, source_path: StoragePath) -> StoragePath:
        """Rewrite a table into files that each fit in a batch. Each task splits its own input."""
        df = self._spark.read.schema(SPECS[table].ddl).parquet(source_path.path)
        min_files = source_path.size() / (self._feed.bytes_per_batch * _SLICE_FRACTION)
        rows_per_file = math.ceil(
            df.count() / max(self._feed.replay_batches, min_files)
        )
        with new_version(self.folder / "replay" / table) as output_path:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                output_path.path
            )
        return output_path


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, which lets a stream read a single file or a missing path."""
    return f"{path[:-1]}[{path[-1]}]"


def get_time_range(
    rows: DataFrame, start_col: Column | str, end_col: Column | str | None = None
) -> TimeRange:
    """Return the time range a batch can affect, from min ``start_col`` to max ``end_col``, if set.

    Reads of stored tables are pruned to the weeks in this range, so a batch's cost depends on how
    late its rows are rather than on how long the job has run.
    """
    bounds = rows.agg(
        F.min(start_col), *(() if end_col is None else (F.max(end_col),))
    ).first()
    return EMPTY_RANGE if None in tuple(bounds) else TimeRange(*bounds)


def get_daily_time_ranges(
    rows: DataFrame, start_col: str, end_col: str
) -> list[TimeRange]:
    """Return one time range per start date, so a late row adds only its own week to the scan."""
    bounds = (
        rows.groupBy(to_date(start_col)).agg(F.min(start_col), F.max(end_col)).collect()
    )
    return [TimeRange(*times) for _, *times in bounds]


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the first batch that contains it. Requires output mode 'update'.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas an aggregate combines
    them before the shuffle. A key is new if it has been seen at only one batch timestamp.
    """
    grouped = rows.withColumn("_batch_time", current_timestamp()).groupBy(*keys)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_new")).where(col("_new")).drop("_new")


def _stream_session(spark: SparkSession, feed: FeedConfig) -> SparkSession:
    """Clone the caller's session, applying state store defaults where it has no setting."""
    session = spark.newSession()
    for key, value in {**_STATE_STORE_CONFIG, **spark.conf.getAll}.items():
        if key in _STATE_STORE_CONFIG or session.conf.isModifiable(key):
            session.conf.set(key, value)
    if feed.state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", feed.state_partitions)
    return session
