"""Decision history across all runs, stored in one table optimized for lookups by bidder.

Each append writes a *segment*: files sorted by user ID, with Bloom filters and per-file min/max
statistics. The latest segments are compacted into the new one as long as they are not much larger
than it, so the segment count is logarithmic in the row count rather than linear in the run count.
Looking up one bidder reads about one file per segment. Each append is committed atomically with its
list of runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from gavelpost.domain import KINDS
from gavelpost.operators.joins import union_all
from gavelpost.storage.files import StoragePath, read_folders
from gavelpost.storage.journal import Journal
from gavelpost.storage.ranges import (
    ROWS_PER_FILE,
    KeyRangeFile,
    find_files_for_keys,
    read_files,
    write_sorted,
)
from gavelpost.storage.runs import AUDIT, COUNTERS, STEP_CLOCKS, RunStore
from gavelpost.storage.scratch import stage_and_count, staging_scope

_RUN_KEYS = ["run_at", "kind", "run_id"]
_SORT_COLUMNS = ["user_id", *_RUN_KEYS, "subject_id"]
_RUN_SCHEMA = "run_at timestamp_ntz, kind string, run_id string"
_HISTORY_SCHEMA = f"""
    user_id bigint, {_RUN_SCHEMA}, subject_id bigint, account_id bigint, outcome string, decisions bigint
"""

# Compaction keeps the row count ratio between each segment and the next above this factor.
_GROWTH_FACTOR = 2


class DecisionHistory:
    """The decision history table. Appends are idempotent per run (kind, ID and timestamp)."""

    def __init__(self, folder: StoragePath, rows_per_file: int = ROWS_PER_FILE) -> None:
        self._folder = folder
        self._rows_per_file = rows_per_file
        self._journal = Journal(folder / "versions")

    def add(self, decisions_df: DataFrame) -> None:
        """Append the decisions of complete runs, skipping runs that are already stored.

        Expects the columns ``run_at``, ``kind``, ``run_id``, ``user_id``, ``subject_id``,
        ``account_id`` and ``outcome``.
        """
        self._extend(*self._newest(), decisions_df)

    def add_audit(self, store: RunStore) -> None:
        """Append the audit rows that a store's cycles and streams committed since the last call.

        The source audit logs are retained, and a history tracks only one store. Each streaming step
        counts as a run with that step's timestamp.
        """
        next_version, manifest = self._newest()
        audit_dfs, positions = [], {}
        for kind in KINDS:
            start = manifest["positions"][kind]
            audit_df, positions[kind] = store.read_since(AUDIT, kind, start)
            run_times_df = union_all(
                store.read_since(table, kind, start)[0].select("run_id", "run_at")
                for table in (COUNTERS, STEP_CLOCKS)
            )
            audit_dfs.append(audit_df.join(run_times_df, "run_id"))
        if positions != manifest["positions"]:
            subject_id = coalesce("invoice_id", "auction_id")
            decisions_df = union_all(audit_dfs).withColumn("subject_id", subject_id)
            self._extend(next_version, manifest, decisions_df, positions=positions)

    def read(self, user_ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
        """Read the history, optionally filtered by bidder. ``decisions`` is the count for each row.

        ``user_ids`` is a list or, for large lookups, a DataFrame with a ``user_id`` column.
        """
        segments = _segments(self._newest()[1])
        if user_ids is None:
            return read_files(self._folder, chain(*segments), _HISTORY_SCHEMA)
        if isinstance(user_ids, DataFrame):
            user_ids_df = user_ids.select(col("user_id").cast("bigint")).distinct()
            history_df = read_files(
                self._folder,
                find_files_for_keys(segments, user_ids_df),
                _HISTORY_SCHEMA,
            )
            return history_df.join(user_ids_df, "user_id", "left_semi")
        files = (
            f
            for f in chain(*segments)
            if any(f.first <= user_id <= f.last for user_id in user_ids)
        )
        return read_files(self._folder, files, _HISTORY_SCHEMA).where(
            col("user_id").isin(list(user_ids))
        )

    def _newest(self) -> tuple[int, dict]:
        """Return the next version number and the latest manifest."""
        if next_version := len(self._journal):
            return next_version, self._journal[next_version - 1]
        return 0, {"segments": [], "runs": [], "positions": dict.fromkeys(KINDS, 0)}

    def _extend(
        self,
        next_version: int,
        manifest: dict,
        decisions_df: DataFrame,
        **updates: object,
    ) -> None:
        folder = self._folder
        name = f"{next_version:09d}-{uuid.uuid4().hex[:12]}"
        existing_runs_df = read_folders(
            folder.spark,
            [folder / runs_dir for runs_dir in manifest["runs"]],
            _RUN_SCHEMA,
        )
        grouped = decisions_df.join(existing_runs_df, _RUN_KEYS, "left_anti").groupBy(
            *_SORT_COLUMNS, "account_id", "outcome"
        )
        with staging_scope():
            new_df, row_count = stage_and_count(
                grouped.agg(count("*").alias("decisions"))
            )
            if row_count:
                updates["segments"] = self._merge(
                    _segments(manifest), new_df, row_count, name
                )
                updates["runs"] = [runs_dir := f"{name}-runs"]
                existing_runs_df.union(
                    new_df.select(_RUN_KEYS)
                ).distinct().write.parquet((folder / runs_dir).path)
        if updates and not self._journal.claim(next_version, manifest | updates):
            raise RuntimeError(
                f"another writer has added to {folder.path}; start again"
            )

    def _merge(
        self,
        segments: list[list[KeyRangeFile]],
        new_df: DataFrame,
        row_count: int,
        name: str,
    ) -> list[list[KeyRangeFile]]:
        """Compact the new rows with the small trailing segments and return the updated segments."""
        files_to_compact: list[KeyRangeFile] = []
        while (
            segments
            and (segment_rows := sum(file.rows for file in segments[-1]))
            <= _GROWTH_FACTOR * row_count
        ):
            files_to_compact = files_to_compact + segments.pop()
            row_count = row_count + segment_rows
        merged_df = new_df.unionByName(
            read_files(self._folder, files_to_compact, _HISTORY_SCHEMA)
        )
        # Parquet does not write a Bloom filter for a dictionary-encoded column.
        bloom_filter_options = {
            "parquet.enable.dictionary#user_id": False,
            "parquet.bloom.filter.enabled#user_id": True,
            "parquet.bloom.filter.expected.ndv#user_id": min(
                row_count, self._rows_per_file
            ),
        }
        num_files = row_count / self._rows_per_file
        return [
            *segments,
            write_sorted(
                merged_df,
                self._folder,
                name,
                _SORT_COLUMNS,
                num_files,
                **bloom_filter_options,
            ),
        ]


def _segments(manifest: dict) -> list[list[KeyRangeFile]]:
    return [
        [KeyRangeFile(*file) for file in segment] for segment in manifest["segments"]
    ]
