"""Incrementally maintained tables derived from a stream and the static tables it is joined with.

The stream provides *facts*, one per key, such as an auction's first lot close. The static tables
provide the *context*, such as each open auction's lead time. Each output row is derived from a fact
and its context. Both are persisted, so a context change recomputes only the affected rows, even if
no new data arrives. A single journal entry commits facts, context and rows atomically, so they
stay consistent no matter where the stream stops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gavelpost.operators.changes import replace_by_key
from gavelpost.operators.joins import lookup_join
from gavelpost.session import run_concurrently
from gavelpost.sources.tables import Tables
from gavelpost.storage.batches import KeyedTable
from gavelpost.storage.files import StoragePath
from gavelpost.storage.journal import Journal
from gavelpost.storage.scratch import stage, stage_and_count
from gavelpost.storage.versions import new_version
from gavelpost.streaming.feeds import StreamJob

_INITIAL_STATE = {"batches": 0, "stamp": None, "context": None, "facts": {}, "rows": {}}


@dataclass(frozen=True)
class DerivedTableSpec:
    """Definition of a derived table.

    Attributes:
        schema: DDL schema of the table.
        key: Primary key column of both the facts and the output rows.
        context_key: Join key between the facts and the context.
        context: Builds the context, which holds everything the rows need from the static tables.
        derive: Computes output rows from facts and a context, at most one per fact. Whether a fact
            produces a row must not change as long as the context stays the same.
    """

    schema: str
    key: str
    context_key: str
    context: Callable[[Tables], DataFrame]
    derive: Callable[[DataFrame, DataFrame], DataFrame]


def maintain_derived_table(
    job: StreamJob, facts: DataFrame, spec: DerivedTableSpec
) -> DataFrame:
    """Stream ``facts``, aggregated by key, into the job's derived table and return the table."""
    updater = _DerivedTableUpdater(job, facts.schema.toNullable().toDDL(), spec)
    job.run(facts, updater.step, mode="update", idle=updater.step)
    return read_derived_table(job.folder, spec)


def read_derived_table(job_dir: StoragePath, spec: DerivedTableSpec) -> DataFrame:
    """Read the latest committed version of a job's derived table. Safe while the job runs."""
    return _rows(job_dir, spec).merged(_last(_steps(job_dir))["rows"])


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows or duplicate counts differ between two versions of a table."""
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    net_counts = signed.groupBy(after.columns).agg(F.sum("_sign").alias("_sign"))
    return net_counts.where(col("_sign") != 0).select(key).distinct()


class _DerivedTableUpdater:
    """Applies a job's micro-batches and static table changes to its table, one commit at a time."""

    def __init__(
        self, job: StreamJob, fact_schema: str, spec: DerivedTableSpec
    ) -> None:
        self._job = job
        self._derivation = spec
        self._steps = _steps(job.folder)
        self._facts = KeyedTable(job.folder / "facts", fact_schema, [spec.key])
        self._rows = _rows(job.folder, spec)
        self._contexts = job.folder / "context"

    def step(self, batch: DataFrame | None = None, batch_id: int | None = None) -> bool:
        """Upsert a batch of facts and refresh the rows against the current static tables.

        Returns whether any progress was committed.
        """
        step_number = len(self._steps)
        state = _last(self._steps)
        snapshot = self._job.current()
        snapshot_version = snapshot.stamp(*snapshot.stamps)
        if batch is not None and batch_id > state["batches"]:
            raise RuntimeError(
                f"{self._job.folder.path} lacks the batches before {batch_id}"
            )
        if batch is not None and batch_id < state["batches"]:
            batch = None
        if batch is None and snapshot_version == state["stamp"]:
            return False

        context_version = state["context"]
        stale_facts = None
        if snapshot_version != state["stamp"]:
            context_version, stale_facts = self._renew_context(state, snapshot.tables)
        writers = {}
        affected_facts = stale_facts
        key = self._derivation.key
        if batch is not None:
            writers["facts"] = partial(
                self._facts.revise, state["facts"], step_number, batch
            )
            affected_facts = (
                batch
                if stale_facts is None
                else replace_by_key(stale_facts, batch, [key])
            )
        if affected_facts is not None:
            rows = self._derivation.derive(
                affected_facts, self._context(context_version)
            )
            writers["rows"] = partial(
                self._rows.revise, state["rows"], step_number, rows, stale_facts
            )

        manifests = dict(
            zip(
                writers, run_concurrently(snapshot.tables.spark, list(writers.values()))
            )
        )
        progress = {
            "batches": state["batches"] + (batch is not None),
            "stamp": snapshot_version,
        }
        if not self._steps.claim(
            step_number, state | manifests | progress | {"context": context_version}
        ):
            raise RuntimeError(f"another writer has changed {self._job.folder.path}")
        return True

    def _renew_context(
        self, state: dict, tables: Tables
    ) -> tuple[str, DataFrame | None]:
        """Refresh the context and return its version and the facts whose context has changed."""
        key = self._derivation.key
        context_key = self._derivation.context_key
        context = self._derivation.context(tables)
        stale_facts = None
        if state["context"]:
            context = stage(context)
            previous_context = self._context(state["context"])
            changed_keys, count = stage_and_count(
                find_changed_keys(previous_context, context, context_key)
            )
            if not count:
                return state["context"], None
            # A fact's context key can change, so only primary key filters are safe before merging.
            facts = self._facts.merged(
                state["facts"], within=changed_keys if context_key == key else None
            )
            stale_facts = stage(
                lookup_join(facts, changed_keys, context_key, "left_semi")
            )
        with new_version(self._contexts) as version:
            context.write.parquet(version.path)
        return version.name, stale_facts

    def _context(self, version: str) -> DataFrame:
        return self._contexts.spark.read.parquet((self._contexts / version).path)


def _rows(job_dir: StoragePath, spec: DerivedTableSpec) -> KeyedTable:
    return KeyedTable(job_dir / "table", spec.schema, [spec.key])


def _steps(job_dir: StoragePath) -> Journal:
    return Journal(job_dir / "steps")


def _last(journal: Journal) -> dict:
    return journal[count - 1] if (count := len(journal)) else _INITIAL_STATE
