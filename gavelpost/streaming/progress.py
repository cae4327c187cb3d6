"""Atomic commits of a stream's decisions together with its pending rows.

A *step* is a batch or a unit of idle work between batches. Each step is committed as its own run,
so mail workers read streamed and scheduled reminders the same way. The same commit stores the
stream's *state*, a small record that references its pending rows. Every row is therefore either
pending or decided, no matter where the stream stops or how other tables change before it restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavelpost.domain import Run
from gavelpost.jobs.cycle import write_audit, write_outbox
from gavelpost.session import run_concurrently
from gavelpost.storage.batches import Manifest
from gavelpost.storage.runs import STEP_CLOCKS, STREAM_AUDIT, RunStore, RunTable


class StreamProgress:
    """Tracks the committed steps of the stream whose run IDs start with ``prefix``."""

    def __init__(self, store: RunStore, kind: str, prefix: str) -> None:
        self._store = store
        self._kind = kind
        self._prefix = prefix
        self._states = RunTable(f"{prefix}state", "steps bigint", "json")
        self.state = store.latest_record(self._states, kind) or {"steps": 0}

    def has_taken(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, i.e. is redelivered after a restart."""
        return self._store.holds(STREAM_AUDIT, self._kind, f"{self._prefix}{batch_id}")

    def commit(
        self,
        batch_id: int | None,
        run: Run,
        now: datetime,
        decisions: DataFrame | None,
        held: Mapping[str, Callable[[int], Manifest]],
        **state_updates: object,
    ) -> None:
        """Write a step's outputs concurrently and commit them atomically.

        Args:
            batch_id: The batch that the step processed, or None for an idle step.
            run: Run metadata for the audit log.
            now: The timestamp recorded for the decisions in the history.
            decisions: Rows to write to the audit log and, if queued, to the outbox.
            held: Maps state keys to functions that take the step number, write the pending rows
                and return their manifest.
            state_updates: Other state entries to set. Omitted entries are left unchanged.
        """
        step_number = self.state["steps"]
        step_name = f"idle-{step_number}" if batch_id is None else batch_id
        attempt = self._store.begin(self._kind, f"{self._prefix}{step_name}")
        write_tasks = [partial(write, step_number) for write in held.values()]
        if decisions is not None:
            attempt.write_record(
                STEP_CLOCKS, {"run_id": attempt.run_id, "run_at": now.isoformat()}
            )
            write_tasks.append(partial(write_audit, attempt, decisions, run))
            write_tasks.append(partial(write_outbox, attempt, decisions))
        manifests = dict(zip(held, run_concurrently(self._store.spark, write_tasks)))
        state = self.state | manifests | state_updates | {"steps": step_number + 1}
        attempt.write_record(self._states, state)
        attempt.commit()
        self.state = state

    def decisions(self) -> DataFrame:
        """Return all audit log rows written by this stream."""
        audit_df = self._store.read(STREAM_AUDIT, self._kind)
        return audit_df.where(col("run_id").startswith(self._prefix))
