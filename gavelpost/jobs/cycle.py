"""Run reminder jobs idempotently, so that a retry neither drops nor duplicates a message.

A job writes its audit rows, gate verdicts and outbox, then its updated cursors and counters, and
commits them atomically. If it fails before the commit, none of its output is visible and its
cursors are unchanged. Rerunning a committed job is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from gavelpost.domain import KINDS, REGISTRATION, Run, validate_kinds
from gavelpost.operators import cadence, mailboxes
from gavelpost.operators.decisions import (
    DECISION_COLUMNS,
    audit_rows,
    message_requests,
    reminder_counts,
    with_message_ids,
)
from gavelpost.operators.joins import union_all
from gavelpost.plans import reminders
from gavelpost.plans.reminders import passing
from gavelpost.session import run_concurrently
from gavelpost.sources.tables import Tables
from gavelpost.storage.runs import (
    AUDIT,
    COUNTERS,
    CURSOR_ERRORS,
    DEFERRED,
    GATE_VERDICTS,
    RUN_IDENTITY,
    MAILBOX_LIMIT,
    OUTBOX,
    QUARANTINE,
    STATE,
    RunAttempt,
    RunConflictError,
    RunStore,
)
from gavelpost.storage.scratch import stage, stage_partitioned

log = logging.getLogger(__name__)


def run_cycle(
    tables: Tables,
    store: RunStore,
    run: Run,
    kinds: Sequence[str] = KINDS,
    batches: Mapping[str, DataFrame] | None = None,
    after_outbox: Callable[[RunAttempt], None] | None = None,
) -> None:
    """Run jobs concurrently with the same run time. A failure is raised after the others finish.

    A ``mailbox_limit`` applies across kinds, so no job commits until all decisions are computed.

    Args:
        tables: Input tables. ``reminder_state`` is only used until a kind has run in ``store``.
        store: The store that receives the outputs and provides the latest cursors.
        run: The run id, run time and rules.
        kinds: The jobs to run.
        batches: Ids to evaluate instead of the job's own candidates, keyed by kind.
        after_outbox: Hook called for each kind after its outbox is written and before its cursors
            are updated. Raising aborts the attempt.
    """
    validate_kinds(*kinds)
    run, batches = with_stored_mailbox_limit(store, run), batches or {}
    jobs = [
        _JobAttempt(tables, store, kind, run, batches.get(kind))
        for kind in dict.fromkeys(kinds)
    ]
    jobs = [job for job in jobs if not is_finished(store, job.attempt, job.identity)]
    tables.validate({name for job in jobs for name in reminders.INPUTS[job.kind]})

    def run_without_limit(job: _JobAttempt) -> None:
        decisions = job.decide()
        job.finish(
            decisions,
            partial(write_outbox, job.attempt, passing(decisions)),
            after_outbox,
        )

    if run.mailbox_limit is None:
        run_concurrently(
            tables.spark, [partial(run_without_limit, job) for job in jobs]
        )
    elif jobs:
        decisions_by_job = dict(
            zip(jobs, run_concurrently(tables.spark, [job.decide for job in jobs]))
        )
        placed = place_messages(
            store, run, {job.kind: passing(decisions_by_job[job]) for job in jobs}
        )
        # Partition so that each outbox and deferred write reads only the rows it needs.
        placed = stage_partitioned(placed, "kind", "fits")
        finish_tasks = (
            partial(
                job.finish,
                decisions,
                partial(write_placed, job.attempt, placed, run),
                after_outbox,
            )
            for job, decisions in decisions_by_job.items()
        )
        run_concurrently(tables.spark, finish_tasks)


def with_stored_cursors(tables: Tables, store: RunStore, kind: str, run: Run) -> Tables:
    """Return the tables with the job's cursors as of the start of this run."""
    stored_state = store.read_before(STATE, kind, run.run_id)
    state = (
        tables.reminder_state if stored_state is None else stored_state.drop("action")
    )
    return tables.replace(reminder_state=state.where(col("kind") == kind))


def with_stored_mailbox_limit(store: RunStore, run: Run) -> Run:
    """The run under the mailbox limit with which its first messages were published, if any were.

    Mail workers may have taken those already, so a limit cannot be set or changed afterwards.
    """
    for kind in KINDS:
        if store.holds(OUTBOX, kind, run.run_id):
            limit = (store.read_record(MAILBOX_LIMIT, kind, run.run_id) or {}).get(
                "mailbox_limit"
            )
            if run.mailbox_limit not in (None, limit):
                raise RunConflictError(
                    f"run {run.run_id} was published with mailbox limit {limit}"
                )
            return replace(run, mailbox_limit=limit)
    return run


def get_run_decisions(
    tables: Tables, store: RunStore, run: Run, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return a run's decisions from the audit log, computing any kinds that are not logged."""

    def get_kind_decisions(kind: str) -> DataFrame:
        if store.holds(AUDIT, kind, run.run_id):
            return store.read(AUDIT, kind, run.run_id).select(*DECISION_COLUMNS)
        return reminders.plan_decisions(
            with_stored_cursors(tables, store, kind, run), kind, run
        )

    return union_all(
        run_concurrently(
            tables.spark, [partial(get_kind_decisions, kind) for kind in kinds]
        )
    )


def get_run_messages(store: RunStore, run: Run, decisions: DataFrame) -> DataFrame:
    """Return a run's message requests from the outbox, or from ``decisions`` if unpublished."""
    run = with_stored_mailbox_limit(store, run)
    published_kinds = [kind for kind in KINDS if store.holds(OUTBOX, kind, run.run_id)]
    requests = [store.read(OUTBOX, kind, run.run_id) for kind in published_kinds]
    pending = {
        kind: decisions.where(col("kind") == kind)
        for kind in KINDS
        if kind not in published_kinds
    }
    if pending and run.mailbox_limit is None:
        requests.append(
            with_message_ids(message_requests(union_all(pending.values()), run.run_id))
        )
    elif pending:
        requests.append(place_messages(store, run, pending).where("fits").drop("fits"))
    return union_all(requests)


def write_audit(attempt: RunAttempt, decisions: DataFrame, run: Run) -> DataFrame:
    """Write all decisions to the audit log and read them back to avoid recomputation."""
    return attempt.write(
        AUDIT, audit_rows(decisions, attempt.run_id, run.names.get(attempt.kind))
    )


def write_outbox(attempt: RunAttempt, decisions: DataFrame) -> DataFrame:
    """Write one message request per queued decision to the outbox."""
    return attempt.write(
        OUTBOX, with_message_ids(message_requests(decisions, attempt.run_id))
    )


def place_messages(
    store: RunStore, run: Run, decisions: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the run's mailbox limit to the decisions of some kinds, given those already stored."""
    is_other_kind = ~col("kind").isin(*decisions) & col("kind").isin(*KINDS)
    sent, deferred = (
        store.read(t, run_id=run.run_id).where(is_other_kind)
        for t in (OUTBOX, DEFERRED)
    )
    requests = message_requests(union_all(decisions.values()), run.run_id)
    return mailboxes.apply_mailbox_rate_limit(
        requests, sent, deferred, run.mailbox_limit
    )


def write_placed(attempt: RunAttempt, placed: DataFrame, run: Run) -> None:
    """Write this kind's messages within the mailbox limit to the outbox and defer the rest."""
    messages = placed.where(col("kind") == attempt.kind)
    attempt.write(OUTBOX, messages.where("fits").drop("fits"))
    attempt.write(DEFERRED, messages.where("NOT fits").drop("fits"))
    attempt.write_record(MAILBOX_LIMIT, {"mailbox_limit": run.mailbox_limit})


def log_cursor_errors(count: int, folder: str) -> None:
    """Log an error if any accounts have cursors that block their registration reminders."""
    if count:
        log.error(
            "%d accounts have a last run but no script interval; see %s", count, folder
        )


def build_run_identity(
    kind: str, run: Run, batch: DataFrame | None = None
) -> dict[str, object]:
    """Return the parameters that a retry must match. The batch checksum is order-independent."""
    batch_fingerprint = None
    if batch is not None:
        batch_ids = reminders.select_batch_ids(batch, kind)
        checksum = F.sum(xxhash64(*batch_ids.columns).cast("decimal(38,0)"))
        batch_fingerprint = "{} entries with checksum {}".format(
            *batch_ids.agg(F.count("*"), checksum).first()
        )
    return {
        "run_at": run.now.isoformat(),
        "template_key": run.template_key(kind),
        "name": run.names.get(kind),
        "rules": asdict(run.rules),
        "script_interval_hours": run.script_interval_hours,
        "main_account_id": run.main_account_id,
        "lot_end": run.lot_end if kind == REGISTRATION else None,
        "batch": batch_fingerprint,
    }


def is_finished(
    store: RunStore, attempt: RunAttempt, identity: Mapping[str, object]
) -> bool:
    """Return whether the run has committed. Raise rather than skip if another run used its id."""
    kind, run_id = attempt.kind, attempt.run_id
    record = store.read_record(RUN_IDENTITY, kind, run_id)
    if record is None:
        return False
    if mismatches := {
        name: record[name] for name in identity if record[name] != identity[name]
    }:
        raise RunConflictError(
            f"{kind} run {run_id} already took place with {mismatches}"
        )
    return True


class _JobAttempt:
    """A single attempt to process one reminder kind within a run."""

    def __init__(
        self,
        tables: Tables,
        store: RunStore,
        kind: str,
        run: Run,
        batch: DataFrame | None,
    ) -> None:
        self.kind, self.run, self.batch = kind, run, batch
        self.supplied = batch is not None
        # Begin before reading anything, so that any concurrent commit invalidates this attempt.
        self.attempt = store.begin(kind, run.run_id)
        self.identity = build_run_identity(kind, run, batch)
        self.tables = with_stored_cursors(tables, store, kind, run)

    def decide(self) -> DataFrame:
        """Stage all decisions with their account's gate ``verdict``, including blocked ones."""
        return stage(
            reminders.plan_gated_decisions(self.tables, self.kind, self.run, self.batch)
        )

    def finish(
        self,
        decisions: DataFrame,
        write_messages: Callable[[], object],
        after_outbox: Callable[[RunAttempt], None] | None,
    ) -> None:
        """Write and commit all outputs, calling ``write_messages`` to write the outbox."""
        attempt, run = self.attempt, self.run
        tasks = [
            reminder_counts(passing(decisions)).first,
            partial(self._log_gates, decisions),
            partial(write_audit, attempt, passing(decisions), run),
            write_messages,
        ]
        if self.supplied:
            unmatched = reminders.find_unmatched_entries(
                self.batch, self.tables, self.kind
            )
            tasks.append(partial(attempt.write, QUARANTINE, self._labelled(unmatched)))
        elif self.kind == REGISTRATION:
            tasks.append(self._report_cursor_errors)
        counts, gate_log, *_ = run_concurrently(self.tables.spark, tasks)
        if after_outbox:
            after_outbox(attempt)
        counters = {
            **counts.asDict(),
            "accounts_advanced": self._advance_cursors(gate_log),
        }
        run_metadata = {
            "run_id": run.run_id,
            "run_at": run.now.isoformat(),
            "kind": self.kind,
        }
        attempt.write_record(COUNTERS, run_metadata | counters)
        attempt.write_record(RUN_IDENTITY, self.identity)
        attempt.commit()
        log.info("%s run %s is complete: %s", self.kind, run.run_id, counters)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"run_id": lit(self.run.run_id), "kind": lit(self.kind)}
        )

    def _log_gates(self, decisions: DataFrame) -> DataFrame:
        gate_log = reminders.build_gate_log(
            decisions, self.tables, self.kind, self.run, self.supplied
        )
        return self.attempt.write(GATE_VERDICTS, self._labelled(gate_log))

    def _report_cursor_errors(self) -> None:
        observation = Observation()
        errors = cadence.cursor_errors(self.tables.reminder_state)
        self.attempt.write(
            CURSOR_ERRORS, errors.observe(observation, F.count("*").alias("accounts"))
        )
        log_cursor_errors(
            observation.get["accounts"], self.attempt.folder(CURSOR_ERRORS).path
        )

    def _advance_cursors(self, gate_log: DataFrame) -> int:
        advancing_cursors = reminders.select_advancing_cursors(
            gate_log, self.kind, self.run
        )
        state = cadence.advance_last_run(
            self.tables.reminder_state, advancing_cursors, self.run
        )
        observation = Observation()
        advanced_count = count_if(col("action") != cadence.KEPT)
        self.attempt.write(
            STATE, state.observe(observation, advanced_count.alias("accounts"))
        )
        return observation.get["accounts"]
