"""Storage for reminder run outputs: outbox, audit log, cursors and counters.

An attempt writes each of its tables to ``<table>/kind=<kind>/run=<run id>/attempt=<name>`` and
then commits by claiming the next entry in the ``commits/kind=<kind>`` journal. Readers see only
attempts in the journal, so a run's messages and cursor updates become visible atomically. If a run
has several committed attempts, each table is read from the latest attempt that wrote it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from gavelpost.domain import DEFAULT_RUN, Run
from gavelpost.storage.files import StoragePath, read_folders
from gavelpost.storage.journal import Journal
from gavelpost.storage.scratch import resolve_output_folder

_COMMITS_DIR = "commits"
_RECORD_FILE = "record.json"


@dataclass(frozen=True)
class RunTable:
    """A table partitioned by kind and run, always read with an explicit schema.

    If ``key`` is set, it is the deduplication key: consumers receive each value only once.
    """

    name: str
    schema: str
    file_format: str = "parquet"
    key: str | None = None

    def folder(
        self, root: StoragePath, kind: str, run_id: str, attempt: str
    ) -> StoragePath:
        """Return the output folder of one attempt."""
        return self.attempts(root, kind, run_id) / f"attempt={attempt}"

    def attempts(self, root: StoragePath, kind: str, run_id: str) -> StoragePath:
        """Return the folder containing all of a run's attempts, committed or not."""
        return root / self.name / f"kind={kind}" / f"run={quote(run_id, safe='')}"

    def read(self, spark: SparkSession, *folders: StoragePath) -> DataFrame:
        """Read the given attempt folders."""
        return read_folders(spark, folders, self.schema, self.file_format)


_MESSAGE_SCHEMA = """
    run_id string, kind string, template_key string, priority string,
    account_id bigint, auction_id bigint,
    context struct<user_id: bigint, username: string, email: string,
                   invoice_id: bigint, subject_no: string>,
    digest struct<payment_invoice_ids: array<bigint>, pickup_invoice_ids: array<bigint>,
                  auction_ids: array<bigint>, amount_due: decimal(22,2), messages_replaced: bigint>,
    queue struct<mailbox: string, place: bigint, copies: bigint>,
    message_id string
"""
_HANDLED_MESSAGE_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, handled_at timestamp_ntz, result string, balance decimal(12,2)"
)

OUTBOX = RunTable("outbox", _MESSAGE_SCHEMA, key="message_id")
DEFERRED = RunTable("deferred", _MESSAGE_SCHEMA, key="message_id")
DISPATCHED = RunTable("dispatched", _HANDLED_MESSAGE_SCHEMA, key="message_id")
WITHDRAWN = RunTable("withdrawn", _HANDLED_MESSAGE_SCHEMA, key="message_id")
EMAILS = RunTable(
    "emails",
    """
    run_id string, kind string, template_key string, account_id bigint, user_id bigint,
    invoice_id bigint, auction_id bigint, email string, subject string, body string,
    message_id string
    """,
    key="message_id",
)
DISPATCHED_EMAILS = replace(
    EMAILS, schema=f"{EMAILS.schema}, mailbox string, sent_at timestamp_ntz"
)
UNDISPATCHED = RunTable(
    "undispatched", f"{_MESSAGE_SCHEMA}, balance decimal(12,2), anchor timestamp_ntz"
)
DISPATCH_PROGRESS = RunTable(
    "dispatch_progress", "next_day int, waiting bigint", "json"
)
SEND_SCHEDULE = RunTable(
    "send_schedule",
    """
    run_id string, send_no bigint, account_id bigint, turn bigint, kind string, subject_id bigint,
    user_id bigint, send_at timestamp_ntz
    """,
)
AUDIT = RunTable(
    "audit",
    """
    run_id string, kind string, label string, template_key string, account_id bigint,
    user_id bigint, username string, email string, invoice_id bigint, auction_id bigint,
    subject_no string, balance decimal(12,2), anchor timestamp_ntz, registered_on timestamp_ntz,
    outcome string, message string
    """,
)
# The audit table plus streaming-only columns: whether the row had to wait for its user record, which
# users table the decision was based on, and the tick at which the row became due.
STREAM_AUDIT = replace(
    AUDIT,
    schema=f"{AUDIT.schema}, waited boolean, users_from string, due_at timestamp_ntz",
)
STEP_CLOCKS = RunTable("step_clocks", "run_id string, run_at timestamp_ntz", "json")
STATE = RunTable(
    "state",
    """
    account_id bigint, kind string, last_run timestamp_ntz, script_interval_hours int,
    action string
    """,
)
COUNTERS = RunTable(
    "counters",
    """
    run_id string, run_at timestamp_ntz, kind string, candidates bigint, messages_queued bigint,
    missing_email bigint, template_disabled bigint, auctions_reminded bigint,
    accounts_advanced bigint
    """,
    file_format="json",
)
CURSOR_ERRORS = RunTable(
    "errors", "account_id bigint, last_run timestamp_ntz, error string"
)
RETRACTIONS = RunTable(
    "retractions",
    """
    run_id string, invoice_id bigint, account_id bigint, user_id bigint, reason string,
    action string, queued_balance decimal(12,2), new_balance decimal(12,2)
    """,
)
GATE_VERDICTS = RunTable(
    "gates",
    """
    run_id string, kind string, account_id bigint, last_run timestamp_ntz, verdict string,
    next_run_at timestamp_ntz, held_back bigint
    """,
)
QUARANTINE = RunTable(
    "set_aside",
    """
    run_id string, kind string, invoice_id bigint, auction_id bigint, user_id bigint, reason string
    """,
)
MAILBOX_LIMIT = RunTable("limit", "mailbox_limit int", file_format="json")
RUN_IDENTITY = RunTable(
    "identity", "run_at timestamp_ntz, template_key string", file_format="json"
)


class RunConflictError(RuntimeError):
    """Raised when another run of the same kind commits first, or a different run has this ID."""


class _Commit(NamedTuple):
    """A committed attempt, with its position in its kind's journal and its folder for one table."""

    run_id: str
    position: int
    folder: StoragePath


class RunStore:
    """The outputs of all runs under one root folder. Supports one writer per kind at a time."""

    def __init__(self, spark: SparkSession, out: str | None = None) -> None:
        self.spark = spark
        self.root = resolve_output_folder(spark, out)
        self._journals: dict[str, Journal] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, out: str | None, run: Run) -> RunStore:
        """Create the store that a job writes to.

        The default run is rejected when ``out`` is set: it would set real cursors to its timestamp.
        """
        if out is not None and run is DEFAULT_RUN:
            raise ValueError(
                "a job with an output folder needs a run: give it an id and a clock"
            )
        return cls(spark, out)

    def begin(self, kind: str, run_id: str) -> RunAttempt:
        """Start an attempt. Its writes are not visible until it commits."""
        return RunAttempt(self.root, self._journal(kind), kind, run_id)

    def holds(self, table: RunTable, kind: str, run_id: str) -> bool:
        """Return whether the run has committed this table."""
        return bool(self._of_run(table, kind, run_id))

    def read(
        self, table: RunTable, kind: str | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Read a table's committed rows, optionally filtered by kind and run."""
        latest_folders = {}
        for (partition_name,) in (self.root / table.name).find(f"kind={kind or '*'}"):
            partition_kind = partition_name.removeprefix("kind=")
            commits = (
                self._of_run(table, partition_kind, run_id)
                if run_id
                else self._since(table, partition_kind, 0)
            )
            latest_folders |= {
                (partition_kind, commit.run_id): commit.folder for commit in commits
            }
        return table.read(self.spark, *latest_folders.values())

    def read_record(self, table: RunTable, kind: str, run_id: str) -> dict | None:
        """Return the record that a run committed with ``RunAttempt.write_record``, if any."""
        commits = self._of_run(table, kind, run_id)
        return (
            json.loads((commits[-1].folder / _RECORD_FILE).read_text())
            if commits
            else None
        )

    def latest_record(self, table: RunTable, kind: str) -> dict | None:
        """Return the most recently committed record across all runs of a kind, if any."""
        latest_commit = next(
            self._commits(table, kind, reversed(range(len(self._journal(kind))))), None
        )
        return (
            json.loads((latest_commit.folder / _RECORD_FILE).read_text())
            if latest_commit
            else None
        )

    def read_before(self, table: RunTable, kind: str, run_id: str) -> DataFrame | None:
        """Read the previous run's output for a table. An uncommitted run is ordered last."""
        current_run_commits = self._of_run(table, kind, run_id)
        earlier_positions = range(
            current_run_commits[0].position
            if current_run_commits
            else len(self._journal(kind))
        )
        for commit in self._commits(table, kind, reversed(earlier_positions)):
            run_commits = self._of_run(table, kind, commit.run_id)
            if run_commits[0].position == commit.position:
                return table.read(self.spark, run_commits[-1].folder)
        return None

    def read_since(
        self, table: RunTable, kind: str, position: int = 0
    ) -> tuple[DataFrame, int]:
        """Return the rows committed from ``position`` onward and the next position to read from.

        Intended for incremental consumers such as mail workers. For a republished run, rows whose
        key that run already delivered are dropped. If the table has no key, the whole run is
        redelivered.
        """
        commits = self._since(table, kind, position)
        folders = {commit.run_id: commit.folder for commit in commits}
        df = table.read(self.spark, *folders.values())
        run_commits = (
            commit for run_id in folders for commit in self._of_run(table, kind, run_id)
        )
        if table.key and (
            consumed_folders := [c.folder for c in run_commits if c.position < position]
        ):
            df = df.join(
                table.read(self.spark, *consumed_folders), table.key, "anti"
            ).select(df.columns)
        return df, commits[-1].position + 1 if commits else position

    def _journal(self, kind: str) -> Journal:
        return self._journals.setdefault(
            kind, Journal(self.root / _COMMITS_DIR / f"kind={kind}")
        )

    def _since(self, table: RunTable, kind: str, position: int) -> list[_Commit]:
        return list(
            self._commits(table, kind, range(position, len(self._journal(kind))))
        )

    def _of_run(self, table: RunTable, kind: str, run_id: str) -> list[_Commit]:
        """Return a run's commits for a table, using the journal positions in its attempt names."""
        attempt_names = table.attempts(self.root, kind, run_id).find("attempt=*")
        attempted_positions = {
            int(name.removeprefix("attempt=").split("-")[0])
            for (name,) in attempt_names
        }
        journal_length = len(self._journal(kind))
        commits = self._commits(
            table,
            kind,
            sorted(
                position
                for position in attempted_positions
                if position < journal_length
            ),
        )
        return [commit for commit in commits if commit.run_id == run_id]

    def _commits(
        self, table: RunTable, kind: str, positions: Iterable[int]
    ) -> Iterator[_Commit]:
        for position in positions:
            entry = self._journal(kind)[position]
            if table.name in entry["tables"]:
                folder = table.folder(
                    self.root, kind, entry["run_id"], entry["attempt"]
                )
                yield _Commit(entry["run_id"], position, folder)


class RunAttempt:
    """A single transactional attempt to write the outputs for a kind and run."""

    def __init__(
        self, root: StoragePath, journal: Journal, kind: str, run_id: str
    ) -> None:
        self.kind = kind
        self.run_id = run_id
        self._root = root
        self._journal = journal
        self._position = len(journal)
        self._name = f"{self._position:09d}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def folder(self, table: RunTable) -> StoragePath:
        """Return this attempt's output folder for a table."""
        return table.folder(self._root, self.kind, self.run_id, self._name)

    def write(self, table: RunTable, rows: DataFrame) -> DataFrame:
        """Write this attempt's partition of a table and return it read back from storage."""
        rows.write.save(self.folder(table).path, table.file_format)
        self._written.add(table.name)
        return table.read(self._root.spark, self.folder(table))

    def write_record(self, table: RunTable, record: Mapping[str, object]) -> None:
        """Write this attempt's record to a JSON table that has one row per kind and run."""
        (self.folder(table) / _RECORD_FILE).create(json.dumps(record) + "\n")
        self._written.add(table.name)

    def commit(self) -> None:
        """Atomically commit this attempt's writes, failing if another attempt committed first."""
        entry = {
            "attempt": self._name,
            "run_id": self.run_id,
            "tables": sorted(self._written),
        }
        if not self._journal.claim(self._position, entry):
            raise RunConflictError(
                f"{self.kind} run {self.run_id} was overtaken by another run; start it again"
            )
