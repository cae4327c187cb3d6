"""Query plans that turn source tables into payment, pickup and registration reminder decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from gavelpost.domain import PAYMENT, PICKUP, REGISTRATION, Run
from gavelpost.operators import cadence, decisions
from gavelpost.operators.eligibility import select_account_ids
from gavelpost.operators.joins import lookup_join
from gavelpost.operators.ledger import price_invoices
from gavelpost.plans import selection
from gavelpost.sources.tables import Tables

_SHARED_INPUTS = ("accounts", "auction_parameters", "reminder_state", "users")
INPUTS = {
    PAYMENT: (*_SHARED_INPUTS, "invoice"),
    PICKUP: (
        *_SHARED_INPUTS,
        "invoice",
        "invoice_item",
        "lot_item",
        "auction_lot_item",
    ),
    REGISTRATION: (*_SHARED_INPUTS, "auction", "auction_bidder", "auction_lot_item"),
}


def with_frequency_settings(rows: DataFrame, tables: Tables, run: Run) -> DataFrame:
    """Add the frequency settings that apply to each row's account under the run's rules."""
    return cadence.account_settings(
        rows, tables.accounts, tables.auction_parameters, run
    )


def with_verdict(
    rows: DataFrame, tables: Tables, kind: str, run: Run, supplied: bool = False
) -> DataFrame:
    """Add the account's cursor, ``next_run_at`` and the gate ``verdict`` to each row.

    Invoice jobs use a frequency gate. The registration job requires a cursor, plus a script
    interval to compute its window unless the caller has ``supplied`` the candidates.
    """
    state = tables.reminder_state
    if kind != REGISTRATION:
        return cadence.with_gate_verdict(
            with_frequency_settings(rows, tables, run), state, kind, run
        )
    verdict = (
        when(col("effective_last_run").isNull(), "no_cursor")
        .when(cadence.has_usable_cursor() | supplied, cadence.PASS)
        .otherwise("no_interval")
    )
    gate_columns = {"next_run_at": lit(None).cast("timestamp_ntz"), "verdict": verdict}
    return cadence.with_last_run(rows, state, kind, run).withColumns(gate_columns)


def passing(gated_df: DataFrame) -> DataFrame:
    """Filter to the rows that pass the gate and drop the ``verdict`` column."""
    return gated_df.where(col("verdict") == cadence.PASS).drop("verdict")


def build_gate_log(
    decisions_df: DataFrame, tables: Tables, kind: str, run: Run, supplied: bool
) -> DataFrame:
    """Return each account's verdict and the number of decisions ``held_back`` by the gate."""
    verdict = col("verdict")
    blocked_counts = (
        decisions_df.where(verdict != cadence.PASS).groupBy("account_id").count()
    )
    # Null for registrations: without a window, there is no way to tell which would have been due.
    held_back = when(lit(kind != REGISTRATION), coalesce("count", lit(0)))
    accounts = with_verdict(
        select_account_ids(tables.accounts), tables, kind, run, supplied
    )
    return accounts.join(blocked_counts, "account_id", "left").select(
        "account_id",
        "last_run",
        verdict,
        when(verdict == "cooling", col("next_run_at")).alias("next_run_at"),
        held_back.alias("held_back"),
    )


def get_advancing_cursors(tables: Tables, kind: str, run: Run) -> DataFrame:
    """Return ``account_id`` and ``kind`` for each cursor a run advances, even without messages."""
    return select_advancing_cursors(
        with_verdict(select_account_ids(tables.accounts), tables, kind, run), kind, run
    )


def select_advancing_cursors(accounts: DataFrame, kind: str, run: Run) -> DataFrame:
    """Select the cursors a run advances from accounts that already have a ``verdict`` column."""
    if not (kind == REGISTRATION and run.rules.registration_always_advances):
        accounts = passing(accounts)
    return accounts.select("account_id", lit(kind).alias("kind"))


def find_candidates(tables: Tables, kind: str, run: Run) -> DataFrame:
    """Return all reminder candidates of the given kind, before the frequency gate is applied."""
    if kind == REGISTRATION:
        due_auctions = selection.stage_due_auctions(tables, run)
        return decisions.to_auction_candidates(selection.audience(tables, due_auctions))
    invoices = (
        selection.debts(tables)
        if kind == PAYMENT
        else selection.get_pickup_invoices(tables)
    )
    return decisions.invoice_candidates(invoices)


def select_batch_ids(batch: DataFrame, kind: str) -> DataFrame:
    """Select the id columns of a caller-supplied batch, cast to bigint."""
    id_cols = ("auction_id", "user_id") if kind == REGISTRATION else ("invoice_id",)
    return batch.select(*(col(name).cast("bigint") for name in id_cols))


def prune_tables_for_batch(batch: DataFrame, tables: Tables, kind: str) -> Tables:
    """Prune the files that a batch does not need, if the snapshot's layout supports file skipping."""
    batch_ids = select_batch_ids(batch, kind)
    if kind == REGISTRATION:
        auctions = tables.matching("auction", batch_ids.select("auction_id"))
        users = tables.matching("users", batch_ids.select("user_id"))
        return tables.replace(auction=auctions, users=users)
    invoices = tables.matching("invoice", batch_ids)
    bidder_ids = invoices.join(
        batch_ids.toDF("id").distinct(), "id", "left_semi"
    ).select("bidder_id")
    return tables.replace(invoice=invoices, users=tables.matching("users", bidder_ids))


def find_unmatched_entries(batch: DataFrame, tables: Tables, kind: str) -> DataFrame:
    """Return the batch entries with an unknown invoice, auction or user, along with the ``reason``."""
    entity = "auction" if kind == REGISTRATION else "invoice"
    bidder_cols = [] if kind == REGISTRATION else [col("bidder_id").alias("user_id")]
    entries = select_batch_ids(batch, kind)
    tables = prune_tables_for_batch(batch, tables, kind)
    for table, name, extra_cols in (
        (entity, entity, bidder_cols),
        ("users", "user", []),
    ):
        lookup_df = tables[table].select(
            col("id").alias(f"{name}_id"), lit(1).alias(name), *extra_cols
        )
        entries = lookup_join(entries, lookup_df, f"{name}_id", "left")
    reasons = (when(isnull(name), f"unknown_{name}") for name in (entity, "user"))
    annotated = entries.withColumn("reason", coalesce(*reasons)).drop(entity, "user")
    return annotated.where(col("reason").isNotNull())


def with_entities(batch: DataFrame, tables: Tables, kind: str) -> DataFrame:
    """Enrich a batch of ids (``invoice_id``, or ``auction_id`` and ``user_id``) into candidates.

    The caller has already selected the candidates, so statuses and balances are not rechecked.
    """
    tables = prune_tables_for_batch(batch, tables, kind)
    if kind == REGISTRATION:
        return decisions.with_auction_entities(batch, tables.auction, tables.users)
    invoices = decisions.with_invoice_entities(batch, tables.invoice, tables.users)
    return (
        price_invoices(invoices, tables.auction_parameters)
        if kind == PAYMENT
        else invoices
    )


def decide(
    candidates: DataFrame,
    tables: Tables,
    kind: str,
    run: Run,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign an outcome to each candidate, keeping ``passthrough_cols`` as extra output columns."""
    templated = decisions.with_template(
        candidates, tables.accounts, run.template_key(kind)
    )
    if kind == REGISTRATION and not run.rules.registration_checks_template:
        templated = templated.withColumn("template_off", lit(False))
    return decisions.classify_candidates(templated, kind, passthrough_cols)


def plan_gated_decisions(
    tables: Tables, kind: str, run: Run, batch: DataFrame | None = None
) -> DataFrame:
    """Return the decision for every candidate, along with its gate ``verdict``.

    Invoices are priced regardless of the verdict, so an amount that overflows always fails the job.
    """
    supplied = batch is not None

    def build_decisions() -> DataFrame:
        if supplied:
            return decide(with_entities(batch, tables, kind), tables, kind, run)
        return decide(find_candidates(tables, kind, run), tables, kind, run)

    if supplied or kind == REGISTRATION:
        decisions_df = build_decisions()
    else:
        # For invoice jobs, only the verdict depends on the run time and the cursors.
        source_tables = set(INPUTS[kind]) - {"reminder_state"}
        decisions_df = tables.derived(
            (kind, run.template_key(kind)), source_tables, build_decisions
        )
    gated_df = with_verdict(decisions_df, tables, kind, run, supplied)
    return gated_df.select(*decisions.DECISION_COLUMNS, "verdict")


def plan_decisions(
    tables: Tables, kind: str, run: Run, batch: DataFrame | None = None
) -> DataFrame:
    """Return a job's decisions that pass the gate, for its own candidates or a supplied id batch."""
    return passing(plan_gated_decisions(tables, kind, run, batch))
