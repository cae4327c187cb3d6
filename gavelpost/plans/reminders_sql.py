"""Reference DuckDB SQL for gates and decisions, used to compute expected results in tests."""

from gavelpost.plans.selection_sql import (
    DEBTS,
    HAS_EMAIL,
    NOW,
    PICKUPS,
    audience_query,
    due_at,
    with_cursor,
)

KINDS = "(SELECT unnest(['payment', 'pickup', 'registration']) AS kind)"
ACCOUNT_IDS = "(SELECT id AS account_id FROM accounts)"


def main_account_setting(column: str) -> str:
    """Return a scalar subquery for one of the main account's settings."""
    return f"""(
        SELECT {column} FROM auction_parameters WHERE account_id = (SELECT min(id) FROM accounts)
    )"""


def account_setting(column: str) -> str:
    """Return a correlated subquery for an account setting of the gated row aliased ``g``."""
    return f"""(
        SELECT {column} FROM auction_parameters p
        WHERE p.account_id = g.account_id AND p.account_id IN {ACCOUNT_IDS}
    )"""


MAIN_FREQUENCY = main_account_setting("pickup_frequency_hours")


def apply_frequency_gate(
    rows: str,
    kind: str,
    enable_setting: str = MAIN_FREQUENCY,
    cooldown_hours: str = MAIN_FREQUENCY,
    now: str = NOW,
    state: str = "reminder_state",
) -> str:
    """Return a subquery for the rows whose account passes an invoice job's frequency gate."""
    return f"""(
        SELECT g.* FROM {rows} g
        LEFT JOIN {state} s ON s.account_id = g.account_id AND s.kind = '{kind}'
        WHERE {enable_setting} > 0 AND CASE
            WHEN s.account_id IS NULL THEN true
            WHEN s.last_run IS NULL THEN s.script_interval_hours <> 0
            ELSE date_trunc('second', s.last_run) + to_hours(coalesce({cooldown_hours}, 0)) <= {now}
        END
    )"""


def template_off(account_col: str, template_key: str) -> str:
    """Return a predicate that is true if the account has disabled the template."""
    return f"""({account_col} IN (
        SELECT id FROM (SELECT id, unnest(email_templates) AS entry FROM accounts)
        WHERE entry.template_key = '{template_key}' AND entry.disabled
    ))"""


def outcome(account_col: str, template_key: str) -> str:
    """Return a CASE expression for the outcome of a candidate whose user is aliased ``u``."""
    return f"""CASE
        WHEN NOT {HAS_EMAIL} THEN 'missing_email'
        WHEN {template_off(account_col, template_key)} THEN 'template_disabled'
        ELSE 'queued'
    END"""


def invoice_decisions(invoices: str, kind: str, template_key: str | None = None) -> str:
    """Return a subquery for the reminder decisions on the given invoices."""
    template_key = template_key or f"{kind}_reminder"
    return f"""(
        SELECT '{kind}' AS kind, '{template_key}' AS template_key, c.account_id, u.id AS user_id,
            u.username, u.email, c.invoice_no AS subject_no, c.invoice_id,
            CAST(NULL AS BIGINT) AS auction_id,
            CAST({"c.balance" if kind == "payment" else "NULL"} AS DECIMAL(12, 2)) AS balance,
            {outcome("c.account_id", template_key)} AS outcome
        FROM {invoices} c JOIN users u ON u.id = c.bidder_id
    )"""


def registration_decisions(auctions: str) -> str:
    """Return a subquery for the reminder decisions on the given auctions' registrations."""
    return f"""(
        SELECT c.*, 'registration' AS kind, 'registration_reminder' AS template_key, u.username,
            u.email, a.sale_no AS subject_no, CAST(NULL AS BIGINT) AS invoice_id,
            {outcome("c.account_id", "registration_reminder")} AS outcome
        FROM {audience_query(auctions)} c
        JOIN users u ON u.id = c.user_id
        JOIN auction a ON a.id = c.auction_id
    )"""


def decisions_at(now: str = NOW, state: str = "reminder_state") -> str:
    """Return a subquery that unions the decisions of all three jobs."""
    return f"""(
        FROM {invoice_decisions(apply_frequency_gate(DEBTS, "payment", now=now, state=state), "payment")}
        UNION ALL BY NAME
        FROM {invoice_decisions(apply_frequency_gate(PICKUPS, "pickup", now=now, state=state), "pickup")}
        UNION ALL BY NAME
        FROM {registration_decisions(due_at(now, state))}
    )"""


def usable_cursors(now: str = NOW, state: str = "reminder_state") -> str:
    """Return a subquery for the accounts with a usable registration cursor."""
    return f"""(
        SELECT account_id FROM {with_cursor(ACCOUNT_IDS, "registration", now, state)}
        WHERE script_interval_hours IS NOT NULL AND effective_last_run IS NOT NULL
    )"""


def advancing_cursors_at(now: str = NOW, state: str = "reminder_state") -> str:
    """Return a subquery for the ``account_id`` and ``kind`` of each cursor a cycle advances."""
    return f"""(
        SELECT *, 'payment' AS kind FROM {apply_frequency_gate(ACCOUNT_IDS, "payment", now=now, state=state)}
        UNION ALL SELECT *, 'pickup' FROM {apply_frequency_gate(ACCOUNT_IDS, "pickup", now=now, state=state)}
        UNION ALL SELECT *, 'registration' FROM {usable_cursors(now, state)}
    )"""


def account_gate_verdicts(kind: str) -> str:
    """Return a subquery for each account's gate verdict, using its own frequency for ``kind``."""
    frequencies = f"""(
        SELECT account_id, '{kind}' AS kind, {kind}_frequency_hours AS frequency_hours
        FROM {ACCOUNT_IDS} LEFT JOIN auction_parameters USING (account_id)
    )"""
    return f"""(
        SELECT account_id, kind, frequency_hours, effective_last_run,
            if(frequency_hours > 0, last_run + to_hours(frequency_hours), NULL) AS next_run_at,
            CASE
                WHEN effective_last_run IS NULL THEN 'no_cursor'
                WHEN frequency_hours IS NULL OR frequency_hours <= 0 THEN 'off'
                WHEN next_run_at > {NOW} THEN 'cooling'
                ELSE 'pass'
            END AS verdict
        FROM {with_cursor(frequencies, kind)}
    )"""


DECISIONS = decisions_at()
QUEUED_DECISIONS = f"(SELECT * FROM {DECISIONS} WHERE outcome = 'queued')"
ACCOUNT_GATE_VERDICTS = f"(FROM {account_gate_verdicts('payment')} UNION ALL FROM {account_gate_verdicts('pickup')})"

OUTCOME_COUNTS = """
    count(*) FILTER (outcome = 'queued') AS messages_queued,
    count(*) FILTER (outcome = 'missing_email') AS missing_email,
    count(*) FILTER (outcome = 'template_disabled') AS template_disabled,
    count(DISTINCT auction_id) FILTER (outcome = 'queued') AS auctions_reminded
"""
