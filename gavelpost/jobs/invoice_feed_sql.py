"""DuckDB reference SQL for the change feed jobs, used as expected results in tests."""

from gavelpost.plans.reminders_sql import (
    ACCOUNT_IDS,
    QUEUED_DECISIONS,
    apply_frequency_gate,
    invoice_decisions,
)
from gavelpost.plans.selection_sql import (
    DISTINCT_CHANGES,
    INVOICES,
    LATEST_CHANGES,
    LEDGER,
    NOW,
    pending_ledger_query,
    with_ledger_amounts,
)

INVOICE_UPSERT_SQL = f"""
SELECT *, 'kept' AS origin FROM invoice WHERE id NOT IN (SELECT invoice_id FROM invoice_change)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_on),
    if(invoice_id IN (SELECT id FROM invoice), 'replaced', 'added')
FROM {LATEST_CHANGES} WHERE op <> 'delete'
"""

LEDGER_INCREMENTAL_REFRESH_SQL = f"""
WITH merged AS (SELECT id AS invoice_id, * EXCLUDE (id) FROM ({INVOICE_UPSERT_SQL}))
SELECT invoice_id, coalesce(n.account_id, o.account_id) AS account_id,
    CASE
        WHEN o.invoice_id IS NULL THEN 'added'
        WHEN n.invoice_id IS NULL THEN 'removed'
        WHEN o.balance IS DISTINCT FROM n.balance THEN 'changed'
    END AS action,
    o.balance AS old_balance, n.balance AS new_balance
FROM {LEDGER} o FULL JOIN {pending_ledger_query("merged")} n USING (invoice_id)
WHERE action IS NOT NULL
"""

_INVOICES_AWAITING_PICKUP = """(
    SELECT item.invoice_id FROM invoice_item item
    JOIN lot_item lot ON lot.id = item.lot_item_id
    JOIN auction_lot_item listing ON listing.lot_item_id = lot.id
    WHERE item.active AND lot.active AND listing.lot_status_id <> 3
        AND lot.account_id IN (SELECT id FROM accounts WHERE active)
)"""


def _weekly_ctes(number: int) -> str:
    """Build the CTEs for one week's decisions and the resulting reminder state."""
    now = f"({NOW} + INTERVAL {7 * number} DAY)"
    state = f"state_{number}"
    debts = f"(FROM {pending_ledger_query(f'invoices_{number}')} WHERE balance > 0)"
    pickups = f"""(
        FROM invoices_{number} WHERE invoice_status_id = 2 AND invoice_id IN {_INVOICES_AWAITING_PICKUP}
            AND bidder_id IN (SELECT id FROM users WHERE user_status_id = 1)
    )"""

    def apply_gate(relation: str, kind: str) -> str:
        return apply_frequency_gate(relation, kind, now=now, state=state)

    return f"""
    invoices_{number} AS MATERIALIZED (
        FROM (FROM {INVOICES} UNION ALL BY NAME FROM invoice_change WHERE changed_on <= {now})
        QUALIFY op IS DISTINCT FROM 'delete' AND 1 = row_number()
            OVER (PARTITION BY invoice_id ORDER BY changed_on DESC NULLS LAST, change_id DESC)
    ), week_{number} AS MATERIALIZED (
        SELECT {now} AS run_at, * FROM (
            FROM {invoice_decisions(apply_gate(debts, "payment"), "payment")}
            UNION ALL FROM {invoice_decisions(apply_gate(pickups, "pickup"), "pickup")}
        )
    ), state_{number + 1} AS MATERIALIZED (
        SELECT account_id, kind, if(m.kind IS NULL, s.last_run, {now}) AS last_run,
            if(s.kind IS NULL, 72, s.script_interval_hours) AS script_interval_hours
        FROM {state} s FULL JOIN (
            SELECT *, 'payment' AS kind FROM {apply_gate(ACCOUNT_IDS, "payment")}
            UNION ALL SELECT *, 'pickup' FROM {apply_gate(ACCOUNT_IDS, "pickup")}
        ) m USING (account_id, kind)
    )"""


CHANGE_FEED_REMINDER_RUNS_SQL = f"""
WITH state_0 AS (FROM reminder_state), {", ".join(map(_weekly_ctes, range(6)))}
SELECT run_at, kind, invoice_id, account_id, user_id, balance, outcome,
    count(*) FILTER (outcome = 'queued') OVER (PARTITION BY kind, invoice_id ORDER BY run_at)
        AS times_reminded
FROM ({" UNION ALL ".join(f"FROM week_{number}" for number in range(6))})
"""

INVOICE_STATUS_HISTORY_SQL = f"""
WITH versions AS (
    SELECT invoice_id, changed_on,
        row_number() OVER (PARTITION BY invoice_id ORDER BY changed_on NULLS FIRST, change_id) AS n,
        CASE
            WHEN op = 'delete' THEN 'deleted'
            WHEN invoice_status_id = 1 THEN 'pending'
            WHEN invoice_status_id = 2 THEN 'paid'
            ELSE 'other'
        END AS state
    FROM (
        SELECT id AS invoice_id, invoice_status_id FROM invoice
        UNION ALL BY NAME FROM {DISTINCT_CHANGES}
    )
), runs AS (
    SELECT invoice_id, state, min(n) AS first_n, count(*) AS versions,
        first(changed_on ORDER BY n) AS valid_from
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY invoice_id, state ORDER BY n) AS island
        FROM versions
    )
    GROUP BY invoice_id, state, island
)
SELECT invoice_id, CAST(row_number() OVER in_order AS INTEGER) AS period, state, versions,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM runs
WINDOW in_order AS (PARTITION BY invoice_id ORDER BY first_n)
"""

STALE_REMINDER_RETRACTION_SQL = f"""
SELECT invoice_id, r.account_id, r.user_id,
    CASE
        WHEN c.op = 'delete' THEN 'deleted'
        WHEN c.invoice_status_id IS DISTINCT FROM 1 THEN 'not_pending'
        WHEN c.bidder_id <> r.user_id OR c.account_id <> r.account_id THEN 'reassigned'
        WHEN coalesce(c.balance, 0) <= 0 THEN 'nothing_owed'
        WHEN c.balance <> r.balance THEN 'amount_changed'
    END AS reason,
    if(reason = 'amount_changed', 'correct', 'withdraw') AS action,
    r.balance AS queued_balance, if(action = 'correct', c.balance, NULL) AS new_balance
FROM {QUEUED_DECISIONS} r JOIN {with_ledger_amounts(LATEST_CHANGES)} c USING (invoice_id)
WHERE r.kind = 'payment' AND reason IS NOT NULL
"""
