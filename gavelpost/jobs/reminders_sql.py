"""DuckDB reference SQL for the reminder jobs, used as expected results in tests."""

from gavelpost.plans.reminders_sql import (
    ACCOUNT_IDS,
    DECISIONS,
    KINDS,
    MAIN_FREQUENCY,
    OUTCOME_COUNTS,
    ACCOUNT_GATE_VERDICTS,
    QUEUED_DECISIONS,
    advancing_cursors_at,
    decisions_at,
    apply_frequency_gate,
    invoice_decisions,
    main_account_setting,
    outcome,
    registration_decisions,
)
from gavelpost.plans.selection_sql import (
    DEBTS,
    DUE,
    INVOICES,
    NOW,
    PICKUPS,
    calendar,
    due_at,
    with_cursor,
)

PAYMENT_REMINDERS_SQL = f"""
SELECT invoice_id, account_id, user_id, subject_no, username, email, balance, outcome
FROM {DECISIONS} WHERE kind = 'payment'
"""

PICKUP_REMINDERS_SQL = f"""
SELECT invoice_id, account_id, user_id, subject_no, username, email, outcome
FROM {DECISIONS} WHERE kind = 'pickup'
"""

REGISTRATION_REMINDERS_SQL = f"""
SELECT auction_id, account_id, user_id, subject_no, username, email, outcome
FROM {DECISIONS} WHERE kind = 'registration'
"""


def _counters_sql(now: str, state: str) -> str:
    return f"""
    SELECT kind, count(outcome) AS candidates, {OUTCOME_COUNTS},
        (SELECT count(*) FROM {advancing_cursors_at(now, state)} m WHERE m.kind = k.kind)
            AS accounts_advanced
    FROM {KINDS} k LEFT JOIN {decisions_at(now, state)} USING (kind)
    GROUP BY kind
    """


REMINDER_CYCLE_SQL = _counters_sql(NOW, "reminder_state")


def _gate_verdicts_sql(kind: str, candidates: str | None = None) -> str:
    candidate_count = (
        f"(SELECT count(*) FROM {candidates} c WHERE c.account_id = g.account_id)"
    )
    return f"""
    SELECT '007' AS run_id, '{kind}' AS kind, account_id, last_run,
        CASE
            WHEN effective_last_run IS NULL THEN 'no_cursor'
            WHEN kind = 'registration' THEN if(script_interval_hours IS NULL, 'no_interval', 'pass')
            WHEN coalesce(hours, 0) <= 0 THEN 'off'
            WHEN last_run + to_hours(hours) > {NOW} THEN 'cooling'
            ELSE 'pass'
        END AS verdict,
        if(verdict = 'cooling', last_run + to_hours(hours), NULL) AS next_run_at,
        {f"if(verdict = 'pass', 0, {candidate_count})" if candidates else "NULL"} AS held_back
    FROM (SELECT *, {MAIN_FREQUENCY} AS hours FROM {with_cursor(ACCOUNT_IDS, kind)}) g
    """


CYCLE_GATE_LOG_SQL = " UNION ALL ".join(
    [
        _gate_verdicts_sql("payment", DEBTS),
        _gate_verdicts_sql("pickup", PICKUPS),
        _gate_verdicts_sql("registration"),
    ]
)

_EXTENDED_END = """if(
    end_date_gmt IS NULL,
    NULL,
    greatest(end_date_gmt + INTERVAL 1 HOUR, a.start_date_gmt + INTERVAL 168 HOUR)
)"""

LOT_END_RULE_REMINDERS_SQL = f"""
SELECT auction_id, account_id, user_id, anchor, outcome,
    auction_id NOT IN (SELECT auction_id FROM {DUE}) AS rule_only
FROM {registration_decisions(due_at(auctions=calendar(_EXTENDED_END)))}
"""

_UNLISTED = f"""(
    SELECT i.* FROM invoice_item item JOIN {INVOICES} i USING (invoice_id)
    WHERE item.active AND invoice_status_id = 2
        AND lot_item_id NOT IN (SELECT lot_item_id FROM auction_lot_item)
)"""

SUPPLIED_BATCH_REMINDERS_SQL = f"""
SELECT kind, invoice_id AS subject_id, account_id, user_id, subject_no, outcome
FROM {invoice_decisions(apply_frequency_gate(_UNLISTED, "pickup"), "pickup")}
UNION ALL
SELECT 'registration', a.id, a.account_id, u.id, sale_no,
    {outcome("a.account_id", "registration_reminder")}
FROM auction_bidder b
JOIN {with_cursor("auction", "registration")} a ON a.id = b.auction_id
JOIN users u ON u.id = b.user_id
WHERE auction_status_id IN (1, 2) AND effective_last_run IS NOT NULL
"""

_LEGACY_DEBTS = apply_frequency_gate(
    DEBTS, "payment", main_account_setting("payment_frequency_hours"), MAIN_FREQUENCY
)

LEGACY_REMINDER_CYCLE_SQL = f"""
SELECT kind, account_id, user_id, invoice_id, auction_id,
    invoice_id NOT IN (SELECT invoice_id FROM {QUEUED_DECISIONS} WHERE kind = 'payment') AS legacy_only
FROM {invoice_decisions(_LEGACY_DEBTS, "payment")} WHERE outcome = 'queued'
UNION ALL
SELECT kind, account_id, user_id, invoice_id, auction_id, outcome <> 'queued'
FROM {DECISIONS}
WHERE (kind = 'pickup' AND outcome = 'queued')
    OR (kind = 'registration' AND outcome <> 'missing_email')
"""

TENANT_INVOICE_REMINDERS_SQL = f"""
SELECT kind, invoice_id, account_id, user_id, outcome
FROM (
    FROM {invoice_decisions(DEBTS, "payment")} UNION ALL FROM {invoice_decisions(PICKUPS, "pickup")}
)
JOIN {ACCOUNT_GATE_VERDICTS} USING (account_id, kind)
WHERE verdict = 'pass'
"""

_LONG_OVERDUE = f"(SELECT * FROM {DEBTS} WHERE invoice_date <= {NOW} - INTERVAL 60 DAY)"

LATE_NOTICE_CAMPAIGN_SQL = f"""
SELECT invoice_id, account_id, user_id, balance, kind, template_key, 'late' AS label, outcome
FROM {invoice_decisions(apply_frequency_gate(_LONG_OVERDUE, "payment"), "payment", "Late_Notice")}
"""


def _day(number: int) -> str:
    """Build the CTEs for one day's counters and the resulting reminder state."""
    now = f"({NOW} + INTERVAL {number} DAY)"
    state = f"state_{number}"
    return f"""
    day_{number} AS MATERIALIZED (SELECT {now} AS run_at, * FROM ({_counters_sql(now, state)})),
    state_{number + 1} AS MATERIALIZED (
        SELECT account_id, kind, if(m.kind IS NULL, s.last_run, {now}) AS last_run,
            if(s.kind IS NULL, 72, s.script_interval_hours) AS script_interval_hours
        FROM {state} s FULL JOIN {advancing_cursors_at(now, state)} m USING (account_id, kind)
    )"""


DAILY_RUNS = f"state_0 AS (FROM reminder_state), {', '.join(map(_day, range(4)))}"

SCHEDULED_REMINDER_RUNS_SQL = f"""
WITH {DAILY_RUNS}
SELECT run_at, kind, messages_queued, auctions_reminded, accounts_advanced
FROM (FROM day_0 UNION ALL FROM day_1 UNION ALL FROM day_2 UNION ALL FROM day_3)
"""

REMINDER_CYCLE_RESTART_SQL = f"""
SELECT kind, account_id, count(*) FILTER (outcome = 'queued') AS outbox_messages,
    count(outcome) AS audit_rows, any_value(if(m.kind IS NULL, s.last_run, {NOW})) AS last_run
FROM (SELECT id AS account_id, unnest(['payment', 'pickup', 'registration']) AS kind FROM accounts)
LEFT JOIN {DECISIONS} USING (kind, account_id)
LEFT JOIN reminder_state s USING (kind, account_id)
LEFT JOIN {advancing_cursors_at()} m USING (kind, account_id)
GROUP BY kind, account_id
"""
