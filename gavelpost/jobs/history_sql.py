"""DuckDB reference SQL for the bidder reminder history jobs, used as expected results in tests."""

from gavelpost.jobs.reminders_sql import DAILY_RUNS
from gavelpost.plans.reminders_sql import decisions_at, registration_decisions
from gavelpost.plans.selection_sql import DUE_IN_PAST_RUNS, NOW
from gavelpost.streaming import decisions_sql


def _daily_decisions_sql(number: int) -> str:
    now = f"({NOW} + INTERVAL {number} DAY)"
    return f"""
    SELECT user_id, {now}, kind, coalesce(invoice_id, auction_id), account_id, outcome
    FROM {decisions_at(now, f"state_{number}")}
    """


BIDDER_REMINDER_HISTORY_SQL = f"""
WITH {DAILY_RUNS}, due AS MATERIALIZED {DUE_IN_PAST_RUNS}, decided AS (
    SELECT user_id, run_at, kind, auction_id AS subject_id, account_id, outcome
    FROM {registration_decisions("due")}
    WHERE registered_on IS NULL OR registered_on <= run_at
    UNION ALL {" UNION ALL ".join(map(_daily_decisions_sql, range(4)))}
)
SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY run_at, kind, subject_id) AS entry_no,
    max(if(outcome = 'queued', run_at, NULL)) OVER (
        PARTITION BY user_id ORDER BY run_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS previous_queued_at
FROM (SELECT *, count(*) AS decisions FROM decided GROUP BY ALL)
"""

STREAMED_REMINDER_HISTORY_SQL = f"""
WITH decided AS (
    SELECT user_id, {NOW} AS run_at, 'payment' AS kind, invoice_id AS subject_id, account_id,
        outcome
    FROM ({decisions_sql.STREAM_PAYMENT_DECISIONS_SQL})
    UNION ALL SELECT user_id, {NOW}, 'pickup', invoice_id, account_id, outcome
    FROM ({decisions_sql.STREAM_PICKUP_DECISIONS_SQL})
    UNION ALL SELECT user_id, {NOW}, 'registration', auction_id, account_id, outcome
    FROM ({decisions_sql.STREAM_REGISTRATION_DECISIONS_SQL})
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kind, subject_id) AS entry_no,
    NULL::TIMESTAMP AS previous_queued_at
FROM (SELECT *, count(*) AS decisions FROM decided GROUP BY ALL)
"""
