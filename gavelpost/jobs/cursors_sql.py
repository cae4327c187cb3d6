"""DuckDB reference SQL for testing the cursor jobs."""

from gavelpost.plans.reminders_sql import ACCOUNT_GATE_VERDICTS, usable_cursors
from gavelpost.plans.selection_sql import NOW

REMINDER_STATE_ADVANCE_SQL = f"""
WITH passing AS (
    SELECT account_id, kind FROM {ACCOUNT_GATE_VERDICTS} WHERE verdict = 'pass'
    UNION ALL SELECT account_id, 'registration' FROM {usable_cursors()}
)
SELECT *, 'kept' AS action FROM reminder_state ANTI JOIN passing USING (account_id, kind)
UNION ALL
SELECT account_id, kind, {NOW}, script_interval_hours, 'advanced'
FROM reminder_state SEMI JOIN passing USING (account_id, kind)
UNION ALL
SELECT account_id, kind, {NOW}, 72, 'inserted'
FROM passing ANTI JOIN reminder_state USING (account_id, kind)
"""

# DuckDB resolves an ambiguous local time (DST overlap) to the later offset, so the previous day's
# offset is tried first.
LAST_RUN_IMPORT_SQL = """
WITH zoned AS (
    SELECT s.account_id, s.kind, date_trunc('second', s.last_run) AS wall,
        if(a.time_zone IN (SELECT name FROM pg_timezone_names()), a.time_zone, 'UTC') AS source_zone
    FROM reminder_state s LEFT JOIN accounts a ON a.id = s.account_id
), readings AS (
    SELECT *, timezone('UTC', timezone(source_zone, wall)) AS plain,
        timezone('UTC', timezone(source_zone, wall - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS as_before
    FROM zoned
)
SELECT account_id, kind, source_zone,
    if(timezone(source_zone, timezone('UTC', as_before)) = wall, as_before, plain) AS last_run_utc
FROM readings
"""
