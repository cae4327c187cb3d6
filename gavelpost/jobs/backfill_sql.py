"""DuckDB reference SQL for testing the backfill jobs."""

from gavelpost.plans.reminders_sql import OUTCOME_COUNTS, registration_decisions
from gavelpost.plans.selection_sql import DUE_IN_PAST_RUNS

DUE_AUCTIONS_BACKFILL_SQL = f"SELECT * FROM {DUE_IN_PAST_RUNS}"

REGISTRATION_BACKFILL_SQL = f"""
WITH due AS MATERIALIZED {DUE_IN_PAST_RUNS}
SELECT run_id, (SELECT count(*) FROM due WHERE due.run_id = r.run_id) AS auctions_due,
    {OUTCOME_COUNTS}
FROM (SELECT run_id FROM reminder_run WHERE kind = 'registration') r
LEFT JOIN (
    FROM {registration_decisions("due")} WHERE registered_on IS NULL OR registered_on <= run_at
) USING (run_id)
GROUP BY run_id
"""
