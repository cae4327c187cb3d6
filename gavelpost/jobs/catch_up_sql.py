"""DuckDB reference SQL for testing the catch-up job."""

from gavelpost.plans.reminders_sql import registration_decisions
from gavelpost.plans.selection_sql import CALENDAR, DUE, DUE_IN_PAST_RUNS, NOW

REGISTRATION_CATCH_UP_SQL = f"""
WITH passed AS (
    SELECT * FROM {CALENDAR}
    WHERE is_open AND remind_at <= {NOW} AND anchor > {NOW}
        AND auction_id NOT IN (SELECT auction_id FROM {DUE})
), reached AS (
    SELECT auction_id, user_id FROM {DUE_IN_PAST_RUNS} JOIN auction_bidder USING (auction_id)
    WHERE registered_on IS NULL OR registered_on <= run_at
)
SELECT DISTINCT auction_id, user_id, account_id, anchor, outcome
FROM {registration_decisions("passed")} ANTI JOIN reached USING (auction_id, user_id)
"""
