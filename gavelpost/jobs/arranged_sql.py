"""DuckDB reference SQL for testing the invoice jobs, independent of the snapshot layout."""

from gavelpost.jobs.reminders_sql import LATE_NOTICE_CAMPAIGN_SQL, PICKUP_REMINDERS_SQL

ARRANGED_SNAPSHOT_REMINDERS_SQL = f"""
SELECT template_key, invoice_id, account_id, user_id, balance, outcome
FROM ({LATE_NOTICE_CAMPAIGN_SQL})
UNION ALL
SELECT 'pickup_reminder', invoice_id, account_id, user_id, NULL, outcome
FROM ({PICKUP_REMINDERS_SQL})
"""
