"""DuckDB reference queries that tests compare with the output of the shared steps."""

from gavelpost.jobs.delivery_sql import (
    REMINDER_AUDIT_LOG_SQL,
    REMINDER_OUTBOX_PUBLISH_SQL,
)
from gavelpost.jobs.reminders_sql import REMINDER_CYCLE_SQL
from gavelpost.plans.reminders_sql import (
    DECISIONS,
    apply_frequency_gate,
    main_account_setting,
    template_off,
)
from gavelpost.plans.selection_sql import HAS_EMAIL, with_cursor
from gavelpost.sources.schemas import REQUIRED_TABLES, SPECS

_DECISION_KEY = "kind, account_id, user_id, invoice_id, auction_id"

SOURCE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS filled,
        count(*) AS row_count
    FROM {table}
    """ for table in REQUIRED_TABLES for column in SPECS[table].columns)

ACCOUNT_SETTINGS_SQL = f"""
SELECT account_id, id, {main_account_setting("payment_frequency_hours")} AS payment_frequency_hours,
    {main_account_setting("pickup_frequency_hours")} AS pickup_frequency_hours
FROM invoice
"""

WITH_LAST_RUN_SQL = f"""
SELECT * FROM {with_cursor("(SELECT account_id, id AS auction_id FROM auction)", "registration")}
WHERE effective_last_run IS NOT NULL
"""

SUPPRESS_RECENT_SQL = (
    f"SELECT id, account_id FROM {apply_frequency_gate('invoice', 'payment')}"
)

WITH_ENTITIES_SQL = """
SELECT auction_id, account_id, user_id, sale_no AS subject_no, username, email
FROM auction_bidder JOIN auction a ON a.id = auction_id JOIN users u ON u.id = user_id
"""

WITH_EMAIL_SQL = f"SELECT id, email FROM users u WHERE {HAS_EMAIL}"

WITH_TEMPLATE_SQL = f"""
SELECT id, account_id, 'payment_reminder' AS template_key,
    {template_off("account_id", "payment_reminder")} AS template_off
FROM invoice
"""

CLASSIFY_CANDIDATES_SQL = (
    f"SELECT {_DECISION_KEY}, outcome FROM {DECISIONS} WHERE kind = 'payment'"
)

MESSAGE_REQUESTS_SQL = (
    f"SELECT * FROM ({REMINDER_OUTBOX_PUBLISH_SQL}) WHERE kind = 'payment'"
)

LABEL_DECISIONS_SQL = f"""
SELECT {_DECISION_KEY}, template_key, lower(split_part(template_key, '_', 1)) AS label
FROM {DECISIONS} WHERE kind = 'payment'
"""

DESCRIBE_DECISIONS_SQL = f"""
SELECT {_DECISION_KEY}, message FROM ({REMINDER_AUDIT_LOG_SQL}) WHERE kind = 'payment'
"""

REMINDER_COUNTS_SQL = (
    f"SELECT kind, candidates, messages_queued FROM ({REMINDER_CYCLE_SQL})"
)

REMINDED_AUCTION_COUNT_SQL = f"""
SELECT account_id, count(DISTINCT auction_id) FILTER (outcome = 'queued') AS auctions_reminded
FROM {DECISIONS} WHERE kind = 'registration' GROUP BY account_id
"""
