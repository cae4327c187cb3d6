"""DuckDB reference queries that tests compare with the output of the delivery jobs."""

from gavelpost.plans.reminders_sql import DECISIONS, QUEUED_DECISIONS
from gavelpost.plans.selection_sql import AUDIENCE, MAILBOX, NOW

_KIND_PRIORITY = "list_position(['registration', 'payment', 'pickup'], kind)"

REMINDER_OUTBOX_PUBLISH_SQL = f"""
SELECT '007' AS run_id, kind, template_key, 'low' AS priority, account_id, auction_id, user_id,
    username, email, invoice_id, subject_no
FROM {QUEUED_DECISIONS}
"""

REMINDER_AUDIT_LOG_SQL = f"""
SELECT '007' AS run_id, kind, if(kind = 'pickup', 'Collection', kind) AS label, account_id, user_id,
    invoice_id, auction_id, subject_no, outcome,
    concat(
        'Outcome ', outcome, ' for the ', label, ' reminder to "', username, '" (user ', user_id,
        ') about ', if(kind = 'registration', 'sale', 'invoice'), ' "', subject_no,
        '" of account ', account_id, '.'
    ) AS message
FROM {DECISIONS}
"""


def _distinct_ids_sql(column: str, kind: str) -> str:
    return f"coalesce(list_sort(list(DISTINCT {column}) FILTER (kind = '{kind}')), [])"


USER_REMINDER_DIGEST_SQL = f"""
SELECT account_id, user_id, email,
    {_distinct_ids_sql("invoice_id", "payment")} AS payment_invoice_ids,
    {_distinct_ids_sql("invoice_id", "pickup")} AS pickup_invoice_ids,
    {_distinct_ids_sql("auction_id", "registration")} AS auction_ids,
    CAST(coalesce(sum(balance), 0) AS DECIMAL(22, 2)) AS amount_due,
    count(*) AS messages_replaced
FROM {QUEUED_DECISIONS}
GROUP BY account_id, user_id, email
"""

RECIPIENT_MESSAGE_LIMIT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY {_KIND_PRIORITY}, subject_id) AS place,
    if(place <= 3, 'send', 'defer') AS action
FROM (
    SELECT {MAILBOX} AS mailbox, kind, coalesce(invoice_id, auction_id) AS subject_id,
        min(user_id) AS user_id, count(*) AS copies
    FROM {QUEUED_DECISIONS} GROUP BY ALL
)
"""

OUTBOX_SEND_SCHEDULE_SQL = f"""
WITH turns AS (
    SELECT account_id, kind, coalesce(invoice_id, auction_id) AS subject_id, user_id,
        row_number() OVER (PARTITION BY account_id ORDER BY {_KIND_PRIORITY}, subject_id, user_id) AS turn
    FROM {QUEUED_DECISIONS}
)
SELECT row_number() OVER (ORDER BY turn, account_id) AS send_no, account_id, turn, kind,
    subject_id, user_id, {NOW} + to_minutes((send_no - 1) // 1000) AS send_at
FROM turns
"""

AUDIENCE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY auction_id, user_id) AS row_no, auction_id, user_id, account_id
FROM {AUDIENCE}
"""
