"""DuckDB reference queries for the final output of the invoice streams, used in tests."""

from gavelpost.plans.selection_sql import (
    DISTINCT_CHANGES,
    LATEST_CHANGES,
    pending_ledger_query,
    with_ledger_amounts,
)

STREAM_INVOICE_BALANCES_SQL = f"""
SELECT invoice_id, change_id, changed_on, account_id, bidder_id, invoice_status_id,
    op = 'delete' AS is_deleted, if(is_deleted, NULL, balance) AS balance
FROM {with_ledger_amounts(LATEST_CHANGES)}
"""

STREAM_REMINDER_COOLDOWN_SQL = f"""
WITH RECURSIVE triggers AS MATERIALIZED (
    SELECT change_id, account_id, bidder_id, invoice_id, changed_on, balance,
        to_hours(payment_frequency_hours) AS wait,
        row_number() OVER (PARTITION BY account_id, bidder_id ORDER BY changed_on, change_id) AS n
    FROM {pending_ledger_query(DISTINCT_CHANGES)} JOIN auction_parameters USING (account_id)
    WHERE op <> 'delete' AND balance > 0 AND payment_frequency_hours > 0
), walk AS (
    SELECT *, true AS accepted, changed_on AS last_accepted FROM triggers WHERE n = 1
    UNION ALL
    SELECT t.*, t.changed_on >= w.last_accepted + t.wait,
        if(t.changed_on >= w.last_accepted + t.wait, t.changed_on, w.last_accepted)
    FROM walk w
    JOIN triggers t ON t.account_id = w.account_id AND t.bidder_id = w.bidder_id AND t.n = w.n + 1
)
SELECT change_id, account_id, bidder_id, invoice_id, changed_on, balance FROM walk WHERE accepted
"""
