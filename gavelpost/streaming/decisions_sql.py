"""DuckDB reference queries for the final output of the reminder streams, used in tests."""

from gavelpost.plans.reminders_sql import invoice_decisions, registration_decisions
from gavelpost.plans.selection_sql import DEBTS, DUE, PICKUPS

STREAM_PAYMENT_DECISIONS_SQL = f"""
SELECT invoice_id, account_id, user_id, subject_no, balance, outcome
FROM {invoice_decisions(DEBTS, "payment")}
"""

STREAM_PICKUP_DECISIONS_SQL = f"""
SELECT invoice_id, account_id, user_id, subject_no, outcome
FROM {invoice_decisions(PICKUPS, "pickup")}
"""

STREAM_REGISTRATION_DECISIONS_SQL = f"""
SELECT auction_id, user_id, account_id, registered_on, outcome FROM {registration_decisions(DUE)}
"""

STREAM_EARLY_ARRIVALS_SQL = """
SELECT 'payment' AS kind, 'awaiting_account' AS reason, id AS subject_id, bidder_id AS user_id,
    NULL::BIGINT AS invoice_item_id, NULL::BIGINT AS lot_item_id
FROM invoice WHERE invoice_status_id = 1 AND account_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'pickup',
    CASE WHEN invoice.id IS NULL THEN 'awaiting_invoice'
        WHEN invoice_status_id = 1 THEN 'awaiting_payment'
        WHEN invoice_status_id = 2 AND lot.id IS NULL THEN 'awaiting_lot' END AS reason,
    line.invoice_id, NULL, line.id, line.lot_item_id
FROM invoice_item line
LEFT JOIN invoice ON invoice.id = line.invoice_id
LEFT JOIN lot_item lot ON lot.id = line.lot_item_id
WHERE line.active AND reason IS NOT NULL
UNION ALL
SELECT 'registration', 'awaiting_auction', auction_id, user_id, NULL, NULL
FROM auction_bidder WHERE auction_id NOT IN (SELECT id FROM auction)
"""
