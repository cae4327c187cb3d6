"""DuckDB reference queries for testing the gate and outcome reports."""

from gavelpost.plans.reminders_sql import (
    ACCOUNT_IDS,
    DECISIONS,
    ACCOUNT_GATE_VERDICTS,
    apply_frequency_gate,
    outcome,
    account_setting,
)
from gavelpost.plans.selection_sql import BILLED, DEBTS, INVOICES, PICKUPS

FREQUENCY_GATE_SQL = f"SELECT * FROM {ACCOUNT_GATE_VERDICTS}"


def _gate_variant_query(variant: str, enabled_kind: str, interval_kind: str) -> str:
    settings = (
        account_setting(f"{kind}_frequency_hours")
        for kind in (enabled_kind, interval_kind)
    )
    return f"""
    SELECT account_id, '{variant}' AS variant,
        account_id IN {apply_frequency_gate(ACCOUNT_IDS, "payment", *settings)} AS passes
    FROM {ACCOUNT_IDS}
    """


PAYMENT_GATE_VARIANTS_SQL = f"""
SELECT v.*, count(invoice_id) AS invoices,
    CAST(coalesce(sum(balance), 0) AS DECIMAL(22, 2)) AS balance
FROM (
    {_gate_variant_query("legacy", "payment", "pickup")}
    UNION ALL {_gate_variant_query("current", "pickup", "pickup")}
    UNION ALL {_gate_variant_query("corrected", "payment", "payment")}
) v
LEFT JOIN {DEBTS} d ON d.account_id = v.account_id AND v.passes
GROUP BY ALL
"""

PAYMENT_EXCLUSION_REASONS_SQL = f"""
WITH explained AS (
    SELECT invoice_id, account_id, bidder_id, balance,
        CASE
            WHEN u.id IS NULL THEN 'unknown_bidder'
            WHEN u.user_status_id IS DISTINCT FROM 1 THEN 'inactive_bidder'
            WHEN account_id NOT IN (SELECT id FROM accounts WHERE active) THEN 'inactive_account'
            WHEN bid_total IS NULL OR buyers_premium IS NULL OR tax IS NULL THEN 'missing_amount'
            WHEN cash_discount AND account_id NOT IN (SELECT account_id FROM auction_parameters)
                THEN 'missing_parameters'
            WHEN balance <= 0 THEN 'nothing_owed'
            WHEN invoice_id NOT IN (SELECT invoice_id FROM {apply_frequency_gate(INVOICES, "payment")}) THEN 'gate'
            ELSE {outcome("account_id", "payment_reminder")}
        END AS reason
    FROM {BILLED} LEFT JOIN users u ON u.id = bidder_id
    WHERE invoice_status_id = 1
)
SELECT * FROM explained WHERE reason <> 'queued'
"""

PICKUP_EXCLUSION_REASONS_SQL = f"""
WITH explained AS (
    SELECT invoice_id, account_id, bidder_id,
        CASE
            WHEN u.id IS NULL THEN 'unknown_bidder'
            WHEN u.user_status_id IS DISTINCT FROM 1 THEN 'inactive_bidder'
            WHEN invoice_id NOT IN (SELECT invoice_id FROM {PICKUPS}) THEN 'lot_not_tracked'
            WHEN invoice_id NOT IN (SELECT invoice_id FROM {apply_frequency_gate(INVOICES, "pickup")}) THEN 'gate'
            ELSE {outcome("account_id", "pickup_reminder")}
        END AS reason
    FROM {INVOICES} LEFT JOIN users u ON u.id = bidder_id
    WHERE invoice_status_id = 2 AND invoice_id IN (
        SELECT invoice_id FROM invoice_item
        WHERE lot_item_id NOT IN (SELECT lot_item_id FROM auction_lot_item WHERE lot_status_id = 3)
            AND active
    )
)
SELECT * FROM explained WHERE reason <> 'queued'
"""

REMINDER_OUTCOME_CUBE_SQL = f"""
SELECT kind, account_id, outcome, count(*) AS decisions, count(DISTINCT user_id) AS users,
    count(DISTINCT invoice_id) AS invoices, count(DISTINCT auction_id) AS auctions
FROM {DECISIONS} GROUP BY CUBE (kind, account_id, outcome) HAVING count(*) > 0
"""
