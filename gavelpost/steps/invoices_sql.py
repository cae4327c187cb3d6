"""DuckDB reference queries that tests compare with the output of the invoice steps."""

from gavelpost.plans.selection_sql import (
    DEBTS,
    INVOICES,
    LATEST_CHANGES,
    PICKUPS,
    with_ledger_amounts,
)

_INVOICE_AMOUNTS = with_ledger_amounts(INVOICES)
_DISCOUNT_PCT = "CAST(rate AS DECIMAL(7, 4)) AS discount_pct"

REPLACE_BY_KEY_SQL = f"""
SELECT invoice_id, account_id, bidder_id, invoice_status_id FROM {LATEST_CHANGES}
UNION ALL
SELECT id, account_id, bidder_id, invoice_status_id
FROM invoice WHERE id NOT IN (SELECT invoice_id FROM invoice_change)
"""

INVOICES_WITH_STATUS_SQL = f"""
SELECT invoice_id, account_id, bidder_id, invoice_status_id
FROM {INVOICES} WHERE invoice_status_id IN (1, 2)
"""

WITH_ACTIVE_BIDDER_SQL = """
SELECT i.id, account_id, bidder_id, username, email
FROM invoice i JOIN users u ON u.id = bidder_id WHERE user_status_id = 1
"""

IN_ACTIVE_ACCOUNT_SQL = """
SELECT id, account_id, bidder_id
FROM invoice WHERE account_id IN (SELECT id FROM accounts WHERE active)
"""

WITH_DISCOUNT_RATE_SQL = f"""
SELECT invoice_id AS id, account_id, cash_discount, {_DISCOUNT_PCT} FROM {_INVOICE_AMOUNTS}
"""

ROUND_MONEY_SQL = f"SELECT invoice_id, bid_total, premium, tax FROM {_INVOICE_AMOUNTS}"

MONEY_OR_ZERO_SQL = f"SELECT invoice_id, shipping_fees, extra_charges, total_payment FROM {_INVOICE_AMOUNTS}"

DISCOUNT_AMOUNT_SQL = f"""
SELECT invoice_id, bid_total, premium, {_DISCOUNT_PCT}, discount_amount FROM {_INVOICE_AMOUNTS}
"""

INVOICE_TOTAL_SQL = f"""
SELECT invoice_id, bid_total, premium, tax, shipping_fees, extra_charges, discount_amount, total
FROM {_INVOICE_AMOUNTS}
"""

INVOICE_BALANCE_SQL = f"""
SELECT invoice_id, invoice_status_id, total, total_payment, balance FROM {_INVOICE_AMOUNTS}
"""

UNPAID_INVOICES_SQL = f"SELECT invoice_id, account_id, bidder_id, balance FROM {DEBTS}"

ACTIVE_ROWS_SQL = "SELECT * FROM invoice_item WHERE active"

UNRECEIVED_LISTINGS_SQL = "SELECT * FROM auction_lot_item WHERE lot_status_id <> 3"

INVOICES_AWAITING_PICKUP_SQL = (
    f"SELECT invoice_id, account_id, bidder_id FROM {PICKUPS}"
)
