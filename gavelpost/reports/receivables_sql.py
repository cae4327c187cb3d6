"""Reference DuckDB queries that tests use to verify the receivables reports."""

from gavelpost.plans.selection_sql import (
    BILLED,
    DEBTS,
    FIRST_REGISTRATIONS,
    HAS_EMAIL,
    INVOICES,
    LEDGER,
    NOW,
    EMAIL_PATTERN,
    pending_ledger_query,
)

INVOICE_LEDGER_SQL = f"""
SELECT invoice_id, account_id, bidder_id, bid_total, premium, tax, shipping_fees, extra_charges,
    total_payment, discount_amount, total, balance
FROM {LEDGER}
"""

RECEIVABLES_AGING_SQL = f"""
WITH aged AS (
    SELECT *, date_diff('day', CAST(invoice_date AS DATE), CAST({NOW} AS DATE)) AS age,
        CASE
            WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age > 90 THEN 'over_90' ELSE 'unknown'
        END AS age_band
    FROM {DEBTS}
)
SELECT account_id, coalesce(age_band, 'all') AS band, count(*) AS invoices,
    count(DISTINCT bidder_id) AS debtors, CAST(sum(aged.balance) AS DECIMAL(22, 2)) AS balance,
    max(aged.balance) AS largest_balance
FROM aged GROUP BY CUBE (account_id, age_band) HAVING count(*) > 0
"""

TOP_DEBTORS_SQL = f"""
WITH debtors AS (
    SELECT account_id, bidder_id, CAST(sum(balance) AS DECIMAL(22, 2)) AS owed,
        count(*) AS invoices, min(invoice_date) AS oldest_invoice
    FROM {DEBTS} GROUP BY ALL
)
SELECT account_id,
    CAST(row_number() OVER (PARTITION BY account_id ORDER BY owed DESC, bidder_id) AS INTEGER)
        AS place,
    bidder_id, owed, invoices, oldest_invoice,
    CAST(owed AS DOUBLE) / CAST(sum(owed) OVER (PARTITION BY account_id) AS DOUBLE) AS share,
    {HAS_EMAIL} AS has_email
FROM debtors JOIN users u ON u.id = bidder_id
QUALIFY place <= 10
"""

DEBTOR_EMAIL_REACHABILITY_SQL = f"""
SELECT account_id,
    CASE
        WHEN NOT {HAS_EMAIL} THEN 'missing'
        WHEN regexp_full_match(u.email, {EMAIL_PATTERN}) THEN 'valid'
        WHEN regexp_full_match(trim(u.email, ' '), {EMAIL_PATTERN}) THEN 'padded'
        ELSE 'malformed'
    END AS email_class,
    count(DISTINCT bidder_id) AS debtors, count(*) AS invoices,
    CAST(sum(balance) AS DECIMAL(22, 2)) AS balance
FROM {DEBTS} JOIN users u ON u.id = bidder_id
GROUP BY ALL
"""

_DATED_INVOICES = (
    f"(SELECT * FROM {BILLED} WHERE total IS NOT NULL AND invoice_date IS NOT NULL)"
)

BIDDER_STATEMENT_SQL = f"""
WITH entries AS (
    SELECT *, 'charge' AS entry, invoice_date AS posted_at, total AS amount FROM {_DATED_INVOICES}
    UNION ALL
    SELECT *, 'payment', coalesce(paid_on, invoice_date), -total_payment
    FROM {_DATED_INVOICES} WHERE total_payment <> 0
)
SELECT invoice_id, entry, account_id, bidder_id, row_number() OVER in_order AS line_no, posted_at,
    amount, CAST(sum(amount) OVER in_order AS DECIMAL(22, 2)) AS running_balance
FROM entries
WINDOW in_order AS (
    PARTITION BY account_id, bidder_id ORDER BY posted_at, invoice_id, entry = 'payment'
)
"""

CREDIT_ALLOCATION_SQL = f"""
WITH billed AS {BILLED}, credits AS (
    SELECT account_id, bidder_id, -sum(balance) AS credit FROM billed WHERE balance < 0 GROUP BY ALL
), queue AS (
    SELECT *, credit + balance - sum(balance) OVER (
        PARTITION BY account_id, bidder_id ORDER BY invoice_date NULLS LAST, invoice_id
    ) AS available
    FROM billed JOIN credits USING (account_id, bidder_id)
    WHERE invoice_status_id = 1 AND balance > 0
)
SELECT invoice_id, account_id, bidder_id, balance,
    CAST(greatest(0, least(balance, available)) AS DECIMAL(12, 2)) AS applied,
    CAST(balance - applied AS DECIMAL(12, 2)) AS remaining
FROM queue
"""

CASH_DISCOUNT_COST_SQL = f"""
SELECT account_id, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
    count(*) AS invoices, CAST(sum(total) AS DECIMAL(22, 2)) AS billed,
    count(*) FILTER (discount_amount <> 0) AS discounted,
    CAST(sum(discount_amount) AS DECIMAL(22, 2)) AS discount_cost,
    count(*) FILTER (gross - discount_amount <> total) AS rounding_sensitive
FROM {_DATED_INVOICES} GROUP BY ALL
"""

DAILY_RECEIVABLES_SQL = f"""
WITH days AS (SELECT CAST({NOW} + to_days(n) AS DATE) AS as_of FROM range(30) numbers(n)),
rows_by_day AS (
    SELECT * FROM days
    JOIN (FROM {INVOICES} UNION ALL BY NAME FROM invoice_change)
        ON changed_on IS NULL OR CAST(changed_on AS DATE) <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, invoice_id ORDER BY changed_on DESC NULLS LAST, change_id DESC
    ) = 1
), owed AS (
    SELECT * FROM {pending_ledger_query("(FROM rows_by_day WHERE op IS DISTINCT FROM 'delete')")}
    WHERE balance > 0
)
SELECT account_id, as_of, count(invoice_id) AS invoices,
    CAST(coalesce(sum(balance), 0) AS DECIMAL(22, 2)) AS balance
FROM (SELECT id AS account_id, unnest((SELECT list(as_of) FROM days)) AS as_of
    FROM accounts WHERE active)
LEFT JOIN owed USING (account_id, as_of)
GROUP BY ALL
"""

OVERDUE_AT_REGISTRATION_SQL = f"""
SELECT r.auction_id, r.user_id, r.registered_on, count(*) AS overdue_invoices,
    CAST(sum(coalesce(total, 0)) AS DECIMAL(22, 2)) AS overdue_total
FROM {FIRST_REGISTRATIONS} r JOIN {BILLED} i ON i.bidder_id = r.user_id
WHERE invoice_date + INTERVAL 30 DAY <= registered_on
    AND (invoice_status_id = 1 OR paid_on > registered_on)
GROUP BY ALL
"""
