"""DuckDB reference queries for testing the invoice checks."""

from gavelpost.plans.selection_sql import BILLED

INVOICE_STATUS_MISMATCH_SQL = f"""
SELECT invoice_id, account_id, bidder_id, total, balance,
    CASE
        WHEN invoice_status_id = 1 AND balance = 0 THEN 'pending_settled'
        WHEN invoice_status_id = 1 AND balance < 0 THEN 'pending_overpaid'
        WHEN invoice_status_id = 2 AND balance > 0 THEN 'paid_short'
        WHEN invoice_status_id = 2 AND balance < 0 THEN 'paid_overpaid'
        WHEN balance IS NULL THEN 'not_computable'
    END AS finding
FROM {BILLED} WHERE finding IS NOT NULL
"""

INVOICE_LINE_RECONCILIATION_SQL = """
WITH sums AS (
    SELECT i.id AS invoice_id, i.account_id, count(item.id) AS line_count,
        CAST(i.bid_total AS DECIMAL(22, 2)) AS bid_total,
        CAST(coalesce(sum(hammer_price), 0) AS DECIMAL(22, 2)) AS line_total,
        bool_or(hammer_price IS NULL) AS unpriced
    FROM invoice i LEFT JOIN invoice_item item ON item.invoice_id = i.id AND item.active
    WHERE i.invoice_status_id IN (1, 2)
    GROUP BY i.id, i.account_id, i.bid_total
)
SELECT * EXCLUDE (unpriced), CAST(bid_total - line_total AS DECIMAL(22, 2)) AS difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN bid_total IS NULL OR unpriced THEN 'missing_amount'
        WHEN difference <> 0 THEN 'mismatch'
    END AS finding
FROM sums WHERE finding IS NOT NULL
"""

DOUBLE_BILLED_LOTS_SQL = """
SELECT lot_item_id, count(*) AS line_count, list_sort(list(DISTINCT i.id)) AS invoice_ids,
    count(DISTINCT bidder_id) AS bidders,
    count(DISTINCT i.id) FILTER (invoice_status_id = 2) AS paid_invoices,
    CASE
        WHEN count(DISTINCT i.id) = 1 THEN 'repeated_line'
        WHEN bidders = 1 THEN 'same_bidder'
        ELSE 'different_bidders'
    END AS finding
FROM invoice_item item JOIN invoice i ON i.id = item.invoice_id
WHERE item.active AND invoice_status_id IN (1, 2)
GROUP BY lot_item_id HAVING count(*) >= 2
"""

INVOICE_ANOMALIES_SQL = """
WITH centred AS (
    SELECT *, ln(CAST(bid_total AS DOUBLE)) AS x, median(x) OVER (PARTITION BY account_id) AS m
    FROM invoice WHERE invoice_status_id IN (1, 2) AND bid_total > 0
), spread AS (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY account_id) AS d FROM centred
)
SELECT id AS invoice_id, account_id, bid_total, exp(m) AS typical_bid,
    (x - m) / (1.4826 * nullif(d, 0)) AS score
FROM spread WHERE abs(score) > 3
"""

INVOICE_REISSUE_CHAINS_SQL = """
WITH RECURSIVE walk AS (
    SELECT id AS invoice_id, id, replaces_id, invoice_date, [id] AS visited
    FROM invoice WHERE replaces_id IS NOT NULL
    UNION ALL
    SELECT walk.invoice_id, i.id, i.replaces_id, i.invoice_date, list_append(visited, i.id)
    FROM walk JOIN invoice i ON i.id = walk.replaces_id
    WHERE NOT list_contains(visited, i.id)
), ends AS (
    SELECT invoice_id, if(replaces_id IS NULL, 'complete', 'broken') AS chain, id AS original_id,
        invoice_date AS original_date, CAST(len(visited) - 1 AS INTEGER) AS reissues
    FROM walk WHERE replaces_id IS NULL OR replaces_id NOT IN (SELECT id FROM invoice)
)
SELECT invoice_id, coalesce(chain, 'cyclic') AS chain, original_id, original_date, reissues
FROM (SELECT DISTINCT invoice_id FROM walk) LEFT JOIN ends USING (invoice_id)
"""
