"""DuckDB reference queries for testing the pickup reports."""

from gavelpost.plans.selection_sql import NOW, OUTSTANDING

OUTSTANDING_LOTS_SQL = f"SELECT * FROM {OUTSTANDING}"

PICKUP_BACKLOG_SQL = f"""
WITH items AS (
    SELECT DISTINCT o.invoice_item_id, o.lot_account_id, o.lot_item_id, o.invoice_id, o.bidder_id,
        item.hammer_price, CAST({NOW} AS DATE) - CAST(i.paid_on AS DATE) AS wait
    FROM {OUTSTANDING} o
    JOIN invoice i ON i.id = o.invoice_id
    JOIN invoice_item item ON item.id = o.invoice_item_id
)
SELECT lot_account_id,
    CASE
        WHEN wait <= 7 THEN '0-7' WHEN wait <= 30 THEN '8-30' WHEN wait <= 90 THEN '31-90'
        WHEN wait > 90 THEN 'over_90' ELSE 'unknown'
    END AS band,
    count(*) AS line_count, count(DISTINCT lot_item_id) AS lots,
    count(DISTINCT invoice_id) AS invoices, count(DISTINCT bidder_id) AS bidders,
    CAST(sum(coalesce(hammer_price, 0)) AS DECIMAL(22, 2)) AS hammer_value
FROM items GROUP BY ALL
"""

PICKUP_FALSE_ALARMS_SQL = f"""
WITH marked AS (
    SELECT *, lot_item_id IN (SELECT lot_item_id FROM auction_lot_item WHERE lot_status_id = 3)
        AS received
    FROM {OUTSTANDING}
)
SELECT invoice_id, account_id, bidder_id, count(DISTINCT lot_item_id) AS flagged_lots,
    count(DISTINCT lot_item_id) FILTER (received) AS received_lots,
    count(DISTINCT listing_id) FILTER (received) AS stale_listings,
    received_lots = flagged_lots AS false_alarm
FROM marked GROUP BY invoice_id, account_id, bidder_id HAVING received_lots > 0
"""
