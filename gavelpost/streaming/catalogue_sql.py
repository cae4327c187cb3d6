"""DuckDB reference query for the final output of the catalogue stream, used in tests."""

STREAM_FIRST_LOT_CLOSE_SQL = """
SELECT a.id AS auction_id, a.account_id, count(*) AS listings, min(end_date_gmt) AS first_close,
    max(end_date_gmt) AS last_close, first_close - to_hours(p.reg_reminder_email) AS remind_at
FROM auction_lot_item listing
JOIN auction a ON a.id = listing.auction_id
JOIN auction_parameters p ON p.account_id = a.account_id
WHERE lot_status_id IN (1, 2) AND end_date_gmt IS NOT NULL
    AND a.auction_type = 'timed' AND a.auction_status_id IN (1, 2) AND a.has_cache
    AND a.account_id IN (SELECT id FROM accounts WHERE active)
GROUP BY a.id, a.account_id, p.reg_reminder_email
"""
