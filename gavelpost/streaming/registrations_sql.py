"""DuckDB reference queries for the final output of the registration streams, used in tests."""

from gavelpost.plans.selection_sql import ELIGIBLE_USER, HAS_EMAIL

STREAM_REGISTRATION_DEDUP_SQL = """
SELECT DISTINCT auction_id, user_id, account_id
FROM auction_bidder LEFT JOIN auction ON id = auction_id
"""

STREAM_HOURLY_REGISTRATIONS_SQL = f"""
SELECT account_id, date_trunc('hour', registered_on) AS hour_start, count(*) AS registrations,
    count(*) FILTER ({ELIGIBLE_USER}) AS eligible,
    count(*) FILTER ({ELIGIBLE_USER} AND {HAS_EMAIL}) AS reachable
FROM auction_bidder JOIN auction a ON a.id = auction_id LEFT JOIN users u ON u.id = user_id
WHERE registered_on IS NOT NULL
GROUP BY ALL
"""

STREAM_REGISTRATION_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, registered_on > lag(registered_on) OVER in_order + INTERVAL 30 MINUTE AS after_gap
    FROM auction_bidder WHERE registered_on IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY registered_on)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY registered_on) AS burst
    FROM gaps
)
SELECT user_id, min(registered_on) AS first_at, max(registered_on) AS last_at,
    count(*) AS registrations, count(DISTINCT auction_id) AS auctions
FROM numbered GROUP BY user_id, burst
"""

STREAM_REGISTRATION_INVOICE_MATCH_SQL = """
SELECT DISTINCT i.id AS invoice_id, registered_on, b.auction_id, user_id, account_id,
    date_sub('hour', registered_on, invoice_date) AS hours_between
FROM invoice i JOIN auction_bidder b ON b.auction_id = i.auction_id AND b.user_id = i.bidder_id
WHERE invoice_status_id IN (1, 2)
    AND registered_on BETWEEN invoice_date - INTERVAL 30 DAY AND invoice_date
"""
