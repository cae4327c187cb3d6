"""DuckDB reference queries that compute exact values for testing the approximate reports."""

from gavelpost.plans.selection_sql import ELIGIBLE_USER, MAILBOX

EXACT_AUDIENCE_REACH_SQL = """
SELECT account_id, coalesce(month, 'all') AS period, count(*) AS registrations,
    count(DISTINCT user_id) AS bidders
FROM (
    SELECT account_id, user_id, strftime(registered_on, '%Y-%m') AS month
    FROM auction_bidder JOIN auction ON id = auction_id WHERE registered_on IS NOT NULL
)
GROUP BY CUBE (account_id, month) HAVING count(*) > 0
"""

EXACT_ACCOUNT_OVERLAP_SQL = """
WITH audiences AS (
    SELECT account_id, list(DISTINCT user_id) AS bidders
    FROM auction_bidder JOIN auction ON id = auction_id GROUP BY account_id
)
SELECT a.account_id AS account_a, b.account_id AS account_b,
    len(list_intersect(a.bidders, b.bidders)) AS shared_bidders,
    len(a.bidders) + len(b.bidders) - shared_bidders AS combined_bidders
FROM audiences a JOIN audiences b ON a.account_id < b.account_id
"""

APPROX_HEAVY_RECIPIENTS_SQL = f"""
SELECT {MAILBOX} AS mailbox, count(*) AS registrations
FROM auction_bidder JOIN users u ON u.id = user_id
WHERE {ELIGIBLE_USER} AND contains(email, '@')
GROUP BY mailbox
QUALIFY count(*) >= 0.00035 * sum(count(*)) OVER ()
"""
