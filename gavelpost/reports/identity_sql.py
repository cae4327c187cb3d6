"""DuckDB reference queries for testing the identity reports."""

from gavelpost.plans.selection_sql import (
    DEBTS,
    ELIGIBLE_USER,
    HAS_EMAIL,
    MAILBOX,
    EMAIL_PATTERN,
)

DUPLICATE_BIDDER_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT id, {MAILBOX} AS contact FROM users WHERE contains(email, '@')
    UNION ALL
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM users WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), links AS (
    SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact) WHERE a.id <> b.id
), reach AS (
    SELECT id AS user_id, id AS reached FROM users
    UNION
    SELECT user_id, other FROM reach JOIN links ON links.id = reached
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT user_id, min(reached) AS cluster_id FROM reach GROUP BY user_id)
"""

BLOCKED_BIDDER_ALIASES_SQL = f"""
WITH clusters AS ({DUPLICATE_BIDDER_CLUSTERS_SQL}), tainted AS (
    SELECT cluster_id, count(DISTINCT u.id) AS blocked_logins, count(i.id) AS pending_invoices
    FROM clusters
    JOIN users u ON u.id = user_id AND u.flag = 2
    LEFT JOIN invoice i ON i.bidder_id = u.id AND i.invoice_status_id = 1
    GROUP BY cluster_id
)
SELECT DISTINCT auction_id, user_id, a.account_id, cluster_id, blocked_logins, pending_invoices
FROM auction_bidder
JOIN clusters USING (user_id)
JOIN tainted USING (cluster_id)
JOIN auction a ON a.id = auction_id AND a.auction_status_id IN (1, 2)
JOIN users u ON u.id = user_id AND {ELIGIBLE_USER}
"""

LINKED_BIDDER_DEBTS_SQL = f"""
SELECT cluster_id, cluster_size, count(DISTINCT bidder_id) AS debtors, count(balance) AS invoices,
    CAST(sum(balance) AS DECIMAL(22, 2)) AS owed,
    CAST(coalesce(sum(balance) FILTER (NOT {HAS_EMAIL}), 0) AS DECIMAL(22, 2)) AS unreachable,
    min(u.id) FILTER (regexp_full_match(u.email, {EMAIL_PATTERN})) AS contact_id
FROM ({DUPLICATE_BIDDER_CLUSTERS_SQL})
JOIN users u ON u.id = user_id
LEFT JOIN {DEBTS} ON bidder_id = user_id
GROUP BY cluster_id, cluster_size HAVING cluster_size > 1 AND invoices > 0
"""
