"""Reference DuckDB SQL for the audience reports, used to compute expected results in tests."""

from gavelpost.plans.reminders_sql import outcome
from gavelpost.plans.selection_sql import DUE, DUE_IN_PAST_RUNS, NOW, audience_query

AUDIENCE_FUNNEL_SQL = f"""
WITH fates AS (
    SELECT d.auction_id, d.account_id, b.user_id,
        CASE
            WHEN b.user_id IS NULL THEN NULL
            WHEN u.id IS NULL THEN 'unknown_user'
            WHEN u.user_status_id IS DISTINCT FROM 1 THEN 'inactive_user'
            WHEN u.flag IS NULL THEN 'null_flag'
            WHEN u.flag IN (1, 2) THEN 'flagged'
            ELSE {outcome("d.account_id", "registration_reminder")}
        END AS fate
    FROM {DUE} d
    LEFT JOIN auction_bidder b ON b.auction_id = d.auction_id
    LEFT JOIN users u ON u.id = b.user_id
)
SELECT auction_id, account_id, count(fate) AS registrations,
    count(*) FILTER (fate = 'unknown_user') AS unknown_user,
    count(*) FILTER (fate = 'inactive_user') AS inactive_user,
    count(*) FILTER (fate = 'null_flag') AS null_flag,
    count(*) FILTER (fate = 'flagged') AS flagged,
    count(*) FILTER (fate = 'missing_email') AS missing_email,
    count(*) FILTER (fate = 'template_disabled') AS template_disabled,
    count(*) FILTER (fate = 'queued') AS queued,
    queued - count(DISTINCT user_id) FILTER (fate = 'queued') AS repeat_messages
FROM fates GROUP BY auction_id, account_id
"""

LATE_REGISTRATIONS_SQL = f"""
WITH reminded AS (
    SELECT auction_id, account_id, anchor, max(run_at) AS last_reminded_at
    FROM {DUE_IN_PAST_RUNS} GROUP BY ALL
)
SELECT auction_id, user_id, account_id, min(r.registered_on) AS registered_on, last_reminded_at,
    anchor
FROM {audience_query("reminded")} r
GROUP BY auction_id, user_id, account_id, last_reminded_at, anchor
HAVING count(r.registered_on) = count(*)
    AND min(r.registered_on) > last_reminded_at AND min(r.registered_on) <= anchor
"""

REGISTRATION_CONVERSION_SQL = f"""
WITH invoices AS (
    SELECT *, id NOT IN (
        SELECT invoice_id FROM invoice_item
        WHERE lot_item_id NOT IN (SELECT lot_item_id FROM auction_lot_item WHERE lot_status_id = 3)
            AND active
    ) AS is_collected
    FROM invoice WHERE invoice_status_id IN (1, 2)
), pairs AS (
    SELECT a.account_id, CAST(date_trunc('month', a.start_date_gmt) AS DATE) AS start_month,
        b.auction_id, b.user_id, count(i.id) > 0 AS is_invoiced,
        bool_and(i.invoice_status_id = 2) AS is_paid, bool_and(i.is_collected) AS is_collected
    FROM auction_bidder b
    JOIN auction a ON a.id = b.auction_id AND a.start_date_gmt < {NOW}
    LEFT JOIN invoices i ON i.auction_id = b.auction_id AND i.bidder_id = b.user_id
    GROUP BY ALL
)
SELECT account_id, start_month, count(*) AS registered, count(*) FILTER (is_invoiced) AS invoiced,
    count(*) FILTER (is_paid) AS paid, count(*) FILTER (is_paid AND is_collected) AS collected
FROM pairs GROUP BY ALL
"""

SIMILAR_AUCTION_AUDIENCES_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY auction_id) AS bidders
    FROM (SELECT DISTINCT auction_id, user_id FROM auction_bidder)
    QUALIFY bidders >= 5
)
SELECT a.auction_id AS auction_a, b.auction_id AS auction_b, a.bidders AS bidders_a,
    b.bidders AS bidders_b, count(*) AS shared_bidders,
    count(*) / (a.bidders + b.bidders - count(*)) AS similarity
FROM members a JOIN members b ON a.user_id = b.user_id AND a.auction_id < b.auction_id
GROUP BY a.auction_id, b.auction_id, a.bidders, b.bidders HAVING similarity >= 0.5
"""
