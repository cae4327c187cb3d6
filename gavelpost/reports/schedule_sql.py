"""Reference DuckDB queries that tests use to verify the schedule reports."""

from gavelpost.plans.reminders_sql import registration_decisions, usable_cursors
from gavelpost.plans.selection_sql import (
    CALENDAR,
    DUE,
    DUE_IN_PAST_RUNS,
    ELIGIBLE_USER,
    FIRST_REGISTRATIONS,
    NOW,
)

AUCTION_ANCHORS_SQL = f"""
SELECT auction_id, account_id, auction_type, is_open, anchor, lead_hours, remind_at FROM {CALENDAR}
"""

DUE_AUCTIONS_SQL = f"""
SELECT auction_id, account_id, auction_type, anchor, lead_hours, window_start, window_end FROM {DUE}
"""

REMINDER_WINDOW_COVERAGE_SQL = f"""
WITH runs AS (SELECT run_at FROM reminder_run WHERE kind = 'registration')
SELECT a.auction_id, a.account_id, a.lead_hours, a.anchor, count(d.run_id) AS times_due,
    CASE times_due WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict,
    min(d.run_at) AS first_due_at, max(d.run_at) AS last_due_at,
    coalesce(first_due_at > a.anchor, false) AS too_late
FROM {CALENDAR} a LEFT JOIN {DUE_IN_PAST_RUNS} d ON d.auction_id = a.auction_id
WHERE a.lead_hours > 0
    AND a.remind_at BETWEEN (SELECT min(run_at) FROM runs) AND (SELECT max(run_at) FROM runs)
GROUP BY a.auction_id, a.account_id, a.lead_hours, a.anchor
"""

UPCOMING_REMINDER_LOAD_SQL = f"""
WITH coming AS (
    SELECT * FROM {CALENDAR} WHERE is_open AND lead_hours > 0 AND remind_at > {NOW}
), sized AS (
    SELECT *, (
        SELECT count(*) FROM {registration_decisions("coming")} d
        WHERE d.auction_id = coming.auction_id AND outcome = 'queued'
    ) AS size
    FROM coming
), hours AS (
    SELECT date_trunc('hour', remind_at) AS hour_start, count(*) AS auctions,
        count(DISTINCT account_id) AS accounts, CAST(sum(size) AS BIGINT) AS messages,
        max(size) AS largest_auction
    FROM sized GROUP BY ALL
)
SELECT *, CAST(sum(messages) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING) AS BIGINT)
    AS messages_24h
FROM hours
"""

LEAD_TIME_COMPARISON_SQL = f"""
WITH trials AS (
    SELECT *, unnest([1, 6, 12, 24, 48, 72, 96, 120, 168]) AS trial_lead_hours
    FROM {CALENDAR} JOIN {FIRST_REGISTRATIONS} USING (auction_id)
    WHERE anchor < {NOW}
)
SELECT account_id, trial_lead_hours, count(*) AS registrations,
    count(*) FILTER (registered_on <= anchor - to_hours(trial_lead_hours)) AS reached,
    reached / registrations AS reached_share
FROM trials GROUP BY account_id, trial_lead_hours
"""

UNREMINDABLE_AUCTIONS_SQL = f"""
FROM (
    SELECT a.id AS auction_id, a.account_id,
        CASE
            WHEN a.account_id NOT IN (SELECT id FROM accounts WHERE active) THEN 'inactive_account'
            WHEN p.account_id IS NULL THEN 'missing_parameters'
            WHEN coalesce(reg_reminder_email, 0) <= 0 THEN 'no_lead'
            WHEN coalesce(auction_type, '') NOT IN ('live', 'hybrid', 'timed') THEN 'unknown_type'
            WHEN auction_type <> 'timed' AND start_date_gmt IS NULL THEN 'no_start'
            WHEN auction_type = 'timed' AND has_cache IS NOT TRUE THEN 'no_cache'
            WHEN a.id NOT IN (SELECT auction_id FROM {CALENDAR}) THEN 'no_lot_end'
            WHEN a.account_id NOT IN {usable_cursors()} THEN 'unusable_cursor'
        END AS reason,
        (
            SELECT count(DISTINCT u.id) FROM auction_bidder b JOIN users u ON u.id = b.user_id
            WHERE b.auction_id = a.id AND {ELIGIBLE_USER}
        ) AS bidders
    FROM auction a LEFT JOIN auction_parameters p ON p.account_id = a.account_id
    WHERE auction_status_id IN (1, 2)
)
WHERE reason IS NOT NULL
"""
