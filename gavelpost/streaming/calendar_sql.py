"""DuckDB reference query for the final output of the moving-window stream, used in tests."""

from gavelpost.plans.reminders_sql import registration_decisions
from gavelpost.plans.selection_sql import CALENDAR, NOW

_FIRST_TICK = f"{NOW} - INTERVAL 14 DAY"
_LAST_TICK = f"{NOW} + INTERVAL 7 DAY"
_AUCTIONS = f"(FROM {CALENDAR} WHERE is_open AND lead_hours >= 0)"

STREAM_MOVING_WINDOW_REMINDERS_SQL = f"""
WITH registered AS MATERIALIZED {registration_decisions(_AUCTIONS)}, dated AS (
    SELECT *, (
            SELECT min(tick)
            FROM generate_series({_FIRST_TICK}, {_LAST_TICK}, INTERVAL 1 HOUR) AS ticks(tick)
            WHERE tick BETWEEN remind_at AND anchor AND tick >= coalesce(registered_on, '-infinity')
        ) AS due_at
    FROM registered
)
SELECT auction_id, user_id, account_id, registered_on, anchor, due_at,
    CASE
        WHEN due_at IS NOT NULL THEN outcome
        WHEN anchor > {_LAST_TICK} THEN 'waiting'
        ELSE 'missed'
    END AS outcome
FROM dated
"""
