"""DuckDB reference queries that tests compare with the output of the auction steps."""

from gavelpost.plans.selection_sql import AUDIENCE, DUE

_DUE_WINDOWS_QUERY = (
    f"SELECT auction_id, account_id, anchor, window_start, window_end FROM {DUE}"
)

OPEN_AUCTIONS_SQL = "SELECT * FROM auction WHERE auction_status_id IN (1, 2)"

AUCTIONS_OF_TYPE_SQL = "SELECT * FROM auction WHERE auction_type IN ('live', 'hybrid')"

WITH_LEAD_TIME_SQL = """
SELECT id, account_id, reg_reminder_email AS lead_hours
FROM auction JOIN auction_parameters USING (account_id)
"""

ADD_HOURS_SQL = """
SELECT id, start_date_gmt, reg_reminder_email AS lead_hours,
    start_date_gmt - to_hours(lead_hours) AS lead_starts_at
FROM auction JOIN auction_parameters USING (account_id)
"""

LISTINGS_IN_AUCTION_SQL = "SELECT * FROM auction_lot_item WHERE lot_status_id IN (1, 2)"

TIMED_AUCTION_LOTS_SQL = f"""
SELECT listing.id, auction_id, account_id, lot_item_id, end_date_gmt
FROM ({LISTINGS_IN_AUCTION_SQL}) listing JOIN auction a ON a.id = auction_id
WHERE auction_type = 'timed' AND has_cache
"""

FIRST_LOT_CLOSE_SQL = f"""
SELECT auction_id, count(end_date_gmt) AS listings, min(end_date_gmt) AS first_close,
    max(end_date_gmt) AS last_close
FROM ({LISTINGS_IN_AUCTION_SQL}) GROUP BY auction_id HAVING listings > 0
"""

DUE_LIVE_AUCTIONS_SQL = f"{_DUE_WINDOWS_QUERY} WHERE auction_type <> 'timed'"

DUE_TIMED_AUCTIONS_SQL = f"{_DUE_WINDOWS_QUERY} WHERE auction_type = 'timed'"

ACTIVE_USERS_SQL = "SELECT * FROM users WHERE user_status_id = 1"

UNFLAGGED_USERS_SQL = "SELECT * FROM users WHERE flag NOT IN (1, 2)"

AUCTION_AUDIENCE_SQL = f"SELECT auction_id, user_id, registered_on FROM {AUDIENCE}"

AUDIENCE_BY_AUCTION_SQL = f"{AUCTION_AUDIENCE_SQL} ORDER BY auction_id, user_id"
