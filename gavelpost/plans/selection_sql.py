"""Reference DuckDB SQL for candidate selection, used to compute expected results in tests.

Queries run against views named after the source tables. Like all ``*_sql`` modules, this one
assumes the default codes, run and options, and favours clarity over performance.
"""

from gavelpost.domain import DEFAULT_RUN_TIME

NOW = f"TIMESTAMP '{DEFAULT_RUN_TIME}'"

ELIGIBLE_USER = "(u.user_status_id = 1 AND u.flag NOT IN (1, 2))"
HAS_EMAIL = "(coalesce(u.email, '') NOT IN ('', '0'))"
MAILBOX = "translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
EMAIL_PATTERN = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'"

INVOICES = "(SELECT id AS invoice_id, * EXCLUDE (id) FROM invoice)"
DISTINCT_CHANGES = "(SELECT DISTINCT * FROM invoice_change)"
LATEST_CHANGES = """(
    SELECT * FROM invoice_change
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_on DESC, change_id DESC) = 1
)"""


def with_ledger_amounts(invoices: str) -> str:
    """Return a subquery that adds the ledger amounts to a relation with the invoice schema."""
    return f"""(
        WITH parts AS (
            SELECT i.* REPLACE (
                    CAST(i.bid_total AS DECIMAL(12, 2)) AS bid_total,
                    CAST(i.tax AS DECIMAL(12, 2)) AS tax,
                    CAST(coalesce(i.shipping_fees, 0) AS DECIMAL(12, 2)) AS shipping_fees,
                    CAST(coalesce(i.extra_charges, 0) AS DECIMAL(12, 2)) AS extra_charges,
                    CAST(coalesce(i.total_payment, 0) AS DECIMAL(12, 2)) AS total_payment),
                CAST(i.buyers_premium AS DECIMAL(12, 2)) AS premium,
                if(p.account_id IS NULL, NULL, coalesce(p.cash_discount, 0)) AS rate
            FROM {invoices} i LEFT JOIN auction_parameters p ON p.account_id = i.account_id
        ), sums AS (
            SELECT *, bid_total + premium + tax + shipping_fees + extra_charges AS gross,
                if(cash_discount, CAST(bid_total + premium AS DECIMAL(20, 2)) * rate * 0.01, 0)
                    AS exact_discount
            FROM parts
        )
        SELECT *, CAST(exact_discount AS DECIMAL(12, 2)) AS discount_amount,
            CAST(gross - exact_discount AS DECIMAL(12, 2)) AS total,
            CAST(total - total_payment AS DECIMAL(12, 2)) AS balance
        FROM sums
    )"""


def pending_ledger_query(invoices: str) -> str:
    """Return a subquery for the pending ledger of a relation with the invoice schema."""
    return with_ledger_amounts(f"""(
        SELECT * FROM {invoices}
        WHERE invoice_status_id = 1
            AND bidder_id IN (SELECT id FROM users WHERE user_status_id = 1)
            AND account_id IN (SELECT id FROM accounts WHERE active)
    )""")


LEDGER = pending_ledger_query(INVOICES)
DEBTS = f"(SELECT * FROM {LEDGER} WHERE balance > 0)"
BILLED = with_ledger_amounts(
    f"(SELECT * FROM {INVOICES} WHERE invoice_status_id IN (1, 2))"
)

OUTSTANDING = """(
    SELECT item.id AS invoice_item_id, listing.id AS listing_id, i.id AS invoice_id, i.account_id,
        i.bidder_id, lot.id AS lot_item_id, lot.account_id AS lot_account_id, listing.auction_id,
        listing.lot_status_id
    FROM auction_lot_item listing
    JOIN lot_item lot ON lot.id = listing.lot_item_id
    JOIN invoice_item item ON item.lot_item_id = lot.id
    JOIN invoice i ON i.id = item.invoice_id
    WHERE listing.lot_status_id <> 3 AND lot.active AND item.active AND i.invoice_status_id = 2
        AND lot.account_id IN (SELECT id FROM accounts WHERE active)
        AND i.bidder_id IN (SELECT id FROM users WHERE user_status_id = 1)
)"""
PICKUPS = f"(SELECT * FROM {INVOICES} WHERE invoice_id IN (SELECT invoice_id FROM {OUTSTANDING}))"


def calendar(lot_end_expr: str = "end_date_gmt") -> str:
    """Return a subquery for scheduled auctions and their anchors, given a lot end time expression."""
    return f"""(
    SELECT *, anchor - to_hours(lead_hours) AS remind_at
    FROM (
        SELECT a.id AS auction_id, a.account_id, a.auction_type, a.sale_no,
            coalesce(a.auction_status_id IN (1, 2), false) AS is_open,
            CASE
                WHEN a.auction_type IN ('live', 'hybrid') THEN a.start_date_gmt
                WHEN a.auction_type = 'timed' AND a.has_cache THEN (
                    SELECT min({lot_end_expr}) FROM auction_lot_item
                    WHERE auction_id = a.id AND lot_status_id IN (1, 2))
            END AS anchor,
            p.reg_reminder_email AS lead_hours
        FROM auction a JOIN auction_parameters p ON p.account_id = a.account_id
        WHERE a.account_id IN (SELECT id FROM accounts WHERE active)
    )
    WHERE anchor IS NOT NULL
    )"""


CALENDAR = calendar()


def with_cursor(
    rows: str, kind: str, now: str = NOW, state: str = "reminder_state"
) -> str:
    """Return a subquery that adds the account's cursor for ``kind`` to each row."""
    return f"""(
        SELECT *, coalesce(last_run, {now} - to_hours(nullif(script_interval_hours, 0)))
            AS effective_last_run
        FROM (
            SELECT r.*, date_trunc('second', s.last_run) AS last_run,
                if(s.account_id IS NULL, 72, s.script_interval_hours) AS script_interval_hours
            FROM {rows} r LEFT JOIN {state} s ON s.account_id = r.account_id AND s.kind = '{kind}'
        )
    )"""


def due_at(
    now: str = NOW, state: str = "reminder_state", auctions: str = CALENDAR
) -> str:
    """Return a subquery for the open auctions that are in their reminder window."""
    return f"""(
        SELECT *, {now} + to_hours(lead_hours) AS window_end,
            if(lead_hours > script_interval_hours, effective_last_run + to_hours(lead_hours), {now})
                AS window_start
        FROM {with_cursor(auctions, "registration", now, state)}
        WHERE is_open AND script_interval_hours IS NOT NULL AND effective_last_run IS NOT NULL
            AND anchor BETWEEN window_start AND window_end
    )"""


def audience_query(auctions: str) -> str:
    """Return a subquery for the eligible registrations of the given auctions."""
    return f"""(
        SELECT a.*, b.user_id, b.registered_on
        FROM {auctions} a
        JOIN auction_bidder b ON b.auction_id = a.auction_id
        WHERE b.user_id IN (SELECT id FROM users u WHERE {ELIGIBLE_USER})
    )"""


DUE = due_at()
AUDIENCE = audience_query(DUE)

DUE_IN_PAST_RUNS = f"""(
    WITH runs AS (
        SELECT run_id, date_trunc('second', run_at) AS run_at, script_interval_hours AS hours,
            date_trunc('second', coalesce(last_run, run_at - to_hours(script_interval_hours)))
                AS since
        FROM reminder_run
        WHERE kind = 'registration' AND hours IS NOT NULL AND (hours <> 0 OR last_run IS NOT NULL)
    )
    SELECT run_id, auction_id, run_at, account_id, anchor
    FROM runs JOIN {CALENDAR} ON anchor <= run_at + to_hours(lead_hours)
        AND anchor >= if(lead_hours > hours, since + to_hours(lead_hours), run_at)
)"""

FIRST_REGISTRATIONS = """(
    SELECT auction_id, user_id, min(registered_on) AS registered_on
    FROM auction_bidder WHERE registered_on IS NOT NULL GROUP BY ALL
)"""
