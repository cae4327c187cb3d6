"""DuckDB reference queries for testing the payment timing reports."""

from gavelpost.plans.selection_sql import NOW

_OPEN_INTERVALS = f"""(
    SELECT id AS invoice_id, account_id, invoice_date, invoice_status_id = 2 AS is_paid,
        if(is_paid, paid_on, {NOW}) AS open_until
    FROM invoice
    WHERE invoice_date IS NOT NULL
        AND (invoice_status_id = 1 OR (invoice_status_id = 2 AND paid_on IS NOT NULL))
)"""

PAYMENT_SURVIVAL_CURVE_SQL = f"""
WITH durations AS (
    SELECT *, CAST(CAST(open_until AS DATE) - CAST(invoice_date AS DATE) AS INTEGER) AS days
    FROM {_OPEN_INTERVALS} WHERE days >= 0
), steps AS (
    SELECT account_id, days AS duration_days,
        (SELECT count(*) FROM durations o WHERE o.account_id = d.account_id AND o.days >= d.days)
            AS at_risk,
        count(*) AS paid
    FROM durations d WHERE is_paid GROUP BY account_id, days
)
SELECT *, product(1 - paid / at_risk) OVER (PARTITION BY account_id ORDER BY duration_days)
    AS unpaid_share
FROM steps
"""

PAYMENT_RUNS_UNTIL_PAID_SQL = f"""
SELECT invoice_id, account_id, is_paid, count(run_at) AS runs, min(run_at) AS first_run_at,
    max(run_at) AS last_run_at,
    if(is_paid, date_sub('hour', max(run_at), open_until), NULL) AS hours_to_payment
FROM {_OPEN_INTERVALS}
LEFT JOIN (FROM reminder_run WHERE kind = 'payment')
    ON run_at >= invoice_date AND run_at < open_until
GROUP BY invoice_id, account_id, is_paid, open_until
"""

FREQUENCY_GATE_REPLAY_SQL = """
WITH RECURSIVE calls AS (
    SELECT date_trunc('second', run_at) AS run_at, run_id, script_interval_hours
    FROM reminder_run WHERE kind = 'payment'
), passes AS (
    SELECT account_id, payment_frequency_hours AS hours, 1 AS pass_no,
        (SELECT min({'run_at': run_at, 'run_id': run_id}) FROM calls
            WHERE script_interval_hours <> 0) AS passed
    FROM auction_parameters
    WHERE payment_frequency_hours > 0 AND account_id IN (SELECT id FROM accounts WHERE active)
    UNION ALL
    SELECT account_id, hours, pass_no + 1,
        (SELECT min({'run_at': c.run_at, 'run_id': c.run_id}) FROM calls c
            WHERE c.run_at >= passed.run_at + to_hours(hours))
    FROM passes WHERE passed IS NOT NULL
)
SELECT account_id, passed.run_id AS run_id, pass_no, passed.run_at AS run_at,
    (
        SELECT count(*) FROM invoice i
        WHERE i.account_id = passes.account_id AND invoice_date <= passed.run_at
            AND (invoice_status_id = 1 OR (invoice_status_id = 2 AND paid_on > passed.run_at))
    ) AS open_invoices
FROM passes WHERE passed IS NOT NULL
"""
