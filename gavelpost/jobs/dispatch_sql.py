"""DuckDB reference queries that tests compare with the output of the dispatch jobs."""

from gavelpost.jobs.delivery_sql import RECIPIENT_MESSAGE_LIMIT_SQL
from gavelpost.plans.selection_sql import (
    DISTINCT_CHANGES,
    DUE,
    INVOICES,
    NOW,
    OUTSTANDING,
    with_ledger_amounts,
)

_VERSIONS = f"""(
    SELECT *, lead(changed_on, 1, 'infinity')
        OVER (PARTITION BY invoice_id ORDER BY changed_on, change_id) AS replaced_on
    FROM (
        SELECT *, TIMESTAMP '-infinity' AS changed_on FROM {INVOICES}
        UNION ALL BY NAME FROM {DISTINCT_CHANGES}
    )
)"""

DEFERRED_REMINDER_DISPATCH_SQL = f"""
WITH RECURSIVE waiting AS MATERIALIZED (
    SELECT w.*, d.anchor, i.id AS invoice_id, i.account_id, i.bidder_id
    FROM ({RECIPIENT_MESSAGE_LIMIT_SQL}) w
    LEFT JOIN {DUE} d ON d.auction_id = if(kind = 'registration', subject_id, NULL)
    LEFT JOIN invoice i ON i.id = if(kind = 'registration', NULL, subject_id)
), versions AS MATERIALIZED (FROM {with_ledger_amounts(_VERSIONS)}
), taken AS (
    SELECT DISTINCT mailbox, CAST(0 AS BIGINT) AS place, {NOW} AS handled_at,
        CAST(NULL AS VARCHAR) AS result, CAST(NULL AS DECIMAL(12, 2)) AS balance, 0 AS sent
    FROM waiting
    UNION ALL
    SELECT w.mailbox, w.place, t.clock,
        CASE
            WHEN kind = 'registration' THEN if(clock > greatest({NOW}, anchor), 'expired', 'sent')
            WHEN op = 'delete' THEN 'deleted'
            WHEN invoice_status_id IS DISTINCT FROM if(kind = 'payment', 1, 2) THEN 'status_changed'
            WHEN v.bidder_id <> w.bidder_id OR v.account_id <> w.account_id THEN 'reassigned'
            WHEN kind = 'payment' AND coalesce(v.balance, 0) <= 0 THEN 'nothing_owed'
            ELSE 'sent'
        END AS fate,
        if(fate = 'sent' AND kind = 'payment', v.balance, NULL), sent + if(fate = 'sent', 1, 0)
    FROM (SELECT *, {NOW} + to_days(sent // 3) AS clock FROM taken) t
    JOIN waiting w ON w.mailbox = t.mailbox AND w.place = t.place + 1
    LEFT JOIN versions v
        ON v.invoice_id = w.invoice_id AND changed_on <= clock AND clock < replaced_on
)
SELECT mailbox, kind, subject_id, user_id, handled_at, result, balance
FROM taken JOIN waiting USING (mailbox, place)
"""


def _render_field_sql(field: str) -> str:
    """Build SQL that tokenizes a subject or body template and substitutes its placeholders."""
    template = f"coalesce(x.{field}, o.{field}, m.{field})"
    tokens = rf"regexp_extract_all({template}, '\{{\w+\}}|\{{|[^{{]+')"
    return f"array_to_string([coalesce(slots[piece], piece) FOR piece IN {tokens}] || [''], '')"


DISPATCHED_REMINDER_EMAILS_SQL = rf"""
WITH sent AS MATERIALIZED (
    SELECT *, kind || '_reminder' AS template_key,
        if(kind = 'registration', subject_id, NULL) AS sale_id,
        if(kind = 'registration', NULL, subject_id) AS bill_id
    FROM ({DEFERRED_REMINDER_DISPATCH_SQL}) WHERE result = 'sent'
), messages AS MATERIALIZED (
    SELECT s.*, coalesce(d.account_id, v.account_id) AS account_id, u.email, u.username, d.anchor,
        coalesce(d.sale_no, v.invoice_no) AS subject_no, if(kind = 'pickup', l.lots, NULL) AS lots,
        coalesce(z.time_zone, 'UTC') AS zone_name
    FROM sent s
    JOIN users u ON u.id = s.user_id
    LEFT JOIN {DUE} d ON d.auction_id = sale_id
    LEFT JOIN {_VERSIONS} v
        ON v.invoice_id = bill_id AND changed_on <= handled_at AND handled_at < replaced_on
    LEFT JOIN (
        SELECT invoice_id, count(DISTINCT lot_item_id) AS lots FROM {OUTSTANDING} GROUP BY ALL
    ) l ON l.invoice_id = bill_id
    LEFT JOIN (FROM accounts WHERE time_zone IN (SELECT name FROM pg_timezone_names())) z
        ON z.id = coalesce(d.account_id, v.account_id)
), valued AS (
    SELECT *, MAP {{
        '{{username}}': coalesce(nullif(username, ''), 'bidder'),
        '{{email}}': email,
        '{{subject_no}}': coalesce(nullif(subject_no, ''), CAST(subject_id AS VARCHAR)),
        '{{balance}}': concat(balance),
        '{{lots}}': concat(lots),
        '{{deadline}}': concat(
            strftime(timezone(zone_name, timezone('UTC', anchor)), '%Y-%m-%d %H:%M ') || zone_name)
    }} AS slots
    FROM messages
)
SELECT mailbox, kind, subject_id, user_id, e.account_id, email, handled_at AS sent_at,
    regexp_replace({_render_field_sql("subject")}, '\r\n|[\n-\r\x85\x{{2028}}\x{{2029}}]', ' ', 'g')
        AS subject,
    {_render_field_sql("body")} AS body
FROM valued e
LEFT JOIN (SELECT DISTINCT * FROM auction_wording) x
    ON x.auction_id = sale_id AND x.template_key = e.template_key
LEFT JOIN (SELECT DISTINCT * FROM account_wording) o
    ON o.account_id = e.account_id AND o.template_key = e.template_key
LEFT JOIN (
    SELECT DISTINCT * FROM account_wording WHERE account_id = (SELECT min(id) FROM accounts)
) m ON m.template_key = e.template_key
"""
