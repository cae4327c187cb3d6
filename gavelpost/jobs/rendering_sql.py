"""DuckDB reference query for the template placeholder check, used as a test oracle."""

from gavelpost.plans.reminders_sql import QUEUED_DECISIONS

WORDING_PLACEHOLDER_CHECK_SQL = rf"""
WITH texts AS (
    UNPIVOT (
        SELECT 'account' AS level, account_id AS owner_id, template_key, subject, body
        FROM account_wording
        UNION SELECT 'auction', auction_id, template_key, subject, body FROM auction_wording
    ) ON subject, body INTO NAME field VALUE text
), tokens AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '\{{[A-Za-z0-9_ ]+\}}')) AS token
    FROM texts
    WHERE template_key IN ('payment_reminder', 'pickup_reminder', 'registration_reminder')
), used AS (
    SELECT t.*
    FROM (SELECT *, row_number() OVER () AS message FROM {QUEUED_DECISIONS}) q
    JOIN texts t ON t.template_key = q.template_key AND if(
        level = 'auction',
        owner_id = q.auction_id,
        owner_id IN (q.account_id, (SELECT min(id) FROM accounts))
    )
    QUALIFY 1 = row_number()
        OVER (PARTITION BY message, field ORDER BY level <> 'auction', owner_id <> q.account_id)
)
SELECT level, owner_id, template_key, field, token,
    CASE token[2:-2]
        WHEN 'balance' THEN if(template_key = 'payment_reminder', NULL, 'other_kind')
        WHEN 'lots' THEN if(template_key = 'pickup_reminder', NULL, 'other_kind')
        WHEN 'deadline' THEN if(template_key = 'registration_reminder', NULL, 'other_kind')
        ELSE if(token[2:-2] IN ('username', 'email', 'subject_no'), NULL, 'unknown')
    END AS problem,
    count(*) AS occurrences, coalesce(any_value(emails), 0) AS emails
FROM tokens
LEFT JOIN (SELECT * EXCLUDE (text), count(*) AS emails FROM used GROUP BY ALL)
    USING (level, owner_id, template_key, field)
WHERE problem IS NOT NULL
GROUP BY ALL
"""
