"""Tests that rendering streams messages through its joins, even when skewed toward one auction."""

from pyspark.sql.functions import explode, lit, sequence

from gavelpost.jobs.rendering import render_emails
from tests.support import NOW, RUN, make_df, make_tables, values

MESSAGE_SCHEMA = """
    run_id string, kind string, template_key string, account_id bigint, auction_id bigint,
    subject_id bigint, subject_no string, anchor timestamp_ntz, invoice_id bigint,
    balance decimal(12,2), username string, email string, message_id string
"""


def test_rendering_uses_hash_joins_to_avoid_sorting_skewed_messages(
    spread_spark, capsys
):
    tables = make_tables(
        spread_spark,
        lot_item=[{}],
        auction_lot_item=[{}],
        invoice_item=[{}],
        auction_wording=[{"subject": "Sale {subject_no}"}],
    )
    message_row = ("1", "registration", "registration_reminder", 1, 1, 1, "042", NOW)
    user_ids = explode(sequence(lit(1), lit(50)))
    messages_df = make_df(spread_spark, [message_row], MESSAGE_SCHEMA).withColumn(
        "user_id", user_ids
    )
    emails_df = render_emails(messages_df, tables, RUN)
    emails_df.explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join [_id" in line
    ]
    subject_joins = [line for line in joins if "LeftOuter" in line]
    assert len(subject_joins) == 2 and all(
        "ShuffledHashJoin" in line for line in subject_joins
    )
    assert values(emails_df, "subject") == ["Sale 042"] * 50
