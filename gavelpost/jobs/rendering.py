"""Render a run's messages into email subjects and plain-text bodies.

Templates support the placeholders ``{username}``, ``{email}`` and ``{subject_no}`` (the invoice or
sale number), plus the kind-specific ``{balance}``, ``{lots}`` (lots awaiting pickup) and
``{deadline}``. Subject and body are resolved independently by template key, in order of precedence:
the auction (registration reminders only), the account, the main account, then the default template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    create_map,
    explode,
    lit,
    nullif,
    nvl,
    printf,
    regexp_extract_all,
    regexp_replace,
    replace,
    stack,
    struct,
    substring_index,
    when,
)

from gavelpost.domain import DEFAULT_RUN, KINDS, PAYMENT, PICKUP, REGISTRATION, Run
from gavelpost.jobs.cycle import get_run_decisions, get_run_messages
from gavelpost.operators.cadence import main_account_id, with_time_zone
from gavelpost.operators.joins import shuffle_hash_lookup_join, lookup_join, union_all
from gavelpost.operators.mailboxes import subject_id
from gavelpost.plans import selection
from gavelpost.sources.schemas import SourceError
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.sources.zones import resolve_account_time_zones
from gavelpost.storage.runs import EMAILS, RETRACTIONS, RunStore
from gavelpost.storage.scratch import stage

__all__ = ["reminder_email_rendering", "wording_placeholder_check"]

EMAIL = "email"
FIELDS = ("subject", "body")
TEMPLATE_TABLES = ("account_wording", "auction_wording")

# Maps each placeholder to the reminder kind that supports it, or None if all kinds do.
PLACEHOLDERS = {
    "{username}": None,
    "{email}": None,
    "{subject_no}": None,
    "{balance}": PAYMENT,
    "{lots}": PICKUP,
    "{deadline}": REGISTRATION,
}

# (subject, body) by template key. Other keys fall back to the default reminder for their kind.
DEFAULT_TEMPLATES = {
    "payment_reminder": (
        "Invoice {subject_no}: {balance} still to pay",
        "Hello {username},\n\nInvoice {subject_no} has an open balance of {balance}. "
        "If you have paid in the meantime, please disregard this message.\n",
    ),
    "Late_Notice": (
        "Invoice {subject_no} is overdue",
        "Hello {username},\n\nInvoice {subject_no} is long overdue, with {balance} still to pay. "
        "Please pay it now, or get in touch with us.\n",
    ),
    "pickup_reminder": (
        "Invoice {subject_no}: your lots are ready to collect",
        "Hello {username},\n\nThank you for paying invoice {subject_no}. "
        "We are still holding lots from it; please arrange to collect them.\n",
    ),
    "registration_reminder": (
        "Sale {subject_no}: be ready by {deadline}",
        "Hello {username},\n\nYou are registered for sale {subject_no}. "
        "Be ready to bid by {deadline}.\n",
    ),
}

_PLACEHOLDER_PATTERN = r"\{[A-Za-z0-9_ ]+\}"
_SUBJECT_KEY = ["subject_id", "kind"]
_MESSAGE_ID_COLUMNS = (
    "run_id",
    "kind",
    "template_key",
    "account_id",
    "user_id",
    "invoice_id",
    "auction_id",
)


def reminder_email_rendering(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Render a run's outgoing messages and write them to its ``emails`` dataset.

    Uses the run's outbox if it exists in ``out``, otherwise the messages the run would queue.
    Deferred and withdrawn messages are excluded, and corrected ones show the updated balance.
    Mail workers consume the 'email' kind and receive each message once, even if it is re-rendered.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    attempt = store.begin(EMAIL, run.run_id)
    emails_df = attempt.write(
        EMAILS, render_emails(_get_outgoing_messages(tables, store, run), tables, run)
    )
    attempt.commit()
    return emails_df


def render_emails(
    messages: DataFrame,
    tables: Tables,
    run: Run,
    *passthrough_cols: str,
    standard_wording: bool = True,
) -> DataFrame:
    """Render emails from messages with ``subject_id``, ``balance``, ``anchor`` and context columns.

    ``passthrough_cols`` are kept in the output. If ``standard_wording`` is false, a field with no
    stored template is null.
    """
    key_cols = col("invoice_id").alias("subject_id"), lit(PICKUP).alias("kind")
    lot_counts_df = selection.waiting_lot_counts(tables).select(*key_cols, "lots")
    with_lots_df = shuffle_hash_lookup_join(
        messages, lot_counts_df, _SUBJECT_KEY, "left"
    )
    # Join templates last so that shuffles on the subject key don't carry a copy per message.
    templated_df = _resolve_templates(with_lots_df, tables, run, standard_wording)

    subject, body = (_fill_placeholders(col(field)["text"]) for field in FIELDS)
    return with_time_zone(
        templated_df, resolve_account_time_zones(tables.accounts)
    ).select(
        *_MESSAGE_ID_COLUMNS,
        "email",
        # Replace line breaks in the subject to prevent header injection through a username.
        regexp_replace(subject, r"\R", " ").alias("subject"),
        body.alias("body"),
        "message_id",
        *passthrough_cols,
    )


def wording_placeholder_check(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Find invalid placeholders in stored templates and count the affected emails.

    ``problem`` is 'unknown' if no reminder kind supports the placeholder, and 'other_kind' if only
    a different kind does. Only template keys used by the run are checked.
    """
    tables = read_tables(spark, source)
    store = RunStore.for_run(spark, out, run)
    key_cols = ["owner_id", "level", "template_key", "field"]
    stacked_fields = stack(
        lit(2), *(arg for field in FIELDS for arg in (lit(field), field))
    )

    def unpivot_fields(df: DataFrame) -> DataFrame:
        return df.select("template_key", stacked_fields.alias("field", "own")).select(
            "*", "own.*"
        )

    kind_by_key = _literal_map({run.template_key(kind): kind for kind in KINDS})
    template_kind = kind_by_key[col("template_key")]
    required_kind = _literal_map(PLACEHOLDERS)[col("token")]
    is_unknown = ~col("token").isin(*PLACEHOLDERS)
    problem = when(is_unknown, "unknown").when(
        required_kind != template_kind, "other_kind"
    )
    invalid_df = (
        unpivot_fields(
            union_all(_wording(tables, level) for level in ("account", "auction"))
        )
        .where(template_kind.isNotNull())
        .select(
            *key_cols,
            explode(regexp_extract_all("text", lit(_PLACEHOLDER_PATTERN), 0)).alias(
                "token"
            ),
        )
        .where(problem.isNotNull())
        .groupBy(*key_cols, "token", problem.alias("problem"))
        .agg(count("*").alias("occurrences"))
    )
    usage_df = (
        unpivot_fields(
            _resolve_templates(_get_outgoing_messages(tables, store, run), tables, run)
        )
        .groupBy(key_cols)
        .count()
    )
    email_count = coalesce("count", lit(0)).alias("emails")
    return lookup_join(invalid_df, usage_df, key_cols, "left").select(
        "level",
        "owner_id",
        "template_key",
        "field",
        "token",
        "problem",
        "occurrences",
        email_count,
    )


def _get_outgoing_messages(tables: Tables, store: RunStore, run: Run) -> DataFrame:
    """Return outgoing messages with flattened context, ``balance`` and ``anchor`` columns."""
    decisions_df = stage(get_run_decisions(tables, store, run))
    subject_id_col = coalesce("invoice_id", "auction_id").alias("subject_id")
    retractions_df = store.read(RETRACTIONS, PAYMENT, run.run_id).select(
        col("invoice_id").alias("subject_id"),
        lit(PAYMENT).alias("kind"),
        "action",
        "new_balance",
    )
    active_df = (
        decisions_df.select(subject_id_col, "kind", "balance", "anchor")
        .distinct()
        .join(retractions_df, _SUBJECT_KEY, "left")
        .where(~col("action").eqNullSafe("withdraw"))
        .select(
            *_SUBJECT_KEY, coalesce("new_balance", "balance").alias("balance"), "anchor"
        )
    )
    messages_df = get_run_messages(store, run, decisions_df)
    flattened_df = messages_df.select(
        "*", "context.*", subject_id().alias("subject_id")
    )
    return lookup_join(flattened_df, active_df, _SUBJECT_KEY)


def _resolve_templates(
    messages: DataFrame, tables: Tables, run: Run, use_defaults: bool = True
) -> DataFrame:
    """Add ``subject`` and ``body`` columns, each a struct of ``(text, level, owner_id)``."""
    auction_templates_df = _wording(tables, "auction")
    account_templates_df = _wording(tables, "account")
    is_main_account = col("owner_id") == main_account_id(tables.accounts, run)

    def nest_fields(
        templates_df: DataFrame, struct_name: str, *key_cols: Column
    ) -> DataFrame:
        return templates_df.select(
            *key_cols, "template_key", struct(*FIELDS).alias(struct_name)
        )

    auction_keys = col("owner_id").alias("subject_id"), lit(REGISTRATION).alias("kind")
    account_key = col("owner_id").alias("account_id")
    auction_lookup_df = nest_fields(auction_templates_df, "of_auction", *auction_keys)
    joined_df = (
        shuffle_hash_lookup_join(
            messages, auction_lookup_df, auction_lookup_df.columns[:-1], "left"
        )
        .join(
            nest_fields(account_templates_df, "of_account", account_key),
            ["account_id", "template_key"],
            "left",
        )
        .join(
            nest_fields(account_templates_df.where(is_main_account), "of_main"),
            "template_key",
            "left",
        )
    )

    def resolve_field(field: str) -> Column:
        defaults = _literal_map(
            {
                key: template[FIELDS.index(field)]
                for key, template in DEFAULT_TEMPLATES.items()
            }
        )
        default_text = coalesce(
            defaults[col("template_key")], defaults[concat("kind", lit("_reminder"))]
        )
        overrides = (
            col(struct_name)[field]
            for struct_name in ("of_auction", "of_account", "of_main")
        )
        fallback = (
            [_text_with_origin(default_text, "standard", lit(None).cast("bigint"))]
            if use_defaults
            else []
        )
        return coalesce(*overrides, *fallback)

    return joined_df.withColumns({field: resolve_field(field) for field in FIELDS})


def _wording(tables: Tables, level: str) -> DataFrame:
    """Load the deduplicated account or auction templates, raising on conflicting rows."""
    raw_df = tables.optional(f"{level}_wording").withColumnRenamed(
        f"{level}_id", "owner_id"
    )

    def deduplicate_and_validate() -> DataFrame:
        distinct_df = raw_df.select("owner_id", "template_key", *FIELDS).distinct()
        if (
            conflict := distinct_df.groupBy("owner_id", "template_key")
            .count()
            .where("count > 1")
            .first()
        ):
            owner = f"{level} {conflict.owner_id}"
            raise SourceError(f"{owner} has several texts for {conflict.template_key}")
        return distinct_df

    templates_df = tables.derived(
        ("wording", level), [f"{level}_wording"], deduplicate_and_validate
    )
    return templates_df.withColumns(
        {f: _text_with_origin(col(f), level, col("owner_id")) for f in FIELDS}
    )


def _text_with_origin(text: Column, level: str, owner_id: Column) -> Column:
    origin_cols = lit(level).alias("level"), owner_id.alias("owner_id")
    return when(text.isNotNull(), struct(text.alias("text"), *origin_cols))


def _literal_map(entries: dict[str, str | None]) -> Column:
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def _fill_placeholders(template: Column) -> Column:
    """Substitute message values into a template, leaving unknown placeholders unchanged.

    The template is converted to a ``printf`` format and filled in a single pass, so values that
    look like placeholders are not expanded. The deadline uses the account's time zone.
    """
    local_deadline = convert_timezone(lit("UTC"), col("zone_id"), col("anchor")).cast(
        "string"
    )
    subject_id_str = col("subject_id").cast("string")
    values = {
        "{username}": coalesce(nullif("username", lit("")), lit("bidder")),
        "{email}": col("email"),
        "{subject_no}": coalesce(nullif("subject_no", lit("")), subject_id_str),
        "{balance}": col("balance").cast("string"),
        "{lots}": col("lots").cast("string"),
        "{deadline}": concat(
            substring_index(local_deadline, ":", 2), lit(" "), "time_zone"
        ),
    }
    format_specs = {
        name: f"%{position}$s" for position, name in enumerate(values, start=1)
    }
    for token, replacement in {"%": "%%", **format_specs}.items():
        template = replace(template, lit(token), lit(replacement))
    return printf(template, *(nvl(value, lit("")) for value in values.values()))
