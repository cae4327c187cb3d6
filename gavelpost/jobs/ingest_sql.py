"""DuckDB reference SQL for the ingestion jobs, used as expected results in tests."""

from gavelpost.sources.schemas import SNAPSHOT_TABLES, SPECS


def _table_profile_sql(table: str) -> str:
    spec = SPECS[table]
    has_null = " OR ".join(f"{column} IS NULL" for column in spec.columns)
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count(DISTINCT {spec.first_column}) AS distinct_keys,
        count(*) FILTER ({has_null}) AS rows_with_null
    FROM {table}
    """


SOURCE_SNAPSHOT_LOAD_SQL = " UNION ALL ".join(map(_table_profile_sql, SNAPSHOT_TABLES))

INVOICE_DUMP_LOAD_SQL = "SELECT * FROM invoice"

_FOREIGN_KEYS_BY_TARGET = {
    "accounts.id": ("invoice.account_id", "auction.account_id", "lot_item.account_id"),
    "auction_parameters.account_id": ("invoice.account_id", "auction.account_id"),
    "users.id": ("invoice.bidder_id", "auction_bidder.user_id"),
    "auction.id": ("auction_bidder.auction_id", "auction_lot_item.auction_id"),
    "lot_item.id": ("invoice_item.lot_item_id", "auction_lot_item.lot_item_id"),
    "invoice.id": ("invoice_item.invoice_id",),
}


def _orphan_keys_sql(source: str, target: str) -> str:
    source_table = source.split(".")[0]
    target_table = target.split(".")[0]
    return f"""
    SELECT '{source}' AS source_column, '{target_table}' AS target_table, {source} AS missing_id,
        count(*) AS row_count
    FROM {source_table} WHERE {source} NOT IN (SELECT {target} FROM {target_table})
    GROUP BY missing_id
    """


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    _orphan_keys_sql(source, target)
    for target, sources in _FOREIGN_KEYS_BY_TARGET.items()
    for source in sources
)
