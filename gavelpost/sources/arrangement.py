"""Physical layout of large snapshot tables, optimized for the joins that every run performs.

Users, invoices, auctions and lots are sorted by id, so a small batch can skip files by id range.
Listings and a copy of the lots are bucketed on the same key, so they join without a shuffle. To
handle skew, the listings of a hot lot are salted across buckets (the salt is the ``share`` column)
and the lot's row is replicated for each salt. Every table can still be read as plain Parquet.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gavelpost.operators.joins import lookup_join
from gavelpost.session import run_concurrently
from gavelpost.sources.schemas import SPECS
from gavelpost.storage.files import StoragePath, read_folders
from gavelpost.storage.ranges import (
    KeyRangeFile,
    find_files_for_keys,
    read_files,
    write_sorted,
)
from gavelpost.storage.scratch import stage, stage_and_count, staging_scope

SORTED_TABLES = ("users", "invoice", "auction", "lot_item")
LAYOUT_TABLES = (*SORTED_TABLES, "auction_lot_item")

_LAYOUT_FILE = "_arrangement.json"
_BUCKET_KEY = ["lot_item_id", "share"]
_LOTS_FILE_SPEC = (
    "lot_shares.parquet",
    "lot_item_id bigint, account_id bigint, active boolean, share bigint",
)
_LISTINGS_FILE_SPEC = (
    "auction_lot_item.parquet",
    f"{SPECS['auction_lot_item'].ddl}, share bigint",
)

# Each salted key holds at most about 1/N of a bucket's rows, which keeps the buckets balanced.
_SALTS_PER_BUCKET = 16


@dataclass(frozen=True)
class ColocatedLots:
    """Co-bucketed lots and listings. Filter ``listings`` and pass the result to a join method."""

    lots: DataFrame
    listings: DataFrame

    def with_lot(self, listings: DataFrame) -> DataFrame:
        """Inner join listings to their lots, adding the lot's ``account_id`` and ``active``."""
        return listings.join(self.lots, _BUCKET_KEY).drop("share")

    def lots_with_status_of(self, listings: DataFrame) -> DataFrame:
        """Return the ``lot_item`` rows matching ``listings``, which must be filtered by status only.

        Salt 0 holds a listing for each of a lot's statuses, so the other salts can be skipped.
        """
        matched_lots = self.lots.where(col("share") == 0).join(
            listings, _BUCKET_KEY, "left_semi"
        )
        return matched_lots.withColumnRenamed("lot_item_id", "id").drop("share")


@dataclass(frozen=True)
class SnapshotLayout:
    """Layout metadata for a snapshot: its bucket count and per-file key ranges."""

    folder: StoragePath
    buckets: int
    files: Mapping[str, list[KeyRangeFile]]

    def matching(self, name: str, ids: DataFrame) -> DataFrame:
        """Read all rows from the files of a sorted table whose key range covers any of ``ids``."""
        return read_files(
            self.folder, find_files_for_keys([self.files[name]], ids), SPECS[name].ddl
        )

    @cached_property
    def lots(self) -> ColocatedLots | None:
        """The bucketed lots and listings, or ``None`` if the snapshot has no listings."""
        if not self.buckets:
            return None
        return ColocatedLots(
            self._read_buckets(*_LOTS_FILE_SPEC),
            self._read_buckets(*_LISTINGS_FILE_SPEC),
        )

    def _read_buckets(self, name: str, schema: str) -> DataFrame:
        spark = self.folder.spark
        key = ", ".join(_BUCKET_KEY)
        path = (self.folder / name).path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(spark) as table:
            spark.sql(f"""
                CREATE TABLE {table} ({schema}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS
                LOCATION '{path}'
            """)
            return spark.table(table)


def read_snapshot_layout(folder: StoragePath) -> SnapshotLayout | None:
    """Read a snapshot's layout metadata, or return ``None`` if it has none."""
    if not (folder / _LAYOUT_FILE).exists():
        return None
    metadata = json.loads((folder / _LAYOUT_FILE).read_text())
    num_buckets = metadata.pop("buckets")
    files = {
        name: [KeyRangeFile(*entry) for entry in entries]
        for name, entries in metadata.items()
    }
    return SnapshotLayout(folder.absolute(), num_buckets, files)


def write_arranged(
    tables: Mapping[str, DataFrame], folder: StoragePath, rows_per_file: int
) -> None:
    """Write the ``LAYOUT_TABLES`` to a snapshot folder, scanning each source table once."""
    folder = folder.absolute()

    def write_sorted_table(name: str) -> list[KeyRangeFile]:
        staged, row_count = stage_and_count(tables[name])
        return write_sorted(
            staged, folder, f"{name}.parquet", ["id"], row_count / rows_per_file
        )

    with staging_scope():
        sorted_files = run_concurrently(
            folder.spark, [partial(write_sorted_table, name) for name in SORTED_TABLES]
        )
        num_buckets = _write_bucketed_lots(
            tables["auction_lot_item"], folder, rows_per_file
        )
    (folder / _LAYOUT_FILE).create(
        json.dumps(dict(zip(SORTED_TABLES, sorted_files), buckets=num_buckets))
    )


def _write_bucketed_lots(
    listings: DataFrame, folder: StoragePath, rows_per_file: int
) -> int:
    """Write the listings and the snapshot's lots as bucketed tables; return the bucket count."""
    lots = read_folders(
        folder.spark, [folder / "lot_item.parquet"], SPECS["lot_item"].ddl
    )
    listings, listing_count = stage_and_count(listings)
    if not listing_count:
        # An empty bucketed write would produce no file to infer the schema from.
        listings.write.parquet((folder / _LISTINGS_FILE_SPEC[0]).path)
        return 0
    num_buckets = math.ceil(max(listing_count, lots.count()) / rows_per_file)

    # Wrap the status in a struct to make the join key null-safe.
    keyed_listings = listings.withColumn("_status", struct("lot_status_id"))
    num_salts = ceil(count("*") / math.ceil(rows_per_file / _SALTS_PER_BUCKET)).alias(
        "_shares"
    )
    key_stats = keyed_listings.groupBy("lot_item_id", "_status").agg(
        num_salts, F.min("id").alias("_first")
    )
    hot_keys = stage(key_stats.where(col("_shares") > 1))
    salt = when(col("id") != col("_first"), pmod(xxhash64("id"), "_shares")).otherwise(
        0
    )
    listings_to_salt = lookup_join(
        keyed_listings, hot_keys, ["lot_item_id", "_status"], "left"
    )

    salts_per_lot = hot_keys.groupBy("lot_item_id").agg(
        F.max("_shares").alias("_shares")
    )
    all_salts = explode(sequence(lit(0).cast("long"), nvl("_shares", lit(1)) - 1))
    lots_to_replicate = lots.withColumnRenamed("id", "lot_item_id").join(
        salts_per_lot, "lot_item_id", "left"
    )
    for (name, _), df in (
        (
            _LISTINGS_FILE_SPEC,
            listings_to_salt.select(
                *SPECS["auction_lot_item"].columns, salt.alias("share")
            ),
        ),
        (
            _LOTS_FILE_SPEC,
            lots_to_replicate.withColumn("share", all_salts).drop("_shares"),
        ),
    ):
        with _temporary_external_table(folder.spark) as table:
            writer = df.repartition(num_buckets, *_BUCKET_KEY).write.bucketBy(
                num_buckets, _BUCKET_KEY
            )
            writer.sortBy(_BUCKET_KEY).saveAsTable(
                table, "parquet", path=(folder / name).path
            )
    return num_buckets


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it keeps
    the files, and any DataFrame that reads them remains valid.
    """
    name = f"gavelpost_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
