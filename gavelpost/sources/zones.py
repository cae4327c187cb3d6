"""Resolve account time zone names to Spark zone ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, str_to_map

# Java's copy of the IANA database adds the SystemV zones and omits the names below, which are
# mapped to equivalent zone ids.
_JAVA_ONLY_PREFIX = "SystemV/"
_MISSING_FROM_JAVA = {
    "EST": "-05:00",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def get_known_time_zones(spark: SparkSession) -> dict[str, str]:
    """Return a mapping from IANA time zone names to Spark zone ids."""
    jvm = spark._jvm
    available = jvm.java.lang.String.join(
        " ", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    iana_zones = {
        name: name
        for name in sorted(available)
        if not name.startswith(_JAVA_ONLY_PREFIX)
    }
    return _MISSING_FROM_JAVA | iana_zones


def resolve_account_time_zones(accounts_df: DataFrame) -> DataFrame:
    """Return the ``zone_id`` of each account whose ``time_zone`` exactly matches a known name."""
    # One literal instead of hundreds keeps the plan quick to build.
    pairs = ",".join(
        f"{name}={zone}"
        for name, zone in get_known_time_zones(accounts_df.sparkSession).items()
    )
    zone_id = str_to_map(lit(pairs), lit(","), lit("="))[col("time_zone")]
    zones_df = accounts_df.select(
        col("id").alias("account_id"), "time_zone", zone_id.alias("zone_id")
    )
    return zones_df.dropna()
