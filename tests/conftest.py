"""Shared pytest fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gavelpost import build_session
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import new_version
from gavelpost.streaming.feeds import FeedConfig
from tests.support import make_arrow_table, get_file_mtimes

SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Test queries are too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so use one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session that mimics large inputs: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feed(tmp_path):
    return FeedConfig(
        str(tmp_path / "feed"), updates=str(tmp_path / "updates"), state_partitions=2
    )


@pytest.fixture
def deliver(feed):
    """Return a function that writes rows to a new file in the feed folder and returns the feed."""

    def write_feed_file(table, *rows):
        folder = Path(feed.folder, table)
        folder.mkdir(parents=True, exist_ok=True)
        # The file must appear atomically, so write it under a name Spark ignores, then rename it.
        pq.write_table(make_arrow_table(table, rows), folder / "_next")
        (folder / "_next").rename(folder / f"{len(get_file_mtimes(folder))}.parquet")
        return feed

    return write_feed_file


@pytest.fixture
def update(spark, feed):
    """Return a function that publishes a new table version to the feed's updates folder."""

    def publish_version(table, *rows):
        with new_version(StoragePath(spark, feed.updates) / table) as version:
            Path(version.path).mkdir(parents=True)
            pq.write_table(
                make_arrow_table(table, rows), Path(version.path, "rows.parquet")
            )

    return publish_version
