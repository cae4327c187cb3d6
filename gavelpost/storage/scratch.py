"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from gavelpost.session import is_local
from gavelpost.storage.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[StoragePath] | None] = ContextVar(
    "staged", default=None
)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """Return the folder shared by all executors. Only local sessions may leave it unconfigured."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gavelpost-"))
        path = context.getCheckpointDir()
    return StoragePath(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = (
        get_shared_folder(spark) / f"gavelpost-{spark.sparkContext.applicationId}"
    )
    return app_folder / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> StoragePath:
    """Return the given output folder, or a new scratch folder for a dry run if none is given."""
    return (
        new_scratch_folder(spark, "output")
        if output_path is None
        else StoragePath(spark, str(output_path))
    )


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize rows in the shared folder and read them back, in their own session by default.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = reader or rows.sparkSession
    folder = new_scratch_folder(spark, "stage")
    rows.write.parquet(folder.path)
    if (staged_folders := _staged_in_scope.get()) is not None:
        staged_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage_partitioned(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Stage rows partitioned by the given columns, so filters on them use partition pruning.

    The columns must have low cardinality and must not contain empty strings.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_columns).parquet(folder.path)
    if (staged_folders := _staged_in_scope.get()) is not None:
        staged_folders.append(folder)
    return (
        folder.spark.read.schema(rows.schema).parquet(folder.path).select(rows.columns)
    )


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage rows and, in the same pass, count all of them or only those matching ``condition``."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    staged_df = stage(rows.observe(observation, count_expr.alias("rows")))
    return staged_df, observation.get["rows"]


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the folders that ``stage`` created inside the block when the block exits.

    Lazy DataFrames may depend on staged data, so write or collect them inside the block.
    """
    staged_folders: list[StoragePath] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.remove()


class StagedCache:
    """Caches one staged DataFrame across staging scopes, until its key changes or it is closed."""

    def __init__(self) -> None:
        self._kept: tuple[object, StoragePath, DataFrame] | None = None

    def get(self, key: object, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the DataFrame for ``key``, computing and staging it only on a cache miss."""
        if self._kept is None or self._kept[0] != key:
            self.close()
            df = compute()
            folder = new_scratch_folder(df.sparkSession, "stage")
            df.write.parquet(folder.path)
            self._kept = (
                key,
                folder,
                folder.spark.read.schema(df.schema).parquet(folder.path),
            )
        return self._kept[2]

    def close(self) -> None:
        """Clear the cache and delete its staged folder."""
        if self._kept is not None:
            self._kept[1].remove()
        self._kept = None
