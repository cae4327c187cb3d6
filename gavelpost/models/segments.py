"""Bidder segmentation for tailoring reminder policies."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
)

from gavelpost.domain import DEFAULT_RUN_TIME
from gavelpost.functions.money import sum_money
from gavelpost.functions.times import calendar_days_between, moment
from gavelpost.operators.eligibility import filter_billed_invoices, is_pending
from gavelpost.sources.tables import Source, Tables, read_tables
from gavelpost.storage.scratch import resolve_output_folder, stage
from gavelpost.storage.versions import new_version

__all__ = ["bidder_segments"]

FEATURE_COLUMNS = ("invoices", "pending", "spend", "idle_days")


def bidder_segments(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_RUN_TIME,
    out: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster bidders by recency, frequency and monetary value (RFM) and pending invoice count.

    K-means runs on the log-transformed, standardised features. The scaler and centroids are
    saved as a Spark ML pipeline model in ``bidder_segments``.
    """
    profiles = stage(_build_bidder_profiles(read_tables(spark, source), now))
    features_df = profiles.withColumn(
        "point", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, predictionCol="segment", seed=1, maxIter=50, solver="row"
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_default_to_origin(features_df))
    with new_version(
        resolve_output_folder(spark, out) / "bidder_segments"
    ) as version_dir:
        model.save((version_dir / "model").path)
    return model.transform(features_df).select(*profiles.columns, "segment")


def _default_to_origin(features_df: DataFrame) -> DataFrame:
    """Replace empty input, which cannot be fitted, with a single point at the origin."""
    if not features_df.isEmpty():
        return features_df
    origin = array_to_vector(array_repeat(lit(0.0), len(FEATURE_COLUMNS)))
    return features_df.sparkSession.range(1).select(origin.alias("point"))


def _build_bidder_profiles(tables: Tables, now: datetime) -> DataFrame:
    idle_days = calendar_days_between(F.max("invoice_date"), moment(now))
    return (
        filter_billed_invoices(tables.invoice, tables.codes)
        .where(col("invoice_date").isNotNull())
        .groupBy("bidder_id")
        .agg(
            count("*").alias("invoices"),
            count_if(is_pending(tables.codes)).alias("pending"),
            greatest(sum_money("bid_total"), lit(0)).alias("spend"),
            greatest(idle_days, lit(0)).alias("idle_days"),
        )
    )
