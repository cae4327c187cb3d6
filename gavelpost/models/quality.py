"""Model evaluation metrics computed on holdout data."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from gavelpost.operators.ordered import scan_in_order
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import require_latest_version

log = logging.getLogger(__name__)

_METRICS_FILE = "quality.json"


def save_metrics(model_dir: StoragePath, metrics: Mapping[str, object]) -> None:
    """Log the metrics and save them with the latest model version."""
    (require_latest_version(model_dir) / _METRICS_FILE).create(json.dumps(metrics))
    log.info("quality of the model in %s: %s", model_dir.path, metrics)


def load_metrics(model_dir: StoragePath) -> dict:
    """Load the metrics saved with the latest model version."""
    return json.loads((require_latest_version(model_dir) / _METRICS_FILE).read_text())


def compute_ranking_metrics(holdout_df: DataFrame) -> dict:
    """Compute the ROC AUC of ``prediction`` against ``label``; None if either class is missing.

    AUC is the fraction of positive-negative pairs that are ranked correctly; ties count as half.
    """
    label_counts = holdout_df.groupBy("prediction").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    ranked = scan_in_order(
        label_counts, [], ["prediction"], sums={"beaten": col("negatives")}
    )
    concordant = col("positives") * (col("beaten") - col("negatives") / 2)
    totals = ranked.agg(
        F.sum("positives"), F.sum("negatives"), F.sum(concordant)
    ).first()
    positives, negatives, concordant_pairs = (total or 0 for total in totals)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"rows": positives + negatives, "area_under_roc": auc}


def compute_error_metrics(
    holdout_df: DataFrame, actual: Column, predicted: Column, guess: Column
) -> dict:
    """Compute the mean absolute error of the predictions and of the constant baseline ``guess``."""
    errors = holdout_df.select(
        F.abs(actual - predicted).alias("model"), F.abs(actual - guess).alias("guess")
    )
    metrics = errors.agg(
        count("model").alias("rows"),
        avg("model").alias("mean_absolute_error"),
        avg("guess").alias("baseline_error"),
    )
    return metrics.first().asDict()
