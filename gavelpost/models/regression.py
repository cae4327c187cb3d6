"""A generalised linear model (GLM) with per-account and per-bidder offsets.

Bidder ids have too high a cardinality to fit one coefficient each in a single solver. Instead, a
GLM is fitted to the numeric features, and each account and bidder gets an offset estimated from
its own residuals, with stronger shrinkage towards zero for smaller samples. Offsets are plain
tables, computed by aggregation and applied with a join. Unseen ids get no offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, nvl

from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.storage.files import StoragePath
from gavelpost.storage.versions import new_version, require_latest_version

LOGISTIC = "binomial"
LINEAR = "gaussian"

# L2 regularisation strength for offsets; 1.0 is the weight of one example in a linear model.
_OFFSET_PRIOR = 1.0


@dataclass(frozen=True)
class ModelSpec:
    """The GLM family, non-null numeric ``features`` and id columns to fit offsets for, in order."""

    family: str
    features: tuple[str, ...]
    entities: tuple[str, ...]

    def mean(self, score: Column) -> Column:
        """Apply the inverse link function to convert a linear score to a prediction."""
        return 1 / (1 + exp(-score)) if self.family == LOGISTIC else score

    def curvature(self, mean: Column) -> Column:
        """Return one example's contribution to the Hessian of the loss for an offset."""
        return mean * (1 - mean) if self.family == LOGISTIC else lit(1.0)


def train(spec: ModelSpec, train_df: DataFrame, model_dir: StoragePath) -> None:
    """Fit the model to the ``label`` column and save it as a new version in ``model_dir``."""
    with new_version(model_dir) as version_dir:
        glm = _fit_regression(spec, train_df)
        glm.save((version_dir / "regression").path)
        scored = train_df.withColumn("_score", _linear_score(spec, glm))
        for entity in spec.entities:
            mean = spec.mean(col("_score"))
            offset = F.sum(col("label") - mean) / (
                F.sum(spec.curvature(mean)) + _OFFSET_PRIOR
            )
            offsets = scored.groupBy(entity).agg(offset.alias("offset"))
            offsets.write.parquet((version_dir / entity).path)
            scored = _add_offsets(scored, version_dir, entity)


def predict(spec: ModelSpec, rows: DataFrame, model_dir: StoragePath) -> DataFrame:
    """Add a ``prediction`` column to feature rows using the latest model in ``model_dir``."""
    version_dir = require_latest_version(model_dir)
    glm = GeneralizedLinearRegressionModel.load((version_dir / "regression").path)
    scored = rows.withColumn("_score", _linear_score(spec, glm))
    for entity in spec.entities:
        scored = _add_offsets(scored, version_dir, entity)
    return scored.withColumn("prediction", spec.mean(col("_score"))).drop("_score")


def _fit_regression(
    spec: ModelSpec, train_df: DataFrame
) -> GeneralizedLinearRegressionModel:
    augmented_df = union_all(
        [
            train_df.select("label", *spec.features),
            _build_pseudo_observations(spec, train_df),
        ]
    )
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    estimator = GeneralizedLinearRegression(family=spec.family, regParam=1e-6)
    return estimator.fit(assembler.transform(augmented_df))


def _build_pseudo_observations(spec: ModelSpec, train_df: DataFrame) -> DataFrame:
    """Build add-one smoothing rows: labels 0 and 1 at the origin and at each unit vector.

    These keep the fit well defined with an empty training set, a single class, a constant feature
    or perfect separation.
    """
    points = train_df.sparkSession.range(2 * (len(spec.features) + 1), numPartitions=1)
    axis = floor(col("id") / 2)
    one_hot_columns = {
        name: (axis == index).cast("double") for index, name in enumerate(spec.features)
    }
    label = (col("id") - 2 * axis).cast("double")
    return points.withColumns({"label": label, **one_hot_columns}).drop("id")


def _linear_score(spec: ModelSpec, glm: GeneralizedLinearRegressionModel) -> Column:
    weights = zip(spec.features, glm.coefficients.toArray().tolist())
    return sum((col(name) * weight for name, weight in weights), lit(glm.intercept))


def _add_offsets(scored: DataFrame, version_dir: StoragePath, entity: str) -> DataFrame:
    reader = version_dir.spark.read.schema(f"{entity} bigint, offset double")
    joined = lookup_join(
        scored, reader.parquet((version_dir / entity).path), entity, "left"
    )
    return joined.withColumn("_score", col("_score") + nvl("offset", lit(0.0))).drop(
        "offset"
    )
