"""Train, save, score and evaluate binary classifiers.

All models are logistic regressions: the loss is convex, so the fit does not depend on how rows are
partitioned, and each iteration is one parallel pass. A dataset has one row per example, a boolean
label column and feature columns prefixed with ``f_``. String features are treated as categorical,
numeric features are used as is, and nulls are ignored.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    log2,
    signum,
    try_divide,
)

from playledger.operators.aggregates import build_cartesian_grid, sum_or_zero, union_all
from playledger.sources.scratch import materialize, save

FEATURE_PREFIX = "f_"

_HASH_SLOTS = 1 << 14
_MAX_ITERATIONS = 60
_ROC_STEPS = 100_000

_log = logging.getLogger(__name__)


def feature_names(dataset: DataFrame) -> list[str]:
    return [name for name in dataset.columns if name.startswith(FEATURE_PREFIX)]


def band(value: Column, per_doubling: int = 1) -> Column:
    """Bucketize a value on a log scale so that a linear model can capture nonlinear effects."""
    bucket = floor(signum(value) * log2(1 + F.abs(value.cast("double"))) * per_doubling)
    return coalesce(bucket.cast("string"), lit("none"))


def fit(dataset: DataFrame, label_col: str) -> PipelineModel:
    """Fit a model on the labelled rows. Duplicate examples are collapsed into one weighted row."""
    feature_cols = feature_names(dataset)
    labelled = (
        dataset.filter(isnotnull(label_col))
        .groupBy(label_col, *feature_cols)
        .agg(count("*").alias("weight"))
    )
    # Add one synthetic example per class so the fit is defined when a class is missing or the dataset is empty.
    prior = build_cartesian_grid(
        dataset.sparkSession, {label_col: [False, True], "weight": [1]}
    )
    examples = materialize(
        union_all([labelled, prior]).withColumn("label", col(label_col).cast("double"))
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASH_SLOTS
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.02, maxIter=_MAX_ITERATIONS, family="binomial"
    )
    model = regression.fit(hasher.transform(examples))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "The model of %s had not converged after %d iterations",
            label_col,
            _MAX_ITERATIONS,
        )
    return PipelineModel([hasher, model])


def predict(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Replace the feature columns with the predicted ``probability`` of the positive class."""
    passthrough_cols = dataset.drop(*feature_names(dataset)).columns
    return model.transform(dataset).select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("probability")
    )


def area_under_roc(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ``positives, negatives, area_under_roc``, computed from a fixed-size score histogram."""
    positives = col("positives")
    negatives = col("negatives")
    histogram = scored.groupBy(
        floor(col("probability") * _ROC_STEPS).alias("step")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return histogram.withColumn("right_pairs", positives * negatives_below).agg(
        sum_or_zero(positives).alias("positives"),
        sum_or_zero(negatives).alias("negatives"),
        try_divide(F.sum("right_pairs"), total_pairs).alias("area_under_roc"),
    )


def train(dataset: DataFrame, label_col: str, model_dir: str) -> PipelineModel:
    """Fit a model and save it so that it can be reloaded for scoring with ``PipelineModel.load``."""
    model = fit(dataset, label_col)
    model.write().overwrite().save(model_dir)
    return model


def evaluate(
    model: PipelineModel, dataset: DataFrame, label_col: str, out_dir: str
) -> DataFrame:
    """Write predictions to ``scores`` and their ROC AUC on the labelled rows to ``metrics``."""
    scored = save(predict(model, dataset), f"{out_dir}/scores")
    metrics = save(area_under_roc(scored, label_col), f"{out_dir}/metrics")
    _log.info("Predicting %s: %s", label_col, metrics.first().asDict())
    return scored
