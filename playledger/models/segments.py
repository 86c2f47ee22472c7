"""Cluster players by session count, session duration and mobile share."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playledger.functions.keywords import MOBILE_APP
from playledger.sources.scratch import materialize

FEATURES = ("log_sessions", "log_duration", "mobile_share")
MODEL_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, scale array<double>"
)

_MAX_ITERATIONS = 100

_log = logging.getLogger(__name__)


def player_features(sessions: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` for each player from sessions with a non-negative duration."""
    return (
        sessions.filter(isnotnull("user_id") & (col("duration_seconds") >= 0))
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_sessions"),
            log1p(avg("duration_seconds")).alias("log_duration"),
            avg((col("channel_group") == MOBILE_APP).cast("int")).alias("mobile_share"),
        )
    )


def fit(players: DataFrame, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Run k-means on standardized features. Return one row per segment with its centroid and scaling parameters."""
    scales = (
        when(F.min(name) < F.max(name), try_divide(lit(1), stddev_pop(name)))
        for name in FEATURES
    )
    scaling = players.agg(
        array(*map(avg, FEATURES)).alias("mean"),
        array(*map(zeroifnull, scales)).alias("scale"),
    ).first()
    distinct = materialize(players.groupBy(*FEATURES).agg(count("*").alias("weight")))
    points = distinct.select(
        array_to_vector(array(*_standardize_features(scaling))).alias("features"),
        "weight",
    )
    centroids = [row.features.toArray() for row in points.take(num_segments + 1)]
    if (
        len(centroids) > num_segments
    ):  # Otherwise every distinct point is its own centroid.
        kmeans = KMeans(
            k=num_segments,
            weightCol="weight",
            seed=seed,
            initSteps=num_segments,
            tol=2e-3,
        )
        model = kmeans.setMaxIter(_MAX_ITERATIONS).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            _log.warning(
                "The segments had not settled after %d iterations", _MAX_ITERATIONS
            )
        centroids = model.clusterCenters()
    sorted_centroids = sorted(centroid.tolist() for centroid in centroids)
    rows = [
        (segment_id, centroid, scaling.mean, scaling.scale)
        for segment_id, centroid in enumerate(sorted_centroids)
    ]
    return players.sparkSession.createDataFrame(rows, MODEL_SCHEMA).coalesce(1)


def assign_segments(players: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each player the ``segment`` with the nearest centroid, using a model returned by :func:`fit`."""
    distances = [
        struct(
            sum(
                (value - coord) ** 2
                for value, coord in zip(_standardize_features(row), row.centre)
            ).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in model.collect()
    ]
    nearest = (
        array_min(array(*distances))["segment"] if distances else lit(None).cast("int")
    )
    return players.withColumn("segment", nearest)


def _standardize_features(scaling: Row) -> list[Column]:
    return [
        (col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, scaling.mean, scaling.scale)
    ]
