"""Model training jobs. The ``model`` and any ``metrics`` are written to ``<out_dir>/<job name>``.

Given the ``model_dir`` of a previous run, a job skips training and scores with the saved model.
"""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.periods import add_months
from playledger.functions.timestamps import timestamp_literal
from playledger.models import automation, cases, classifier, forecast, segments
from playledger.plans.billing import load_plan_terms
from playledger.plans.channels import load_sessions
from playledger.plans.star import with_duration
from playledger.sources.catalog import PROFILES, SESSIONS, SUBSCRIPTIONS, Sources
from playledger.sources.scratch import materialize, output_dir, save

CUTOFF = date(2024, 10, 1)

_log = logging.getLogger(__name__)


def churn_model(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which subscribed accounts will have no active subscription a quarter after the cutoff."""
    sources = Sources.at(spark, source_dir)
    tables = (
        sources[SUBSCRIPTIONS],
        load_plan_terms(sources),
        sources.accounts(),
        sources[SESSIONS],
    )
    dataset = cases.build_churn_dataset(*tables, _train_and_test_cutoffs(cutoff))
    return _train_and_evaluate(
        *_split_train_test(dataset, cutoff),
        "churned",
        _job_output_dir(spark, out_dir, "churn_model"),
        model_dir,
    )


def conversion_model(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which free players will start their first subscription in the quarter after the cutoff."""
    sources = Sources.at(spark, source_dir)
    tables = (load_sessions(sources), sources.accounts(), sources[SUBSCRIPTIONS])
    dataset = cases.build_conversion_dataset(*tables, _train_and_test_cutoffs(cutoff))
    return _train_and_evaluate(
        *_split_train_test(dataset, cutoff),
        "converted",
        _job_output_dir(spark, out_dir, "conversion_model"),
        model_dir,
    )


def session_outcome_model(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict from duration, score and channel whether each game on or after the cutoff was finished."""
    sessions = cases.build_outcome_dataset(
        with_duration(Sources.at(spark, source_dir)[SESSIONS])
    )
    is_train = col("start_datetime") < timestamp_literal(cutoff)
    out_dir = _job_output_dir(spark, out_dir, "session_outcome_model")
    return _train_and_evaluate(
        sessions.filter(is_train),
        sessions.filter(~is_train),
        "finished",
        out_dir,
        model_dir,
    )


def player_segments(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    count: int = 4,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster players into segments by session count, session duration and mobile share."""
    players = materialize(
        segments.player_features(load_sessions(Sources.at(spark, source_dir)))
    )
    if model_dir:
        return segments.assign_segments(players, spark.read.parquet(model_dir))
    out_dir = _job_output_dir(spark, out_dir, "player_segments")
    return segments.assign_segments(
        players, save(segments.fit(players, count), f"{out_dir}/model")
    )


def forecast_daily_sessions(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 3, 1),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily session counts per channel group, starting at the cutoff."""
    out_dir = _job_output_dir(spark, out_dir, "forecast_daily_sessions")
    counts = materialize(
        forecast.daily_counts(load_sessions(Sources.at(spark, source_dir)), cutoff)
    )
    predictions = forecast.predict(
        save(forecast.fit(counts), f"{out_dir}/model"), counts, cutoff, days
    )
    metrics = save(forecast.compute_forecast_errors(predictions), f"{out_dir}/metrics")
    for row in metrics.collect():
        _log.info("Forecasting sessions: %s", row.asDict())
    return predictions.drop("last_week")


def detect_automated_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank players by signs of automation in their timing, game duration and scoring pace."""
    sources = Sources.at(spark, source_dir)
    return automation.rank_players(sources[SESSIONS], sources[PROFILES])


def _train_and_test_cutoffs(cutoff: date) -> list[date]:
    """Return the train and test cutoffs, one horizon apart so all training labels are known by the test cutoff."""
    return [add_months(cutoff, -cases.HORIZON_MONTHS), cutoff]


def _split_train_test(dataset: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    dataset = materialize(dataset)
    is_test = col("cutoff") == cutoff
    return dataset.filter(~is_test).drop("cutoff"), dataset.filter(is_test).drop(
        "cutoff"
    )


def _job_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return f"{output_dir(spark, out_dir)}/{job}"


def _train_and_evaluate(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    out_dir: str,
    model_dir: str | None,
) -> DataFrame:
    model = (
        PipelineModel.load(model_dir)
        if model_dir
        else classifier.train(train_df, label_col, f"{out_dir}/model")
    )
    return classifier.evaluate(model, test_df, label_col, out_dir)
