"""Tests for model accuracy on held-out data and for leakage of post-cutoff data."""

import random
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, when

from playledger.functions.timestamps import timestamp_literal
from playledger.models import cases, classifier, jobs, segments
from playledger.plans.billing import load_plan_terms
from playledger.plans.channels import load_sessions
from playledger.sources.catalog import REGISTRATIONS, SUBSCRIPTIONS, Sources
from tests.support import assert_same_rows, rows, write_sources


def compute_pairwise_auc(predictions, label_col):
    positives = np.array(
        [row.probability for row in predictions if row[label_col] is True]
    )
    negatives = np.array(
        [row.probability for row in predictions if row[label_col] is False]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def session(user_id, start, seconds=60, score=10):
    return (
        1,
        user_id,
        str(start),
        str(start + timedelta(seconds=seconds)),
        "W",
        "FIN",
        str(score),
        start,
    )


@pytest.mark.parametrize(
    "job, outcome, least",
    [
        (jobs.churn_model, "churned", 0.65),
        (jobs.conversion_model, "converted", 0.75),
        (jobs.session_outcome_model, "finished", 0.8),
    ],
)
def test_classifiers_meet_holdout_auc_and_match_after_reload(
    spark, data_dir, tmp_path, job, outcome, least
):
    run_job = partial(job, spark, str(data_dir / "sf0.01"))
    predictions = run_job(str(tmp_path)).collect()
    auc = compute_pairwise_auc(predictions, outcome)
    assert auc >= least
    assert all(0 <= row.probability <= 1 for row in predictions)
    metrics_df = spark.read.parquet(str(tmp_path / job.__name__ / "metrics"))
    assert metrics_df.first().area_under_roc == pytest.approx(auc, abs=1e-3)
    assert_same_rows(
        run_job(model_dir=str(tmp_path / job.__name__ / "model")), predictions
    )


def test_features_do_not_leak_post_cutoff_data(spark, awkward_dir):
    sources = Sources.at(spark, awkward_dir)
    cutoff = timestamp_literal(jobs.CUTOFF)
    terms = load_plan_terms(sources)
    registrations = sources[REGISTRATIONS]
    sessions = load_sessions(sources)
    subscriptions = sources[SUBSCRIPTIONS]

    def censor(df, start_col, end_col):
        history_df = df.where(isnull(start_col) | (col(start_col) <= cutoff))
        return history_df.withColumn(
            end_col, when(col(end_col) <= cutoff, col(end_col))
        )

    def build_features(sessions, subscriptions):
        churn = cases.build_churn_dataset(
            subscriptions, terms, registrations, sessions, [jobs.CUTOFF]
        ).drop("churned")
        return churn, cases.build_conversion_dataset(
            sessions, registrations, subscriptions, [jobs.CUTOFF]
        ).drop("converted")

    censored = build_features(
        censor(sessions, "start_datetime", "end_datetime"),
        censor(subscriptions, "start_date", "end_date"),
    )
    for full_df, censored_df in zip(build_features(sessions, subscriptions), censored):
        assert_same_rows(full_df, censored_df)


def test_examples_and_labels_match_brute_force(strained, awkward_dir):
    sources = Sources.at(strained, awkward_dir)
    cutoff = datetime(2024, 10, 1)
    horizon = datetime(2025, 1, 1)
    subs = sources[SUBSCRIPTIONS].dropna(subset="user_registration_id").collect()

    def get_active_accounts(day):
        return {
            s.user_registration_id
            for s in subs
            if (s.start_date or day) <= day < (s.end_date or datetime.max)
        }

    churn = [
        (account, account not in get_active_accounts(horizon))
        for account in get_active_accounts(cutoff)
    ]
    assert_same_rows(jobs.churn_model(strained, awkward_dir).drop("probability"), churn)

    user_by_account = dict(
        reversed(
            rows(
                sources[REGISTRATIONS]
                .select("user_registration_id", "user_id")
                .dropna()
            )
        )
    )

    def get_payers_before(day):
        return {
            user_by_account.get(s.user_registration_id)
            for s in subs
            if s.start_date and s.start_date < day
        }

    players = {
        s.user_id
        for s in load_sessions(sources).collect()
        if s.start_datetime and s.start_datetime < cutoff
    }
    conversion = [
        (user, user in get_payers_before(horizon))
        for user in players - get_payers_before(cutoff) - {None}
    ]
    assert_same_rows(
        jobs.conversion_model(strained, awkward_dir).drop("probability"), conversion
    )


@pytest.mark.parametrize("known", [[], [(True, "a")] * 3])
def test_classifier_handles_empty_or_single_class_training_data(spark, known):
    schema = "won boolean, f_kind string"
    model = classifier.fit(spark.createDataFrame(known, schema), "won")
    predictions_df = classifier.predict(
        model, spark.createDataFrame([(None, "a"), (None, None)], schema)
    )
    assert all(0 < row.probability < 1 for row in predictions_df.collect())


def test_segments_are_compact_and_match_after_reload(spark, data_dir, tmp_path):
    segments_df = jobs.player_segments(spark, str(data_dir / "sf0.01"), str(tmp_path))
    players = segments_df.toPandas()
    points = players[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[players.segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == players.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), players.segment].sum()
        <= 0.55 * (points**2).sum()
    )
    model_dir = str(tmp_path / "player_segments/model")
    assert_same_rows(
        jobs.player_segments(spark, str(data_dir / "sf0.01"), model_dir=model_dir),
        segments_df,
    )


@pytest.mark.parametrize(
    "lengths, used", [([], 0), ([5, 5], 1), ([5] * 40 + [6, 7, 9000], 4)]
)
def test_segmentation_handles_few_distinct_players(spark, tmp_path, lengths, used):
    sessions = [
        session(user, datetime(2024, 1, 1), seconds)
        for user, seconds in enumerate(lengths)
    ]
    assignments = jobs.player_segments(
        spark, write_sources(tmp_path, user_play_session=sessions)
    ).collect()
    assert (len(assignments), len({row.segment for row in assignments})) == (
        len(lengths),
        used,
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, tmp_path):
    predictions = jobs.forecast_daily_sessions(
        spark, str(data_dir / "sf0.01"), str(tmp_path)
    ).toPandas()
    metrics_df = spark.read.parquet(str(tmp_path / "forecast_daily_sessions/metrics"))
    overall_metrics = metrics_df.where(isnull("channel_group")).first()
    assert len(predictions) == 4 * 28
    assert overall_metrics.forecast_error == pytest.approx(
        (predictions.forecast - predictions.actual).abs().mean()
    )
    assert overall_metrics.forecast_error < overall_metrics.last_week_error


def test_forecast_learns_weekly_seasonality_and_ignores_outage_and_post_cutoff_data(
    spark, tmp_path
):
    def get_volume(day):
        return 30 if day.weekday() >= 5 else 10

    cutoff = datetime(2025, 3, 1)
    days = [
        cutoff - timedelta(days=days_ago) for days_ago in range(1, 200) if days_ago != 3
    ]
    sessions = [session(1, day) for day in days for _ in range(get_volume(day))] + [
        session(1, cutoff)
    ] * 900
    forecast_df = jobs.forecast_daily_sessions(
        spark, write_sources(tmp_path, user_play_session=sessions)
    )
    assert rows(forecast_df) == [
        (
            "Unknown",
            day.date(),
            900 if day == cutoff else 0,
            pytest.approx(get_volume(day), rel=0.05),
        )
        for day in (cutoff + timedelta(days=days_ahead) for days_ahead in range(28))
    ]


def test_forecast_trains_on_history_older_than_one_year(spark, tmp_path):
    saturdays = [
        datetime(2025, 3, 1) - timedelta(weeks=weeks_ago) for weeks_ago in range(60, 70)
    ]
    source_dir = write_sources(
        tmp_path, user_play_session=[session(1, day) for day in saturdays * 10]
    )
    jobs.forecast_daily_sessions(spark, source_dir, str(tmp_path / "out"))
    model = spark.read.parquet(
        str(tmp_path / "out/forecast_daily_sessions/model")
    ).first()
    assert model.weekday_shares == pytest.approx([101 / 107] + [1 / 107] * 6)


def test_synthetic_bots_rank_above_humans_and_shared_account(strained, tmp_path):
    rng = random.Random(4)
    base_time = datetime(2024, 5, 1)
    sessions = []
    bot_ids = {101, 102, 103}
    for user in bot_ids:
        sessions += [
            session(
                user, base_time + timedelta(minutes=20 * n), rng.randint(44, 46), 400
            )
            for n in range(30)
        ]
    for user in [*range(1, 40)] * 8 + [0] * 300:
        start = base_time + timedelta(
            days=rng.randrange(5), minutes=rng.randrange(24 * 60)
        )
        sessions.append(
            session(user, start, rng.randint(60, 1500), rng.randint(0, 800))
        )
    sessions += [sessions[-1]] * 50 + [
        session(None, base_time),
        session(200, base_time, seconds=-5),
    ]
    # The IP address is synthetic test data.
    profiles = [(user, "192.0.2.9", None, None, base_time) for user in (101, 102)]
    source_dir = write_sources(
        tmp_path, user_play_session=sessions, user_profile=profiles
    )
    ranked = jobs.detect_automated_players(strained, source_dir).collect()
    assert {row.user_id for row in ranked if row.automation_score > 0.5} == bot_ids
    for row in ranked:
        assert row.place == 1 + sum(
            other.automation_score > row.automation_score for other in ranked
        )
    assert {row.user_id: row.users_at_address for row in ranked if row.ip_address} == {
        101: 2,
        102: 2,
    }
    assert len(ranked) == 43


@pytest.mark.parametrize(
    "job",
    [jobs.churn_model, jobs.forecast_daily_sessions, jobs.detect_automated_players],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
