"""Test that estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit, when

from playledger.analytics import estimates, jobs
from playledger.plans import billing
from playledger.plans.channels import load_sessions
from playledger.sources.catalog import (
    CHANNELS,
    PROFILES,
    SESSIONS,
    SUBSCRIPTIONS,
    Sources,
)
from tests.support import rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


@pytest.fixture(scope="module")
def sessions(spark, folder):
    return load_sessions(Sources.at(spark, folder)).collect()


def approx_count(true_count, relative_error, of=None):
    return pytest.approx(true_count, abs=max(2, relative_error * (of or true_count)))


def test_active_players(spark, folder, sessions):
    users_by_period = defaultdict(list)
    for row in sessions:
        if row.user_id is not None and row.start_datetime:
            for period in (
                f"{row.start_datetime:%Y-%m-%d}",
                f"{row.start_datetime:%Y-%m}",
                "all",
            ):
                users_by_period[row.channel_group, period].append(row.user_id)
    expected = [
        (*key, len(users), approx_count(len(set(users)), 0.05))
        for key, users in sorted(users_by_period.items())
    ]
    assert rows(jobs.approx_active_players(spark, folder)) == expected


def test_plan_adoption(spark, folder):
    sources = Sources.at(spark, folder)
    groups = defaultdict(list)
    for row in billing.with_terms(
        sources[SUBSCRIPTIONS], billing.load_plan_terms(sources)
    ).collect():
        if row.start_date and row.billing_type:
            groups[row.start_date.year, row.billing_type].append(
                row.user_registration_id
            )
    expected = [
        (*group, len(ids), approx_count(len(set(ids) - {None}), 0.03))
        for group, ids in sorted(groups.items())
    ]
    assert rows(jobs.approx_plan_adoption(spark, folder)) == expected


def test_duration_quantiles(spark, folder, sessions):
    groups = defaultdict(list)
    for row in sessions:
        if row.duration_seconds is not None and row.duration_seconds >= 0:
            groups[row.start_datetime.date().replace(day=1), row.channel_group].append(
                row.duration_seconds
            )
    quantile_rows = jobs.approx_duration_quantiles(spark, folder).collect()
    expected_counts = {group: len(durations) for group, durations in groups.items()}
    assert {
        (row.month, row.channel_group): row.sessions for row in quantile_rows
    } == expected_counts
    for row in quantile_rows:
        durations = sorted(groups[row.month, row.channel_group])
        for name, probability in estimates.QUANTILES.items():
            assert row[name] in durations
            assert (
                bisect_left(durations, row[name])
                <= (probability + 0.005) * row.sessions + 1
            )
            assert (
                bisect_right(durations, row[name])
                >= (probability - 0.005) * row.sessions - 1
            )


def test_heavy_hitters(spark, folder):
    sources, expected = Sources.at(spark, folder), []
    spec_by_key = {
        "user_id": SESSIONS,
        "user_registration_id": SUBSCRIPTIONS,
        "payment_detail_id": SUBSCRIPTIONS,
    }
    for key, spec in (spec_by_key | {"ip_address": PROFILES}).items():
        counts = Counter(
            value for (value,) in sources[spec].select(key).dropna().collect()
        )
        total = counts.total()
        expected += [
            (key, str(value), total, count)
            for value, count in counts.items()
            if 100 * count >= total
        ]
    assert rows(jobs.approx_heavy_keys(spark, folder)) == rows(expected)


def test_finds_heavy_hitter_at_exactly_one_percent_among_rare_keys(spark):
    key = when(col("id") % 100 == 0, -1).when(col("id") < 2100, -2).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=40).select(key.alias("key"))
    assert rows(estimates.find_heavy_hitters(df, "key")) == [
        ("-1", 200_000, 2000),
        ("-2", 200_000, 2079),
    ]


def test_channel_overlap(spark, folder, sessions):
    known_channels = {
        row.channel_code for row in Sources.at(spark, folder)[CHANNELS].collect()
    }
    players = defaultdict(set)
    for row in sessions:
        if row.user_id is not None and row.channel_code in known_channels:
            players[row.channel_code].add(row.user_id)
    expected = []
    for a, b in combinations(sorted(players), 2):
        union_size = len(players[a] | players[b])
        expected.append(
            (
                a,
                b,
                approx_count(union_size, 0.03),
                approx_count(len(players[a] & players[b]), 0.03, of=union_size),
            )
        )
    assert rows(jobs.approx_channel_overlap(spark, folder)) == expected


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    sessions_df = spark.range(900_000).select(
        (col("id") % 600_000).alias("user_id"),
        when(col("id") < 500_000, "A").otherwise("B").alias("channel_code"),
        lit("Online").alias("channel_group"),
        date_add(lit("2024-01-01"), (col("id") % 7).cast("int"))
        .cast("timestamp_ntz")
        .alias("start_datetime"),
    )
    channels_df = spark.createDataFrame([("A",), ("B",)], "channel_code string")
    assert rows(estimates.channel_overlap(sessions_df, channels_df)) == [
        ("A", "B", approx_count(600_000, 0.03), approx_count(300_000, 0.03))
    ]
    sketches_df = estimates.daily_player_sketches(sessions_df)
    assert estimates.active_players(sketches_df).filter(
        "period = 'all'"
    ).first().players == approx_count(600_000, 0.05)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_stratified_sample_is_unbiased_and_weighted(spark, folder, sessions):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in sessions:
        if row.play_session_id is not None:
            strata[row.channel_group].add(row.play_session_id)
    for row in jobs.sample_sessions_for_review(spark, folder).collect():
        samples[row.channel_group].append(row)
    assert samples.keys() == strata.keys()
    for group, ids in strata.items():
        sampled_ids = {row.play_session_id for row in samples[group]}
        assert sampled_ids <= ids and len(sampled_ids) == len(samples[group]) == min(
            400, len(ids)
        )
        assert {(row.stratum_size, row.weight) for row in samples[group]} == {
            (len(ids), len(ids) / len(sampled_ids))
        }
        if len(ids) > 400:
            median_id = median(ids)
            assert (
                0.38
                <= sum(session_id <= median_id for session_id in sampled_ids) / 400
                <= 0.62
            )


def test_sample_is_independent_of_row_order_and_duplicates(spark, awkward_dir):
    sessions_df = load_sessions(Sources.at(spark, awkward_dir))
    sample = rows(estimates.sample_sessions(sessions_df, 5, seed=0))
    assert (
        rows(
            estimates.sample_sessions(
                sessions_df.union(sessions_df).repartition(5), 5, seed=0
            )
        )
        == sample
    )
    assert rows(estimates.sample_sessions(sessions_df, 5, seed=1)) != sample
