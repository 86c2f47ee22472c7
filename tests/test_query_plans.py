"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, make_dt_interval

from playledger.analytics import games
from playledger.analytics import jobs as analytics
from playledger.extracts import jobs as extracts
from playledger.functions.timestamps import timestamp_literal
from playledger.operators.checks import run_checks
from playledger.plans import jobs as plans
from playledger.plans import star
from playledger.plans.rules import WAREHOUSE_RULES
from playledger.quality import jobs as quality
from playledger.quality.screening import validate_sessions
from playledger.sources.catalog import CHANNELS, SESSIONS, STATUSES, Sources


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.gross_revenue,
        plans.describe_sessions,
        extracts.dq_extract_files,
        quality.reversed_intervals,
        quality.enrich_subscriptions,
        quality.daily_volume_anomalies,
        analytics.daily_active_subscriptions,
        analytics.monthly_revenue_by_plan,
        analytics.sessions_by_billing_type,
        analytics.overlapping_sessions,
        analytics.score_outliers,
        analytics.approx_channel_overlap,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_parsing_in_filters(
    spark, awkward_dir, job
):
    plan = get_query_plan(job(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert not re.search(r"Condition ?: .*regexp_extract", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_query_plan(analytics.rolling_active_players(spark, awkward_dir))
    assert "ReadSchema: struct<user_id:bigint,start_datetime:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_pricing_does_not_shuffle_subscriptions(spark, awkward_dir):
    assert not re.search(
        r"\bExchange\b", get_query_plan(plans.subscription_revenue(spark, awkward_dir))
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(analytics.monthly_leaderboard(spark, awkward_dir)),
    )


def test_large_tables_are_salted_instead_of_broadcast(strained, awkward_dir):
    plan = get_query_plan(quality.enrich_subscriptions(strained, awkward_dir))
    assert "Broadcast" not in plan and "SPARK_PARTITION_ID" in plan


def test_checks_scan_each_source_once_plus_once_for_user_dimension(spark, awkward_dir):
    report_df = run_checks(
        star.build_star_schema(Sources.delivered(spark, awkward_dir)), WAREHOUSE_RULES
    )
    leaves = report_df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if leaves.apply(n).nodeName().startswith("Scan parquet")
    ]
    scanned_files = [
        scan.relation().inputFiles()[0].rsplit("/", 1)[1] for scan in scans
    ]
    assert scanned_files.count("user_play_session.parquet") == 2
    assert scanned_files.count("user_plan.parquet") == 1


def test_accepted_and_rejected_sessions_are_not_reparsed(spark, awkward_dir):
    sources = Sources.delivered(spark, awkward_dir)
    output_dfs = validate_sessions(
        sources.raw(SESSIONS), sources[CHANNELS], sources[STATUSES]
    )
    assert not any("regexp_extract" in get_query_plan(df) for df in output_dfs)
    assert sum(df.count() for df in output_dfs) == sources.raw(SESSIONS).count()


def test_peak_concurrency_splits_single_hour_across_partitions(strained):
    start, end = (
        timestamp_literal("2024-05-01 12:00:00")
        + make_dt_interval(secs=col("id") + offset)
        for offset in (0, 100)
    )
    sessions_df = strained.range(3000).select(
        start.alias("start_datetime"), end.alias("end_datetime")
    )
    peaks_df = games.peak_concurrent_sessions(sessions_df)
    assert [row[1:] for row in peaks_df.collect()] == [
        (3000, 100, datetime(2024, 5, 1, 12, 1, 39))
    ]
    partition_counts = (
        strained.read.parquet(*peaks_df.inputFiles())
        .groupBy("_piece")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) >= 4
        and max(row["count"] for row in partition_counts) < 1000
    )
