"""Incremental jobs that maintain tables based on row arrival time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.incremental import users
from playledger.incremental.sessions import DailySummary, SessionFact
from playledger.plans.channels import load_sessions
from playledger.sources.catalog import (
    PROFILES,
    SESSIONS,
    Sources,
    filter_received_between,
)
from playledger.sources.scratch import output_dir, save


def append_stub_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate profiles to one row per user, and add a stub member for each player without a profile."""
    sources = Sources.at(spark, source_dir)
    return users.first_profiles_with_stubs(sources[PROFILES], sources[SESSIONS])


def dim_user_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 user dimension, with one row per user and validity period."""
    history = users.profile_history(Sources.at(spark, source_dir)[PROFILES])
    return save(history, f"{output_dir(spark, out_dir)}/dim_user_history")


def sessions_with_profile_as_of(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each session with its player's profile version as of the session start."""
    sources = Sources.at(spark, source_dir)
    enriched = users.with_profile_as_of(sources[SESSIONS], sources[PROFILES])
    return save(enriched, f"{output_dir(spark, out_dir)}/sessions_with_profile")


def dim_user_snapshot_diff(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the change feed between the cutoff and current snapshots of the user dimension."""
    sources = Sources.at(spark, source_dir)
    return users.changes_since(sources[PROFILES], sources[SESSIONS], cutoff)


def upsert_fact_sessions(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Upsert the session reports received in a date range into the session fact table."""
    fact = SessionFact(spark, output_dir(spark, out_dir))
    fact.merge(
        filter_received_between(Sources.at(spark, source_dir)[SESSIONS], since, until)
    )
    return fact.sessions.read()


def backfill_late_sessions(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Write the daily summary as of the cutoff, backfill late-arriving sessions and return old and new counts."""
    sessions = load_sessions(Sources.at(spark, source_dir))
    out_dir = output_dir(spark, out_dir)
    cutoff_summary = DailySummary(spark, out_dir, "daily_summary_at_cutoff")
    summary = DailySummary(spark, out_dir)
    baseline = cutoff_summary.refresh(filter_received_between(sessions, None, cutoff))
    summary.start_from(cutoff_summary)
    previous_counts = baseline.select(
        "day", "channel_group", col("session_count").alias("previous_count")
    )
    return summary.refresh(sessions).join(
        previous_counts, ["day", "channel_group"], "left"
    )
