"""Entry points for the streaming jobs.

Each job monitors the ``inbox`` landing zone for new files and writes its tables and checkpoints to ``out_dir``.
Jobs that need lookup tables read them from ``source_dir`` at startup.
"""

from pyspark.sql import SparkSession

from playledger.functions.periods import DEFAULT_YEAR, Year
from playledger.plans.billing import load_plan_terms
from playledger.sources.catalog import (
    CHANNELS,
    PROFILES,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
    Sources,
)
from playledger.streaming import revenue, sessions, users
from playledger.streaming.core import Inbox, StreamJob, with_rocksdb_state_store


def stream_ingest_sessions(
    spark: SparkSession, source_dir: str, inbox: Inbox, out_dir: str
) -> StreamJob:
    """Append incoming sessions to the typed session fact table with exactly-once semantics."""
    return sessions.ingest_sessions(
        inbox.read(spark, SESSIONS), Sources.at(spark, source_dir)[CHANNELS], out_dir
    )


def stream_sessions_by_channel(
    spark: SparkSession, source_dir: str, inbox: Inbox, out_dir: str
) -> StreamJob:
    """Maintain hourly session counts per channel group."""
    return sessions.sessions_by_channel(
        inbox.read(spark, SESSIONS), Sources.at(spark, source_dir)[CHANNELS], out_dir
    )


def stream_dq_monitor(
    spark: SparkSession, source_dir: str, inbox: Inbox, out_dir: str
) -> StreamJob:
    """Run session data quality checks continuously and report the results by ingestion date."""
    sources = Sources.at(spark, source_dir)
    return sessions.dq_monitor(
        inbox.read(spark, SESSIONS), sources[CHANNELS], sources[STATUSES], out_dir
    )


def stream_revenue_by_plan(
    spark: SparkSession,
    source_dir: str,
    inbox: Inbox,
    out_dir: str,
    year: int = DEFAULT_YEAR,
) -> StreamJob:
    """Maintain each plan's adoption and its revenue for the given year."""
    spark = with_rocksdb_state_store(spark)
    plan_terms = load_plan_terms(Sources.at(spark, source_dir))
    return revenue.revenue_by_plan(
        inbox.read(spark, SUBSCRIPTIONS), plan_terms, out_dir, Year(year)
    )


def stream_dedupe_sessions(
    spark: SparkSession, inbox: Inbox, out_dir: str
) -> StreamJob:
    """Deduplicate redelivered session records while preserving corrections."""
    return sessions.dedupe_sessions(
        inbox.read(with_rocksdb_state_store(spark), SESSIONS), out_dir
    )


def stream_play_visits(spark: SparkSession, inbox: Inbox, out_dir: str) -> StreamJob:
    """Sessionize each player's games into visits, using a 30-minute gap between game starts."""
    return sessions.sessionize_visits(inbox.read(spark, SESSIONS), out_dir)


def stream_upsert_dim_user(
    spark: SparkSession, inbox: Inbox, out_dir: str
) -> StreamJob:
    """Upsert the user dimension, inserting stub rows for unknown players until their profiles arrive."""
    return users.upsert_dim_user(
        inbox.read(spark, PROFILES), inbox.read(spark, SESSIONS), out_dir
    )


def stream_plays_after_profile(
    spark: SparkSession, inbox: Inbox, out_dir: str, days: int = 7, salts: int = 8
) -> StreamJob:
    """Emit the games played within ``days`` days after a profile is created or updated.

    The join key is salted to spread a skewed user, such as a shared guest account, across ``salts`` tasks.
    """
    spark = with_rocksdb_state_store(spark)
    return users.join_plays_after_profile(
        inbox.read(spark, PROFILES), inbox.read(spark, SESSIONS), out_dir, days, salts
    )
