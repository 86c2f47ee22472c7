"""Streaming jobs that combine profiles and sessions, which may arrive in either order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, pmod

from playledger.analytics.common import filter_valid_sessions
from playledger.functions.timestamps import day_bucket, interval_literal
from playledger.incremental.users import user_observations
from playledger.sources.catalog import PROFILE_ATTRIBUTES, PROFILES, RECEIVED_AT
from playledger.sources.stored_table import Layout, StoredTable
from playledger.streaming.core import StreamJob, append_to_files, merge_each_batch


def upsert_dim_user(
    profiles: DataFrame, sessions: DataFrame, out_dir: str
) -> StreamJob:
    """Upsert one row per user with the latest profile, or a stub row until a profile arrives."""
    observations_df = user_observations(profiles, sessions)
    partition_expr = Layout.of(profiles.sparkSession, out_dir).by_id("user_id")
    table = StoredTable(
        profiles.sparkSession,
        f"{out_dir}/users",
        observations_df.schema,
        partition_expr,
    )

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.min(RECEIVED_AT).alias(RECEIVED_AT), F.max("profile").alias("profile")
        )

    def read_dim_user() -> DataFrame:
        return table.read().select(
            PROFILES.key,
            *(f"profile.{name}" for name in PROFILE_ATTRIBUTES),
            isnull("profile").alias("is_stub"),
            col(RECEIVED_AT).alias("first_seen"),
        )

    return StreamJob(
        merge_each_batch(observations_df, table, ["user_id"], aggregate_by_user),
        read_dim_user,
    )


def join_plays_after_profile(
    profiles: DataFrame, sessions: DataFrame, out_dir: str, days: int, num_salts: int
) -> StreamJob:
    """Append a row for each session and profile update of a user where the session starts within ``days`` after it.

    Join state is keyed by user and a time bucket of ``days`` days, so a new row is compared only with rows
    close in time. Sessions are salted across ``num_salts`` keys, and profile updates are replicated to all of them.
    ``days`` and ``num_salts`` must not change after the first run.
    """
    start = col("start_datetime")
    received_at = col("profile_received_at")
    plays_df = filter_valid_sessions(sessions).select(
        "user_id",
        "play_session_id",
        start,
        day_bucket(start, days).alias("slot"),
        pmod(F.hash("play_session_id", start, RECEIVED_AT), lit(num_salts)).alias(
            "salt"
        ),
    )
    profile_updates_df = (
        profiles.filter(isnotnull("user_id"))
        .select("user_id", col(RECEIVED_AT).alias("profile_received_at"))
        .dropDuplicates()
        .withColumn(
            "slot",
            explode(
                array(day_bucket(received_at, days), day_bucket(received_at, days) + 1)
            ),
        )
        .withColumn("salt", explode(lit(list(range(num_salts)))))
    )
    joined_df = plays_df.join(profile_updates_df, ["user_id", "slot", "salt"])
    matched_df = joined_df.filter(
        (start >= received_at)
        & (start < received_at + interval_literal(timedelta(days=days)))
    )
    return append_to_files(
        matched_df.select("user_id", received_at, "play_session_id", start),
        f"{out_dir}/matches",
    )
