"""User dimension history. Profile rows with the same arrival time are ordered by their attributes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playledger.functions.timestamps import OPEN_START_DATE, timestamp_literal
from playledger.operators.aggregates import dedupe_by_key, greatest_by_key, union_all
from playledger.operators.intervals import join_as_of
from playledger.operators.keys import append_stub_members
from playledger.operators.skew import combine_hot_keys, detect_hot_keys
from playledger.operators.timeline import Timeline, last_before, next_value, sum_before
from playledger.sources.catalog import PROFILE_ATTRIBUTES, RECEIVED_AT
from playledger.sources.scratch import materialize


def first_profiles_with_stubs(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each user's earliest profile, or a stub member for users who appear only in sessions."""
    first_profiles = dedupe_by_key(
        profiles.filter(isnotnull("user_id")),
        ["user_id"],
        [RECEIVED_AT, *PROFILE_ATTRIBUTES],
    )
    return append_stub_members(first_profiles.drop(RECEIVED_AT), [sessions], "user_id")


def profile_history(profiles: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per user and period of unchanged attributes."""
    attributes = struct(*PROFILE_ATTRIBUTES)
    deduplicated = greatest_by_key(
        profiles.filter(isnotnull("user_id")),
        ["user_id", RECEIVED_AT],
        PROFILE_ATTRIBUTES,
    )
    return (
        Timeline.of(
            deduplicated,
            ["user_id"],
            [RECEIVED_AT],
            detect_hot_keys(profiles, ["user_id"]),
        )
        .measure(previous=last_before(attributes))
        .then(lambda df: df.filter(~attributes.eqNullSafe(col("previous"))))
        .measure(earlier_versions=sum_before(lit(1)), valid_to=next_value(RECEIVED_AT))
        .rows.select(
            "user_id",
            (col("earlier_versions") + 1).cast("int").alias("version_no"),
            *PROFILE_ATTRIBUTES,
            col(RECEIVED_AT).alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def with_profile_as_of(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each session to the latest :func:`profile_history` version effective at or before its start.

    The as-of join orders sessions and versions on one timeline per user, so each session matches at most
    one version. ``link_state`` gives the reason when there is no match.
    """
    versions = materialize(profile_history(profiles).drop("valid_to", "is_current"))
    version_events = versions.withColumns(
        {"start_datetime": col("valid_from"), "link_state": lit("linked")}
    )
    pre_profile_sentinels = versions.filter(col("version_no") == 1).select(
        "user_id",
        timestamp_literal(OPEN_START_DATE).alias("start_datetime"),
        lit("before_profile").alias("link_state"),
    )
    session_starts = sessions.select("play_session_id", "user_id", "start_datetime")
    has_join_keys = isnotnull("user_id") & isnotnull("start_datetime")
    hot_keys = combine_hot_keys(
        detect_hot_keys(sessions, ["user_id"], versions),
        detect_hot_keys(versions, ["user_id"], sessions),
    )
    joined = join_as_of(
        session_starts.filter(has_join_keys),
        union_all([version_events, pre_profile_sentinels]),
        "user_id",
        "start_datetime",
        hot=hot_keys,
    )
    null_key_sessions = session_starts.filter(~has_join_keys).withColumn(
        "link_state", lit("unplaced")
    )
    return union_all(
        [joined.fillna({"link_state": "no_profile"}), null_key_sessions]
    ).select(
        *session_starts.columns,
        "version_no",
        "valid_from",
        *PROFILE_ATTRIBUTES,
        "link_state",
    )


def user_observations(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ``user_id, received_at, profile`` for each row with a user id. Session rows have a null profile.

    The maximum ``profile`` per user is the current one. Supports both batch and streaming DataFrames.
    """
    profile = struct(RECEIVED_AT, *PROFILE_ATTRIBUTES).alias("profile")
    observations = union_all(
        [
            profiles.select("user_id", RECEIVED_AT, profile),
            sessions.select("user_id", RECEIVED_AT),
        ]
    )
    return observations.filter(isnotnull("user_id"))


def changes_since(profiles: DataFrame, sessions: DataFrame, cutoff: date) -> DataFrame:
    """Return users who were added, given a first profile or updated by rows received on or after ``cutoff``."""
    is_before_cutoff = col(RECEIVED_AT) < timestamp_literal(cutoff)
    old, new = col("old"), col("new")
    snapshots = (
        user_observations(profiles, sessions)
        .groupBy("user_id")
        .agg(
            bool_or(is_before_cutoff).alias("was_known"),
            F.max(when(is_before_cutoff, col("profile"))).alias("old"),
            F.max("profile").alias("new"),
        )
    )
    changed_columns = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in PROFILE_ATTRIBUTES),
    )
    change_type = (
        when(~col("was_known"), "added")
        .when(old.isNull() & new.isNotNull(), "filled")
        .when(changed_columns != "", "changed")
    )
    return snapshots.select(
        "user_id",
        change_type.alias("change_type"),
        *(new[name].alias(name) for name in PROFILE_ATTRIBUTES),
        changed_columns.alias("changed_columns"),
    ).filter(isnotnull("change_type"))
