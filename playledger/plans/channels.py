"""Enrichment and aggregation of play sessions by channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from playledger.functions.keywords import UNKNOWN, channel_group
from playledger.functions.timestamps import day_of
from playledger.operators.aggregates import count_by_group
from playledger.operators.columns import pad_missing_columns, pick_description_column
from playledger.operators.joins import join_skewed, lookup_code
from playledger.operators.keys import union_keys
from playledger.plans.star import with_duration
from playledger.sources.catalog import CHANNELS, SESSIONS, Sources


def description_column(codes: DataFrame) -> Column:
    """Return the description column used to classify a code table's rows, or a null literal if it has none."""
    col_name = pick_description_column(codes)
    return col(col_name) if col_name else lit(None).cast("string")


def with_channel_group(
    sessions: DataFrame, channels: DataFrame, **exprs: Column
) -> DataFrame:
    """Add a non-null ``channel_group`` and any additional ``exprs`` evaluated on the channel table."""
    group = channel_group(description_column(channels))
    enriched = lookup_code(
        sessions, channels, "channel_code", channel_group=group, **exprs
    )
    return enriched.withColumn("channel_group", coalesce("channel_group", lit(UNKNOWN)))


def load_sessions(sources: Sources) -> DataFrame:
    """Load the typed source sessions and add ``duration_seconds`` and ``channel_group``."""
    return with_channel_group(with_duration(sources[SESSIONS]), sources[CHANNELS])


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count ``sessions`` per ``channel_group`` and ``day``, zero-filling gaps across the overall date range."""
    counts = (
        sessions.filter(isnotnull("start_datetime"))
        .groupBy("channel_group", day_of("start_datetime").alias("played"))
        .agg(count("*").alias("sessions"))
    )
    # These windows process at most four rows per calendar day. Each row is exploded to fill the gap after it.
    global_window = Window.partitionBy()
    group_window = Window.partitionBy("channel_group").orderBy("played")
    play_date = col("played")
    first_day = when(
        row_number().over(group_window) == 1, F.min(play_date).over(global_window)
    ).otherwise(play_date)
    last_day = coalesce(
        lead(play_date).over(group_window) - 1, F.max(play_date).over(global_window)
    )
    return (
        counts.withColumns({"first": unix_date(first_day), "last": unix_date(last_day)})
        .withColumn("day", explode(sequence("first", "last")))
        .withColumn("day", date_from_unix_date("day"))
        .withColumn(
            "sessions", when(col("day") == play_date, col("sessions")).otherwise(0)
        )
        .select("channel_group", "day", "sessions")
    )


def sessions_by_channel(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Count the sessions with a non-null id in each channel group.

    Falls back to grouping by channel code if the channel table has no description column.
    """
    sessions = pad_missing_columns(sessions, ["channel_code"])
    if pick_description_column(channels):
        classified = with_channel_group(sessions, channels)
    else:
        classified = sessions.withColumnRenamed("channel_code", "channel_group")
    return count_by_group(
        classified, "channel_group", "play_session_id", "session_count"
    )


def enrich_sessions(
    sessions: DataFrame,
    channels: DataFrame,
    statuses: DataFrame,
    registrations: DataFrame,
) -> DataFrame:
    """Enrich each session with channel and status descriptions, its channel group and an ``is_registered`` flag."""
    registered_users = union_keys([registrations], "user_id").withColumn(
        "has_account", lit(True)
    )
    projected = sessions.select(
        "play_session_id", "user_id", "start_datetime", "channel_code", "status_code"
    )
    enriched = join_skewed(projected, registered_users, ["user_id"], "left")
    enriched = with_channel_group(
        enriched, channels, channel_description=description_column(channels)
    )
    enriched = lookup_code(
        enriched,
        statuses,
        "status_code",
        status_description=description_column(statuses),
    )
    return enriched.select(
        "play_session_id",
        "user_id",
        "start_datetime",
        "channel_description",
        "status_description",
        "channel_group",
        isnotnull("has_account").alias("is_registered"),
    )
