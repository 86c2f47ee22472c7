"""Streaming jobs over play session records."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnotnull, lit, sequence, year

from playledger.analytics.common import filter_valid_sessions
from playledger.functions.timestamps import day_of, hour_of, interval_literal
from playledger.operators.checks import check_status
from playledger.operators.intervals import number_spans
from playledger.operators.skew import detect_hot_keys
from playledger.plans.channels import with_channel_group
from playledger.plans.star import with_duration
from playledger.quality.screening import VIOLATION_FLAGS, with_violation_flags
from playledger.sources.catalog import FINISHED, RECEIVED_AT, SESSIONS
from playledger.sources.stored_table import Layout, StoredTable
from playledger.streaming.core import (
    StreamJob,
    add_up,
    append_to_files,
    for_each_batch,
    merge_each_batch,
)

# Counter columns of the data quality monitor, in the same order as VIOLATION_FLAGS.
VIOLATION_COUNTERS = (
    "null_session_ids",
    "null_user_ids",
    "null_channels",
    "null_statuses",
    "unknown_channels",
    "unknown_statuses",
    "reversed_intervals",
)

# Exclusive upper bound on the number of day buckets a visit can span.
_MAX_SPAN = 1_000_000


def ingest_sessions(
    sessions: DataFrame, channels: DataFrame, out_dir: str
) -> StreamJob:
    """Append each typed session record exactly once, enriched with its duration and channel group."""
    fact_df = with_channel_group(with_duration(sessions), channels).select(
        *SESSIONS.columns, "duration_seconds", "channel_group", RECEIVED_AT
    )
    return append_to_files(fact_df, f"{out_dir}/sessions")


def sessions_by_channel(
    sessions: DataFrame, channels: DataFrame, out_dir: str
) -> StreamJob:
    """Count total and finished sessions per hour and channel group. Late records update their start hour."""
    has_id = isnotnull("play_session_id")
    increments_df = with_channel_group(
        sessions.filter(isnotnull("start_datetime")), channels
    ).select(
        hour_of("start_datetime").alias("hour_start"),
        "channel_group",
        has_id.cast("bigint").alias("session_count"),
        (has_id & col("status_code").eqNullSafe(FINISHED))
        .cast("bigint")
        .alias("finished"),
    )
    keys = ["hour_start", "channel_group"]
    aggregate_counts = partial(
        add_up, keys=keys, measures=["session_count", "finished"]
    )
    table = StoredTable(
        sessions.sparkSession,
        f"{out_dir}/counts",
        increments_df.schema,
        year(day_of("hour_start")),
    )
    return StreamJob(
        merge_each_batch(increments_df, table, keys, aggregate_counts), table.read
    )


def dq_monitor(
    sessions: DataFrame, channels: DataFrame, statuses: DataFrame, out_dir: str
) -> StreamJob:
    """Count violations of each session data quality check per arrival day. Violations do not stop the stream."""
    increments_df = with_violation_flags(sessions, channels, statuses).select(
        day_of(RECEIVED_AT).alias("received_day"),
        lit(1).cast("bigint").alias("row_count"),
        *(
            col(flag).cast("bigint").alias(counter)
            for flag, counter in zip(VIOLATION_FLAGS, VIOLATION_COUNTERS, strict=True)
        ),
    )

    def aggregate_violations(df: DataFrame) -> DataFrame:
        totals_df = add_up(df, ["received_day"], ["row_count", *VIOLATION_COUNTERS])
        return totals_df.withColumn(
            "status", check_status(greatest(*VIOLATION_COUNTERS))
        )

    schema = aggregate_violations(increments_df).schema
    table = StoredTable(
        sessions.sparkSession, f"{out_dir}/report", schema, year("received_day")
    )
    return StreamJob(
        merge_each_batch(increments_df, table, ["received_day"], aggregate_violations),
        table.read,
    )


def dedupe_sessions(sessions: DataFrame, out_dir: str) -> StreamJob:
    """Deduplicate and append session records with a non-null ID, no matter how late a duplicate arrives."""
    records_df = sessions.filter(isnotnull(SESSIONS.key)).select(*SESSIONS.columns)
    return append_to_files(records_df.dropDuplicates(), f"{out_dir}/distinct_reports")


def sessionize_visits(
    sessions: DataFrame, out_dir: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Group each user's sessions into visits. A visit ends when no new session starts within ``gap``.

    Each new session becomes a single-session visit and is merged with stored visits close to it in time.
    The partition value encodes a visit's first day bucket and the number of additional buckets it spans,
    so each micro-batch reads only the partitions that overlap its own day buckets.
    """
    start = col("start_datetime")
    new_visits_df = filter_valid_sessions(sessions).select(
        "user_id",
        start.alias("first_start"),
        start.alias("last_start"),
        lit(1).cast("bigint").alias("sessions"),
        col("total_score").alias("best_score"),
    )
    layout = Layout.of(sessions.sparkSession, out_dir)
    first_bucket = layout.by_day("first_start")
    last_bucket = layout.by_day("last_start")
    table = StoredTable(
        sessions.sparkSession,
        f"{out_dir}/visits",
        new_visits_df.schema,
        first_bucket * _MAX_SPAN + last_bucket - first_bucket,
    )
    buckets_within_gap = sequence(
        *(
            layout.by_day(col("first_start") + interval_literal(offset))
            for offset in (-gap, gap)
        )
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_buckets = sorted(
            row[0]
            for row in batch_df.select(explode(buckets_within_gap)).distinct().collect()
        )

        def overlaps_batch(partition: int) -> bool:
            start_bucket, span = divmod(partition, _MAX_SPAN)
            return bisect_left(batch_buckets, start_bucket) < bisect_right(
                batch_buckets, start_bucket + span
            )

        table.merge(
            batch_df,
            ["user_id"],
            partial(merge_visits, gap=gap),
            batch_id,
            list(filter(overlaps_batch, table.partitions())),
        )

    return StreamJob(for_each_batch(new_visits_df, table, merge_batch), table.read)


def merge_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's visits that overlap or are at most ``gap`` apart."""
    agg_exprs = (
        F.max("last_start").alias("last_start"),
        F.sum("sessions").alias("sessions"),
        F.max("best_score").alias("best_score"),
    )
    starts_df = visits.groupBy("user_id", "first_start").agg(*agg_exprs)
    spans_df = number_spans(
        starts_df,
        "user_id",
        "first_start",
        "last_start",
        hot=detect_hot_keys(visits, ["user_id"]),
        gap=gap,
    )
    return (
        spans_df.groupBy("user_id", "span_no")
        .agg(F.min("first_start").alias("first_start"), *agg_exprs)
        .drop("span_no")
    )
