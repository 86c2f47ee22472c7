"""Reports on game session outcomes, scores and concurrency."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    posexplode,
    shiftright,
    struct,
    try_divide,
    when,
)

from playledger.analytics.common import bit, filter_valid_sessions, play_seconds
from playledger.functions.timestamps import day_of, exact_seconds, month_of
from playledger.operators.aggregates import alias_columns, sum_or_zero, top_per_group
from playledger.operators.joins import join_lookup
from playledger.operators.quantiles import exact_quantiles
from playledger.operators.skew import detect_hot_keys
from playledger.operators.timeline import Timeline, max_before, next_value, sum_before
from playledger.sources.catalog import FINISHED


def outcome_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, players, duration and score by month, channel group and status, with all subtotals.

    Players are stored as bitmaps of 64 consecutive ids per row. Bitmaps merge exactly with bitwise OR,
    so the eight grouping sets are computed from them instead of from eight copies of every session.
    """
    dimensions = ("month", "channel_group", "status_code")
    measures = {
        "sessions": count("play_session_id"),
        "seconds": F.sum(play_seconds()),
        "timed": count(play_seconds()),
        "points": F.sum(col("total_score").cast("decimal(19,0)")),
        "scored": count("total_score"),
    }
    base_aggregates = (
        sessions.withColumns(
            {"month": month_of("start_datetime"), "block": shiftright("user_id", 6)}
        )
        .groupBy("block", *dimensions)
        .agg(
            bit_or(bit(col("user_id").bitwiseAND(63))).alias("players"),
            *alias_columns(measures),
        )
    )
    level = col("grouping_level")
    group_cols = (
        when(level.bitwiseAND(mask) == 0, col(name)).alias(name)
        for name, mask in zip(dimensions, (4, 2, 1))
    )
    return (
        base_aggregates.withColumn("grouping_level", explode(lit(list(range(8)))))
        .groupBy("block", level, *group_cols)
        .agg(
            bit_or("players").alias("players"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .groupBy(level, *dimensions)
        .agg(
            F.sum("sessions").alias("session_count"),
            sum_or_zero(bit_count("players")).alias("players"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
            try_divide(F.sum("points").cast("double"), F.sum("scored")).alias(
                "mean_score"
            ),
        )
    )


def monthly_leaderboard(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top players per month and channel group by best finished score, breaking ties by earliest start."""
    finished = filter_valid_sessions(sessions).filter(
        (col("status_code") == FINISHED) & isnotnull("total_score")
    )
    # Bitwise NOT reverses the sort order of scores and, unlike negation, cannot overflow.
    best_game = F.min(
        struct(bitwise_not("total_score"), "start_datetime", "total_score")
    )
    best_scores = finished.groupBy(
        "user_id", month_of("start_datetime").alias("month"), "channel_group"
    ).agg(
        best_game["total_score"].alias("best_score"),
        best_game["start_datetime"].alias("achieved_at"),
    )
    sort_keys = [desc("best_score"), asc("achieved_at"), asc("user_id")]
    leaderboards = top_per_group(
        best_scores, ["month", "channel_group"], sort_keys, top_n
    )
    return leaderboards.select(
        "month", "channel_group", "place", "user_id", "best_score", "achieved_at"
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return peak concurrency, measured at session start times, for each day on which a session starts.

    The running count is range-partitioned with equal numbers of timestamps, so bursts do not cause skew.
    """
    start = col("start_datetime")
    end = col("end_datetime")
    events = (
        sessions.filter(start < end)
        .select(posexplode(array(end, start)).alias("is_start", "at"))
        .groupBy("at")
        .agg(
            F.sum("is_start").alias("started"),
            F.sum(col("is_start") * 2 - 1).alias("change"),
        )
    )
    running_totals = (
        Timeline.of(events, [], ["at"], hot=lit(True))
        .measure(before=sum_before("change"))
        .rows
    )
    concurrency = col("before") + col("change")
    return (
        running_totals.filter(col("started") > 0)
        .groupBy(day_of("at").alias("day"))
        .agg(
            F.sum("started").alias("started"),
            F.max(concurrency).alias("peak"),
            min_by("at", struct(-concurrency, "at")).alias("peak_at"),
        )
    )


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Return players with overlapping sessions, and their play time with and without double counting."""
    start = col("start_datetime")
    end = col("end_datetime")
    max_prior_end = col("reach")
    sort_keys = ["start_datetime", "end_datetime"]
    intervals = (
        sessions.filter(isnotnull("user_id") & (start < end))
        .select("user_id", *sort_keys)
        .distinct()
    )
    timeline = Timeline.of(
        intervals, ["user_id"], sort_keys, detect_hot_keys(sessions, ["user_id"])
    )
    newly_covered_seconds = exact_seconds(
        greatest(start, max_prior_end), greatest(end, max_prior_end)
    )
    return (
        timeline.measure(reach=max_before(end), next_start=next_value(start))
        .rows.groupBy("user_id")
        .agg(
            count("*").alias("intervals"),
            count_if((max_prior_end > start) | (col("next_start") < end)).alias(
                "overlapping"
            ),
            F.sum(exact_seconds(start, end)).cast("double").alias("total_seconds"),
            F.sum(newly_covered_seconds).cast("double").alias("covered_seconds"),
        )
        .filter(col("overlapping") > 0)
    )


def score_outliers(sessions: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return scores more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3 of their group."""
    group_cols = ["channel_group", "status_code"]
    scored_sessions = sessions.filter(
        isnotnull("total_score") & isnotnull("status_code")
    )
    q1 = col("q1")
    q3 = col("q3")
    score = col("total_score")
    quartiles = exact_quantiles(
        scored_sessions,
        group_cols,
        "total_score",
        {"q1": Decimal("0.25"), "q3": Decimal("0.75")},
    )
    # A bound that overflows bigint becomes null and correctly flags no rows.
    bounds = quartiles.select(
        *group_cols,
        ceil(q1 - iqr_multiplier * (q3 - q1)).try_cast("bigint").alias("lowest"),
        floor(q3 + iqr_multiplier * (q3 - q1)).try_cast("bigint").alias("highest"),
        q1.cast("double"),
        q3.cast("double"),
    )
    return (
        join_lookup(scored_sessions, bounds, group_cols, "inner")
        .filter((score < col("lowest")) | (score > col("highest")))
        .select("play_session_id", "user_id", *group_cols, score, q1, q3)
    )
