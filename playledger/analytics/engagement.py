"""Player engagement metrics: active players, retention and streaks.

Sessions are first deduplicated to one row per player and day or month. This bounds each player's
window partition by the number of days or months, however many sessions a shared account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from playledger.analytics.common import filter_valid_sessions
from playledger.functions.timestamps import day_of, month_index, month_of

WINDOW_DAYS = {"daily_players": 1, "weekly_players": 7, "monthly_players": 30}


def rolling_active_players(sessions: DataFrame) -> DataFrame:
    """Compute exact distinct player counts over the last 1, 7 and 30 days for each day with activity.

    On any date, a player is counted only through their most recent active day. Each active day
    is carried forward until the player's next one, so plain sums can replace distinct counts.
    """
    max_window_days = max(WINDOW_DAYS.values())
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        _distinct_play_days(sessions)
        .withColumn(
            "stands_for", least(datediff(next_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "stands_for")
        .agg(count("*").alias("players"))
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("players"))).alias(name)
                for name, days in WINDOW_DAYS.items()
            )
        )
        .filter(isnotnull("daily_players"))
        .withColumn("stickiness", col("daily_players") / col("monthly_players"))
    )


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each player's first active month."""
    player_months = (
        filter_valid_sessions(sessions)
        .select("user_id", month_of("start_datetime").alias("month"))
        .distinct()
    )
    return (
        player_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(count("*").alias("active_players"))
        .withColumn(
            "cohort_size",
            F.max("active_players").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_players") / col("cohort_size"))
    )


def play_streaks(sessions: DataFrame) -> DataFrame:
    """Count each player's streaks of consecutive active days and return the longest (the earliest if tied)."""
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    return (
        _distinct_play_days(sessions)
        .withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(count("*").cast("int").alias("days"), F.min("day").alias("first_day"))
        .groupBy("user_id")
        .agg(
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            min_by("first_day", struct(-col("days"), "first_day")).alias(
                "streak_start"
            ),
        )
        .withColumn("streak_end", date_add("streak_start", col("longest_days") - 1))
    )


def _distinct_play_days(sessions: DataFrame) -> DataFrame:
    return (
        filter_valid_sessions(sessions)
        .select("user_id", day_of("start_datetime").alias("day"))
        .distinct()
    )
