"""Rank players by how likely their play is to be automated.

No labels are available, so the score is a weighted sum of four signals in [0, 1], each of which
can be verified manually against the player's games:

- ``steady_length``: consecutive games have the same duration, within 10%.
- ``steady_rhythm``: games in the same visit start at equal intervals, within 10%.
- ``fast_scoring``: points per second are far above those of the median player.
- ``night_play``: night hours account for a proportional share of the games, or more.

Each signal is smoothed towards 0 for players with few games, where it may be due to chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    percentile_approx,
)

from playledger.functions.numbers import clip
from playledger.functions.timestamps import duration_seconds
from playledger.operators.aggregates import greatest_by_key
from playledger.operators.joins import join_skewed
from playledger.operators.skew import detect_hot_keys
from playledger.operators.timeline import Timeline, last_before, next_value, sum_before
from playledger.sources.catalog import RECEIVED_AT
from playledger.sources.scratch import materialize

WEIGHTS = {
    "steady_length": 0.4,
    "steady_rhythm": 0.2,
    "fast_scoring": 0.3,
    "night_play": 0.1,
}

_TOLERANCE = 0.1
_VISIT_GAP_SECONDS = 1800
_NIGHT_HOURS = (1, 2, 3, 4, 5)
# The pace signal saturates at 1 at this multiple of the median pace.
_SATURATION_PACE_RATIO = 10.0
# Additive smoothing: each player gets this many extra games with no sign of automation.
_SMOOTHING_PSEUDOCOUNT = 3


def rank_players(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rank (``place``), score, signals and shared-IP user count of each player with a timed game."""
    features = materialize(_compute_behaviour_features(sessions))
    smoothed_games = col("games") + _SMOOTHING_PSEUDOCOUNT
    median_log_pace = features.agg(percentile_approx("log_pace", 0.5)).scalar()
    relative_pace = (col("log_pace") - median_log_pace) / log(
        lit(_SATURATION_PACE_RATIO)
    )
    scored = features.select(
        "user_id",
        "games",
        (col("same_lengths") / smoothed_games).alias("steady_length"),
        (col("same_intervals") / (col("mid_sitting") + _SMOOTHING_PSEUDOCOUNT)).alias(
            "steady_rhythm"
        ),
        (clip(relative_pace, 0, 1) * col("games") / smoothed_games).alias(
            "fast_scoring"
        ),
        clip(col("night_games") / smoothed_games * 24 / len(_NIGHT_HOURS), 0, 1).alias(
            "night_play"
        ),
    ).withColumn(
        "automation_score", sum(col(name) * weight for name, weight in WEIGHTS.items())
    )
    return (
        _with_rank(materialize(scored))
        .join(_count_users_per_ip(profiles), "user_id", "left")
        .select(
            "place",
            "user_id",
            "automation_score",
            "games",
            *WEIGHTS,
            "ip_address",
            "users_at_address"
        )
    )


def _compute_behaviour_features(sessions: DataFrame) -> DataFrame:
    start = col("start_datetime")
    end = col("end")
    seconds = col("seconds")
    games = (
        sessions.filter(isnotnull("user_id") & (start < col("end_datetime")))
        .groupBy(
            "user_id", "start_datetime"
        )  # Deduplicate resent reports of the same game.
        .agg(F.max("end_datetime").alias("end"), F.max("total_score").alias("score"))
        .withColumn("seconds", duration_seconds(start, end))
    )
    timeline = Timeline.of(
        games, ["user_id"], ["start_datetime"], detect_hot_keys(sessions, ["user_id"])
    )
    prev_interval = col("since_last")
    next_interval = col("until_next")
    is_mid_visit = (prev_interval <= _VISIT_GAP_SECONDS) & (
        next_interval <= _VISIT_GAP_SECONDS
    )
    return (
        timeline.measure(
            last_start=last_before(start),
            last_seconds=last_before(seconds),
            next_start=next_value(start),
        )
        .rows.withColumn("since_last", duration_seconds(col("last_start"), start))
        .withColumn("until_next", duration_seconds(start, col("next_start")))
        .groupBy("user_id")
        .agg(
            count("*").alias("games"),
            count_if(_is_within_tolerance(seconds, col("last_seconds"))).alias(
                "same_lengths"
            ),
            count_if(is_mid_visit).alias("mid_sitting"),
            count_if(
                is_mid_visit & _is_within_tolerance(prev_interval, next_interval)
            ).alias("same_intervals"),
            count_if(hour(start).isin(*_NIGHT_HOURS)).alias("night_games"),
            avg(log(col("score") / seconds)).alias("log_pace"),
        )
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Rank players by descending score without moving them all to one partition. Ties share a rank."""
    score_counts = scored.groupBy("automation_score").agg(count("*").alias("players"))
    score_counts = score_counts.withColumns(
        {"board": lit(0), "descending": -col("automation_score")}
    )
    timeline = Timeline.of(score_counts, ["board"], ["descending"], hot=lit(True))
    ranks = timeline.measure(ahead=sum_before("players")).rows.withColumn(
        "place", col("ahead") + 1
    )
    return join_skewed(
        scored, ranks.select("automation_score", "place"), ["automation_score"]
    )


def _count_users_per_ip(profiles: DataFrame) -> DataFrame:
    valid_profiles = profiles.dropna(subset=["user_id", "ip_address"])
    latest = greatest_by_key(
        valid_profiles, ["user_id"], [RECEIVED_AT, "ip_address"]
    ).drop(RECEIVED_AT)
    return join_skewed(
        latest,
        latest.groupBy("ip_address").agg(count("*").alias("users_at_address")),
        ["ip_address"],
    )


def _is_within_tolerance(left: Column, right: Column) -> Column:
    return F.abs(left - right) <= _TOLERANCE * greatest(left, right)
