"""Approximate aggregations and sampling for tables where exact results are too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
    year,
)

from playledger.analytics.common import filter_valid_sessions
from playledger.functions.timestamps import day_of, month_of
from playledger.operators.aggregates import top_per_group
from playledger.operators.joins import lookup_code
from playledger.plans import billing
from playledger.sources.scratch import materialize

# A sketch with 2^k buckets has a relative standard error of about 2^(-k/2): 0.8% and 0.4%.
DAILY_SKETCH_BITS = 14
FINE_SKETCH_BITS = 16

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_TASKS_PER_MERGE = 1000


def daily_player_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog sketch of players (at most 16 KB) per day and channel group."""
    return (
        filter_valid_sessions(sessions)
        .groupBy(day_of("start_datetime").alias("day"), "channel_group")
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("user_id", DAILY_SKETCH_BITS).alias("sketch"),
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct players using only :func:`daily_player_sketches` output."""
    day = col("day").cast("string")
    return (
        sketches.withColumn("period", explode(array(day, day.substr(1, 7), lit("all"))))
        .groupBy("channel_group", "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
    )


def plan_adoption(subscriptions: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate distinct registrations by subscription start year and billing type."""
    started_subscriptions = billing.with_terms(
        subscriptions.filter(isnotnull("start_date")), terms, "inner"
    )
    return (
        _with_merge_group(started_subscriptions)
        .groupBy(
            year(day_of("start_date")).alias("start_year"),
            "billing_type",
            "merge_group",
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_registration_id", FINE_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("start_year", "billing_type")
        .agg(
            F.sum("rows").alias("subscriptions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_users"),
        )
    )


def duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per month and channel group."""
    quantiles = percentile_approx(
        "duration_seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.filter(col("duration_seconds") >= 0)
        .groupBy(month_of("start_datetime").alias("month"), "channel_group")
        .agg(
            count("*").alias("sessions"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, without shuffling the column.

    The first pass uses ``2 / min_share`` counters and yields up to that many candidates, with no false
    negatives. The second pass counts each candidate and groups all other values into one bucket.
    """
    values = df.select(key).filter(isnotnull(key))
    candidates = values.freqItems([key], min_share / 2).select(
        explode(f"{key}_freqItems").alias("candidate")
    )
    counts = (
        values.join(broadcast(candidates), col(key) == col("candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
    )
    is_heavy_hitter = isnotnull("candidate") & (
        col("estimated_rows") / col("total_rows") >= min_share
    )
    return counts.filter(is_heavy_hitter).select(
        col("candidate").cast("string").alias("key_value"),
        "total_rows",
        "estimated_rows",
    )


def channel_overlap(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Estimate the union and intersection player counts for each pair of known channels.

    The self-join runs on sketches, one per row of the channel lookup table, never on individual players.
    """
    matched_sessions = lookup_code(
        sessions.filter(isnotnull("user_id")), channels, "channel_code", "left_semi"
    )
    sketches = materialize(
        _with_merge_group(matched_sessions)
        .groupBy("channel_code", "merge_group")
        .agg(theta_sketch_agg("user_id", FINE_SKETCH_BITS).alias("sketch"))
        .groupBy("channel_code")
        .agg(theta_union_agg("sketch", FINE_SKETCH_BITS).alias("sketch"))
        .withColumn("number", row_number().over(Window.orderBy("channel_code")))
    )
    preceding_row_numbers = explode(sequence(lit(0), col("number") - 1))
    right_sketches = sketches.withColumn("number", preceding_row_numbers).toDF(
        "channel_b", "sketch_b", "number"
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", FINE_SKETCH_BITS)
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        sketches.toDF("channel_a", "sketch_a", "number")
        .join(right_sketches, "number")
        .select(
            "channel_a",
            "channel_b",
            union_size.alias("either_players"),
            least(overlap, union_size).alias("both_players"),
        )
    )


def sample_sessions(sessions: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Draw a stratified sample of ``sample_size`` distinct session ids per channel group, with sampling weights.

    The ids with the smallest seeded hashes are selected, so for a given seed the sample depends only on the ids.
    """
    sessions_with_id = sessions.filter(isnotnull("play_session_id"))
    session_ids = materialize(
        sessions_with_id.select("channel_group", "play_session_id").distinct()
    )
    strata = session_ids.groupBy("channel_group").agg(count("*").alias("stratum_size"))
    sort_keys = [xxhash64(lit(seed), "play_session_id"), col("play_session_id")]
    return (
        top_per_group(session_ids, ["channel_group"], sort_keys, sample_size)
        .drop("place")
        .join(strata, "channel_group")
        .withColumn(
            "weight", col("stratum_size") / least("stratum_size", lit(sample_size))
        )
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a key for two-stage merging. Each task emits a sketch per group, and no single task should read them all."""
    return df.withColumn("merge_group", floor(spark_partition_id() / _TASKS_PER_MERGE))
