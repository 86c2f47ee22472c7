"""Forecast daily sessions as a smoothed weekly level times each weekday's share of the week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    first,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)

from playledger.functions.timestamps import day_of

SMOOTHING_FACTORS = [0.2, 0.3, 0.4, 0.6, 0.8, 1.0]


def daily_counts(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Count ``sessions`` per ``channel_group`` and ``offset`` (days from the cutoff, negative for history)."""
    offset = datediff(day_of("start_datetime"), lit(cutoff)).alias("offset")
    return (
        sessions.groupBy("channel_group", offset)
        .agg(count("*").alias("sessions"))
        .dropna()
    )


def fit(counts: DataFrame) -> DataFrame:
    """Fit ``weekday_shares``, ``smoothing`` and ``weekly_level`` for each channel group with history.

    The history runs from the week of the group's first session to the cutoff. Each weekly level is a
    trimmed mean that excludes the highest and lowest day, so it is robust to one outage or promotion.
    Levels are exponentially smoothed with the factor that minimizes the group's historical error.
    """
    group_window = Window.partitionBy("channel_group")
    weekday_window = Window.partitionBy("channel_group", "weekday")
    # Add-one smoothing stabilizes the weekday shares of small groups.
    share = (F.sum("sessions").over(weekday_window) + 1) / (
        F.sum("sessions").over(group_window) + 7
    )
    trimmed_levels = F.slice(
        sort_array(collect_list(col("sessions") / col("share"))), 2, 5
    )
    first_week = floor(F.min("offset") / 7).alias("first_week")
    groups = counts.filter(col("offset") < 0).groupBy("channel_group").agg(first_week)
    histories = (
        _fill_missing_days(groups, counts, 7 * col("first_week"), -1)
        .withColumn("share", share)
        .groupBy("channel_group", floor(col("offset") / 7).alias("week"))
        .agg(
            (aggregate(trimmed_levels, lit(0.0), lambda acc, x: acc + x) / 5).alias(
                "level"
            ),
            _collect_sorted("share", by="weekday").alias("weekday_shares"),
        )
        .groupBy("channel_group", "weekday_shares")
        .agg(_collect_sorted("level", by="week").alias("levels"))
    )
    best_fit = array_min(
        transform(
            lit(SMOOTHING_FACTORS),
            lambda alpha: _exponential_smoothing(col("levels"), alpha),
        )
    )
    return (
        histories.withColumn("best", best_fit)
        .select("channel_group", "weekday_shares", "best.*")
        .drop("error")
    )


def predict(
    model: DataFrame, counts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return each day's ``forecast``, ``actual`` count and ``last_week`` baseline from the week before the cutoff."""
    weekday_window = Window.partitionBy("channel_group", "weekday").orderBy("offset")
    return (
        _fill_missing_days(model, counts, -7, horizon_days - 1)
        .withColumn("last_week", first("sessions").over(weekday_window))
        .filter(col("offset") >= 0)
        .select(
            "channel_group",
            date_add(lit(cutoff), "offset").alias("day"),
            col("sessions").alias("actual"),
            (col("weekly_level") * get("weekday_shares", "weekday")).alias("forecast"),
            "last_week",
        )
    )


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the seasonal naive baseline. The null group is the total."""
    return predictions.rollup("channel_group").agg(
        *(
            avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "last_week")
        )
    )


def _fill_missing_days(
    groups: DataFrame, counts: DataFrame, start_offset: Column | int, end_offset: int
) -> DataFrame:
    return (
        groups.withColumn(
            "offset", explode(sequence(lit(start_offset), lit(end_offset)))
        )
        .join(counts, ["channel_group", "offset"], "left")
        .fillna(0, "sessions")
        .withColumn("weekday", pmod("offset", lit(7)))
    )


def _collect_sorted(value_col: str, by: str) -> Column:
    return sort_array(collect_list(struct(by, value_col)))[value_col]


def _exponential_smoothing(levels: Column, alpha: Column) -> Column:
    """Return the total absolute one-step-ahead error, the smoothing factor and the final smoothed level."""

    def make_state(error: Column, level: Column) -> Column:
        return struct(
            error.alias("error"), alpha.alias("smoothing"), level.alias("weekly_level")
        )

    def update_state(acc: Column, level: Column) -> Column:
        residual = level - acc["weekly_level"]
        return make_state(
            acc["error"] + F.abs(residual), acc["weekly_level"] + alpha * residual
        )

    return aggregate(levels, make_state(lit(0.0), levels[0]), update_state)
