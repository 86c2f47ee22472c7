"""Arrival latency and volume anomaly checks for session records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lag,
    lit,
    sort_array,
    when,
)

from playledger.functions.timestamps import duration_seconds
from playledger.sources.catalog import RECEIVED_AT

# Exclusive upper bound of each band, in seconds. A delay is assigned to the first matching band.
DELAY_BANDS = {
    "early": 0,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
    "longer": float("inf"),
}


def arrival_delays(sessions: DataFrame) -> DataFrame:
    """Return the arrival delay distribution per channel group, measured from session end (or start, if null)."""
    delay = col("delay")
    band = coalesce(
        *(when(delay < limit, name) for name, limit in DELAY_BANDS.items()),
        lit("unknown"),
    )
    band_stats = (
        sessions.withColumn(
            "delay",
            duration_seconds(
                coalesce("end_datetime", "start_datetime"), col(RECEIVED_AT)
            ),
        )
        .groupBy("channel_group", band.alias("delay_band"))
        .agg(count("*").alias("sessions"), F.max(delay).alias("max_delay_seconds"))
    )
    share = col("sessions") / F.sum("sessions").over(
        Window.partitionBy("channel_group")
    )
    return band_stats.select(
        "channel_group",
        "delay_band",
        "sessions",
        share.alias("share"),
        "max_delay_seconds",
    )


def detect_volume_anomalies(daily_counts: DataFrame, factor: float = 2.0) -> DataFrame:
    """Flag drops and spikes against the same-weekday median of the previous four weeks. Dates must have no gaps."""
    window = Window.partitionBy("channel_group").orderBy("day")
    lagged_counts = sort_array(
        array(*(lag("sessions", 7 * weeks).over(window) for weeks in range(1, 5)))
    )
    sessions = col("sessions")
    baseline = col("baseline")
    history = col("history")
    volume_status = (
        when(sessions < baseline / factor, "drop")
        .when(sessions > baseline * factor, "spike")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("history", lagged_counts)
        .filter(
            history[0].isNotNull()
        )  # Nulls sort first, so this drops the first four weeks.
        .select(
            "channel_group",
            "day",
            sessions,
            ((history[1] + history[2]) / 2).alias("baseline"),
        )
        .withColumn("verdict", volume_status)
    )
