"""Filters and column expressions shared across reports."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from playledger.functions.keywords import CHANNEL_GROUPS
from playledger.functions.periods import is_active
from playledger.functions.timestamps import timestamp_literal


def filter_valid_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a non-null user id and start time."""
    return sessions.filter(isnotnull("user_id") & isnotnull("start_datetime"))


def play_seconds() -> Column:
    """The duration of a session, or null if it ends before it starts."""
    return when(col("duration_seconds") >= 0, col("duration_seconds"))


def is_active_on(day: date) -> Column:
    """Return whether a subscription is active at midnight at the start of ``day``."""
    return is_active(col("start_date"), col("end_date"), timestamp_literal(day))


def aggregate_by_channel_group(agg_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``(value, channel_group)`` by applying ``agg_fn`` to each group's membership predicate.

    This computes the channel group breakdown within a per-player aggregation, which avoids a shuffle.
    """
    return array(
        *(
            struct(
                agg_fn(col("channel_group") == group).alias("value"),
                lit(group).alias("channel_group"),
            )
            for group in CHANNEL_GROUPS
        )
    )


def bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
