"""Row-level validation of sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playledger.functions.periods import is_reversed
from playledger.operators.joins import lookup_code
from playledger.plans.star import with_duration
from playledger.sources.catalog import SESSIONS
from playledger.sources.scratch import materialize

VIOLATION_FLAGS = (
    "null_session_id",
    "null_user_id",
    "null_channel",
    "null_status",
    "unknown_channel",
    "unknown_status",
    "reversed_interval",
)


def with_violation_flags(
    sessions: DataFrame, channels: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Add a non-null boolean column for each of :data:`VIOLATION_FLAGS`. Supports batch and streaming input."""
    joined_df = lookup_code(sessions, channels, "channel_code", is_channel=lit(True))
    joined_df = lookup_code(joined_df, statuses, "status_code", is_status=lit(True))
    return joined_df.withColumns(
        {
            "null_session_id": isnull("play_session_id"),
            "null_user_id": isnull("user_id"),
            "null_channel": isnull("channel_code"),
            "null_status": isnull("status_code"),
            "unknown_channel": isnotnull("channel_code") & isnull("is_channel"),
            "unknown_status": isnotnull("status_code") & isnull("is_status"),
            "reversed_interval": is_reversed(
                col("start_datetime"), col("end_datetime")
            ),
        }
    ).drop("is_channel", "is_status")


def validate_sessions(
    raw_df: DataFrame, channels: DataFrame, statuses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw sessions into accepted rows (typed) and rejected rows (raw, with their ``reasons``)."""
    flagged_df = with_violation_flags(
        SESSIONS.parse(raw_df.withColumn("raw", struct("*"))), channels, statuses
    )
    reasons = concat_ws(",", *(when(col(flag), flag) for flag in VIOLATION_FLAGS))
    rejection = when(
        greatest(*VIOLATION_FLAGS), col("raw").withField("reasons", reasons)
    )
    # Materialize so the source is parsed once for both outputs. Only rejected rows retain their raw values.
    validated_df = materialize(
        flagged_df.select(*raw_df.columns, rejection.alias("rejection"))
    )
    accepted_df = with_duration(
        validated_df.filter(isnull("rejection")).drop("rejection")
    )
    return accepted_df, validated_df.filter(isnotnull("rejection")).select(
        "rejection.*"
    )
