"""Star schema of six dimensions and three fact tables, with natural keys and no history tracking.

The builders take typed source tables. Columns missing from a source are omitted from the output, except
in ``dim_user``, which always has all four of its columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playledger.functions.timestamps import duration_seconds
from playledger.operators.columns import (
    DESCRIPTION_COLUMNS,
    pad_missing_columns,
    project_available,
)
from playledger.operators.joins import join_left_suffixed
from playledger.operators.keys import append_stub_members
from playledger.sources.catalog import (
    CHANNELS,
    FREQUENCIES,
    PAYMENTS,
    PLANS,
    PROFILES,
    RECEIVED_AT,
    REGISTRATIONS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
    Sources,
)


def dim_user(
    profiles: DataFrame, registrations: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return profiles with a non-null ID, plus a stub row per user found only in registrations or sessions."""
    members = pad_missing_columns(profiles, PROFILES.columns).dropna(subset="user_id")
    return append_stub_members(members, [registrations, sessions], "user_id").select(
        *PROFILES.columns
    )


def dim_plan(plans: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Enrich plans with their payment frequency descriptions."""
    enriched_df = join_left_suffixed(
        plans, dimension(frequencies), FREQUENCIES.key, ("", "_freq")
    )
    return project_available(enriched_df, (*PLANS.columns, *DESCRIPTION_COLUMNS))


def dimension(source_df: DataFrame) -> DataFrame:
    """Drop the arrival timestamp and remove exact duplicates. Distinct rows that share a key are all kept."""
    return source_df.drop(RECEIVED_AT).distinct()


def build_fact(source_df: DataFrame) -> DataFrame:
    """Drop the arrival timestamp and keep all rows, including duplicates and rows that fail quality checks."""
    return source_df.drop(RECEIVED_AT)


def with_duration(sessions: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` if both the start and end timestamp columns are present."""
    if not {"start_datetime", "end_datetime"} <= set(sessions.columns):
        return sessions
    return sessions.withColumn(
        "duration_seconds", duration_seconds(col("start_datetime"), col("end_datetime"))
    )


Builders = dict[str, Callable[[Sources], DataFrame]]

DIMENSIONS: Builders = {
    "dim_user": lambda sources: dim_user(
        sources[PROFILES], sources[REGISTRATIONS], sources[SESSIONS]
    ),
    "dim_user_registration": lambda sources: dimension(sources[REGISTRATIONS]),
    "dim_payment_frequency": lambda sources: dimension(sources[FREQUENCIES]),
    "dim_plan": lambda sources: dim_plan(sources[PLANS], sources[FREQUENCIES]),
    "dim_channel": lambda sources: dimension(sources[CHANNELS]),
    "dim_status": lambda sources: dimension(sources[STATUSES]),
}
FACTS: Builders = {
    "fact_play_session": lambda sources: with_duration(build_fact(sources[SESSIONS])),
    "fact_user_plan": lambda sources: build_fact(sources[SUBSCRIPTIONS]),
    "fact_payment_detail": lambda sources: build_fact(sources[PAYMENTS]),
}
TABLES: Builders = DIMENSIONS | FACTS

# Sort key for each table that is written in sorted order.
SORT_KEYS = {"dim_user": "user_id"}


def build_star_schema(sources: Sources) -> dict[str, DataFrame]:
    """Return all nine tables as lazy DataFrames, keyed by table name."""
    return {name: builder(sources) for name, builder in TABLES.items()}
