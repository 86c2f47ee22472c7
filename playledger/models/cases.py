"""Labelled datasets for the three classifiers. Features use only data received before each row's ``cutoff``.

Rows for multiple cutoffs are built together so that training and scoring share one scan.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from playledger.analytics.common import filter_valid_sessions
from playledger.analytics.players import first_subscriptions
from playledger.functions.keywords import MOBILE_APP, ONLINE
from playledger.functions.periods import fill_open_interval, is_active
from playledger.functions.timestamps import whole_days
from playledger.models.classifier import band
from playledger.operators.aggregates import alias_columns
from playledger.operators.joins import join_skewed
from playledger.plans import billing
from playledger.sources.catalog import FINISHED, RECEIVED_AT

HORIZON_MONTHS = 3


def build_churn_dataset(
    subscriptions: DataFrame,
    terms: DataFrame,
    registrations: DataFrame,
    sessions: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Return registrations with an active subscription, labelled ``churned`` if none is active a quarter later."""
    start, end = fill_open_interval(col("start_date"), col("end_date"))
    cutoff = _cutoff()
    active_at_cutoff = is_active(start, end, cutoff)
    latest_plan = F.max(
        when(active_at_cutoff, struct("start_date", "plan_id", "billing_type"))
    )
    accounts = (
        _explode_cutoffs(
            billing.with_terms(
                subscriptions.filter(isnotnull("user_registration_id")), terms
            ),
            cutoffs,
        )
        .groupBy("user_registration_id", "cutoff")
        .agg(
            (~bool_or(is_active(start, end, _horizon_end()))).alias("churned"),
            count_if(active_at_cutoff).alias("running"),
            latest_plan["plan_id"].cast("string").alias("f_plan"),
            latest_plan["billing_type"].alias("f_billing_type"),
            log1p(whole_days(latest_plan["start_date"], cutoff)).alias(
                "f_days_on_plan"
            ),
            log1p(count_if((start <= cutoff) & (end <= cutoff))).alias("f_ended_plans"),
        )
        .filter(col("running") > 0)
        .withColumn("f_several_plans", col("running") > 1)
    )
    accounts_with_owner = accounts.join(
        billing.registration_owners(registrations), "user_registration_id", "left"
    )
    play_features = _play_features(sessions, cutoffs)
    return join_skewed(
        accounts_with_owner, play_features, ["user_id", "cutoff"], "left"
    ).drop("user_id", "running")


def build_conversion_dataset(
    sessions: DataFrame,
    registrations: DataFrame,
    subscriptions: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Return players with no prior subscription, labelled ``converted`` if they subscribe within a quarter."""
    channel_shares = {
        "f_share_mobile": _share_before_cutoff(col("channel_group") == MOBILE_APP),
        "f_share_online": _share_before_cutoff(col("channel_group") == ONLINE),
    }
    subscribed_at = col("subscribed_at")
    return (
        _play_features(sessions, cutoffs, **channel_shares)
        .join(first_subscriptions(subscriptions, registrations), "user_id", "left")
        .filter(subscribed_at.isNull() | (subscribed_at >= _cutoff()))
        .withColumn("converted", (subscribed_at < _horizon_end()).eqNullSafe(True))
        .drop("subscribed_at")
    )


def build_outcome_dataset(sessions: DataFrame) -> DataFrame:
    """Return features for every session. The ``finished`` label is null where the status is missing."""
    seconds = col("duration_seconds")
    score = col("total_score")
    return sessions.select(
        "play_session_id",
        "start_datetime",
        (col("status_code") == FINISHED).alias("finished"),
        band(seconds, per_doubling=2).alias("f_duration"),
        band(score, per_doubling=2).alias("f_score"),
        band(try_divide(score, seconds / 60), per_doubling=2).alias(
            "f_points_per_minute"
        ),
        col("channel_code").alias("f_channel"),
    )


def _play_features(
    sessions: DataFrame, cutoffs: Sequence[date], **extra_features: Column
) -> DataFrame:
    """Compute frequency, recency and completion rate features for each player as of each cutoff."""
    start, age = col("start_datetime"), col("age")
    features = {
        "f_sessions": log1p(count(age)),
        **{
            f"f_sessions_{days}_days": log1p(count_if(age < days))
            for days in (7, 30, 90)
        },
        "f_days_since_last": log1p(F.min(age)),
        "f_days_since_first": log1p(F.max(age)),
        "f_share_finished": _share_before_cutoff(col("status_code") == FINISHED),
        **extra_features,
    }
    return (
        _explode_cutoffs(filter_valid_sessions(sessions), cutoffs)
        .filter(start < _cutoff())
        .withColumn(
            "age", when(_is_received_before_cutoff(), whole_days(start, _cutoff()))
        )
        .groupBy("user_id", "cutoff")
        .agg(*alias_columns(features))
    )


def _explode_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return df.withColumn("cutoff", explode(lit(list(cutoffs))))


def _cutoff() -> Column:
    return col("cutoff").cast("timestamp_ntz")


def _horizon_end() -> Column:
    return add_months("cutoff", HORIZON_MONTHS).cast("timestamp_ntz")


def _is_received_before_cutoff() -> Column:
    return col(RECEIVED_AT) < _cutoff()


def _share_before_cutoff(condition: Column) -> Column:
    return avg(when(_is_received_before_cutoff(), condition.cast("int")))
