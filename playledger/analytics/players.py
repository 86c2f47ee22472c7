"""Customer analytics: player summaries, conversion funnels and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    median,
    struct,
    when,
)

from playledger.analytics.common import (
    filter_valid_sessions,
    aggregate_by_channel_group,
    play_seconds,
)
from playledger.functions.keywords import CHANNEL_GROUPS
from playledger.functions.periods import Year
from playledger.functions.text import normalize_identifier
from playledger.functions.timestamps import (
    OPEN_END_DATE,
    day_of,
    timestamp_literal,
    month_of,
)
from playledger.operators.aggregates import sum_or_zero, union_all
from playledger.operators.components import connected_components
from playledger.operators.joins import join_skewed
from playledger.operators.keys import stack_keys, union_keys
from playledger.plans import billing
from playledger.sources.scratch import materialize

# Match values that identify a person: email addresses and card numbers, but not wallet names.
_IDENTIFIER_PATTERN = r"@|^\d{12,19}\z"


def player_summary(
    sessions: DataFrame,
    profiles: DataFrame,
    registrations: DataFrame,
    accruals: DataFrame,
    year: Year,
) -> DataFrame:
    """Return one row per known user with their activity, account count and revenue from ``accrual_by_owner``."""
    start = col("start_datetime")
    count_cols = {f"in_group_{i}": group for i, group in enumerate(CHANNEL_GROUPS)}
    daily_stats = sessions.groupBy("user_id", day_of(start).alias("day")).agg(
        count("*").alias("sessions"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        F.max("total_score").alias("best_score"),
        F.sum(play_seconds()).alias("play_seconds"),
        *(
            count_if(col("channel_group") == group).alias(name)
            for name, group in count_cols.items()
        ),
    )
    top_group = least(
        *(
            struct(-F.sum(name), lit(group).alias("group"))
            for name, group in count_cols.items()
        )
    )
    # Union the inputs and aggregate once to avoid three outer joins.
    inputs = [
        daily_stats,
        billing.registration_owners(registrations),
        accruals,
        stack_keys([profiles, registrations], "user_id"),
    ]
    return (
        union_all(inputs)
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            sum_or_zero("sessions").alias("sessions"),
            count("day").alias("active_days"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.max("best_score").alias("best_score"),
            sum_or_zero("play_seconds").alias("play_seconds"),
            when(F.sum("sessions") > 0, top_group["group"]).alias("main_channel_group"),
            count("user_registration_id").alias("registrations"),
            year.revenue(F.sum("accrual")).alias("revenue"),
        )
    )


def first_subscriptions(
    subscriptions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return each user's earliest non-null subscription start as ``user_id, subscribed_at``."""
    starts = (
        subscriptions.groupBy("user_registration_id")
        .agg(F.min("start_date").alias("start"))
        .dropna()
    )
    starts_with_owner = starts.join(
        billing.registration_owners(registrations), "user_registration_id"
    )
    return starts_with_owner.groupBy("user_id").agg(
        F.min("start").alias("subscribed_at")
    )


def conversion_funnel(
    sessions: DataFrame, registrations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count total, registered and subscribed players by the month and channel group of their first session."""
    starts = aggregate_by_channel_group(
        lambda in_group: F.min(
            when(in_group, col("start_datetime")).otherwise(
                timestamp_literal(OPEN_END_DATE)
            )
        )
    )
    first_sessions = (
        filter_valid_sessions(sessions)
        .groupBy("user_id")
        .agg(array_min(starts).alias("first"))
    )
    registered_users = union_keys([registrations], "user_id").withColumn(
        "has_account", lit(True)
    )
    # The exact median keeps one counter per distinct day count, so its memory use is bounded by the date range.
    days_to_subscribe = datediff(day_of("subscribed_at"), day_of("first.value"))
    return (
        first_sessions.join(registered_users, "user_id", "left")
        .join(first_subscriptions(subscriptions, registrations), "user_id", "left")
        .groupBy(
            month_of("first.value").alias("first_month"),
            col("first.channel_group").alias("channel_group"),
        )
        .agg(
            count("*").alias("players"),
            count("has_account").alias("registered"),
            count("subscribed_at").alias("subscribed"),
            median(days_to_subscribe).alias("median_days_to_subscribe"),
        )
    )


def linked_accounts(
    profiles: DataFrame,
    registrations: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Group users linked by a shared email address or card, directly or transitively.

    Each user is linked only to the smallest user id with the same identifier. This yields the same
    connected components as linking all pairs, with one edge per user and identifier.
    """
    payment_key = "payment_detail_id"
    account_payments = subscriptions.select(
        "user_registration_id", payment_key
    ).distinct()
    payers = materialize(
        billing.with_owner(account_payments, registrations)
        .select("user_id", payment_key)
        .distinct()
    )
    cards = _extract_identifiers(payments, payment_key, "payment_method_value")
    # Likewise, for each payment id, link all its payers to one identifier and all its identifiers to one payer.
    user_tokens = union_all(
        [
            _extract_identifiers(profiles, "user_id", "email"),
            _extract_identifiers(registrations, "user_id", "email"),
            join_skewed(
                payers,
                cards.groupBy(payment_key).agg(F.min("token").alias("token")),
                [payment_key],
            ),
            join_skewed(
                cards,
                payers.groupBy(payment_key).agg(F.min("user_id").alias("user_id")),
                [payment_key],
            ),
        ]
    )
    user_tokens = materialize(
        user_tokens.select("token", col("user_id").alias("a")).distinct()
    )
    shared_tokens = (
        user_tokens.groupBy("token")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        join_skewed(user_tokens, shared_tokens, ["token"])
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = join_skewed(components, groups, ["component"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        union_keys([profiles, registrations], "user_id")
        .join(members, "user_id", "left")
        .select(
            "user_id", coalesce("group_id", "user_id").alias("group_id"), "group_size"
        )
        .fillna(1, "group_size")
    )


def _extract_identifiers(df: DataFrame, key: str, value_col: str) -> DataFrame:
    tokens = df.select(key, normalize_identifier(col(value_col)).alias("token"))
    return tokens.filter(isnotnull(key) & col("token").rlike(_IDENTIFIER_PATTERN))
