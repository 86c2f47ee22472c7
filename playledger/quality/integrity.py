"""Integrity checks for missing, duplicate and conflicting keys, and their effect on joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from playledger.functions.periods import is_reversed
from playledger.functions.text import normalize_identifier
from playledger.functions.timestamps import duration_seconds
from playledger.operators.aggregates import union_all, union_labelled
from playledger.operators.joins import (
    join_left_null_safe,
    join_left_suffixed,
    join_orphan_rows,
)
from playledger.plans import star
from playledger.sources.catalog import SUBSCRIPTIONS


def key_coverage(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return every non-null key across the tables, with one row count column per table."""
    flagged_df = union_all(
        df.select(key, lit(True).alias(name)) for name, df in tables.items()
    )
    return (
        flagged_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(*(count(name).alias(name) for name in tables))
    )


def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct versions."""
    versions = (
        df.filter(isnotnull(key)).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    return (
        versions.groupBy(col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
        .withColumn("conflicting", col("versions") > 1)
    )


def find_orphans(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphaned child rows, once per unmatched foreign key. Key comparison is null-safe."""
    return union_labelled(
        "key_column",
        {key: join_orphan_rows(child, parent, key) for key, parent in parents.items()},
    )


def reversed_intervals(
    df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return rows whose end precedes their start, with the difference in seconds."""
    return df.filter(is_reversed(col(start_col), col(end_col))).select(
        col(key).alias("row_key"),
        col(start_col).alias("start_at"),
        col(end_col).alias("end_at"),
        duration_seconds(col(end_col), col(start_col)).alias("seconds_reversed"),
    )


def enrich_subscriptions(
    subscriptions: DataFrame, registrations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Left join subscriptions to all matching account versions and payment method rows, which may fan out."""
    accounts = star.dimension(registrations).select(
        "user_registration_id", "user_id", "username"
    )
    payment_methods = payments.select(
        "payment_detail_id", "payment_method_code", "payment_method_expiry"
    )
    with_account = join_left_null_safe(
        subscriptions.select(*SUBSCRIPTIONS.columns), accounts, "user_registration_id"
    )
    return join_left_null_safe(with_account, payment_methods, "payment_detail_id")


def compare_emails(registrations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join registrations to their users' profiles and flag whether the normalized emails match."""
    joined_df = join_left_suffixed(
        star.dimension(registrations),
        profiles,
        "user_id",
        ("_registration", "_profile"),
    )
    emails_match = normalize_identifier(
        col("email_registration")
    ) == normalize_identifier(col("email_profile"))
    return joined_df.select(
        "user_registration_id",
        "user_id",
        "username",
        "email_registration",
        "ip_address",
        "email_profile",
        emails_match.alias("emails_agree"),
    )
