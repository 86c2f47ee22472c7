"""Erase the personal data (PII) of lapsed players from a published warehouse.

IDs, sessions and subscriptions are retained, so report figures are unaffected. This also means a rerun
identifies the same players, even if the previous run was interrupted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
)

from playledger.concurrency import run_concurrently
from playledger.functions.timestamps import OPEN_END_DATE, timestamp_literal
from playledger.operators.aggregates import union_labelled
from playledger.operators.joins import join_skewed
from playledger.plans import billing, star
from playledger.sources.catalog import PROFILE_ATTRIBUTES
from playledger.sources.scratch import materialize, save
from playledger.sources.warehouse import FORMATS, Warehouse

PERSONAL_COLUMNS = {
    "dim_user": PROFILE_ATTRIBUTES,
    "dim_user_registration": ("username", "email", "first_name", "last_name"),
    "fact_payment_detail": ("payment_method_value",),
}


def erase_lapsed(warehouse: Warehouse, cutoff: date, out_dir: str) -> None:
    """Null out lapsed players' PII in both formats, and write their IDs to ``<out_dir>/lapsed_players``."""
    for name in PERSONAL_COLUMNS:
        warehouse.resume_rewrite(name, sort_key=star.SORT_KEYS.get(name))
    sessions, subscriptions, registrations = map(
        warehouse.read, ("fact_play_session", "fact_user_plan", "dim_user_registration")
    )
    player_ids = save(
        lapsed_players(sessions, subscriptions, registrations, cutoff),
        f"{out_dir}/lapsed_players",
    )
    payment_ids = materialize(
        lapsed_payment_methods(subscriptions, registrations, player_ids)
    )

    def erase_pii(name: str) -> None:
        df = warehouse.read(name)
        pii_columns = PERSONAL_COLUMNS[name]
        keys = payment_ids if name in star.FACTS else player_ids
        matched_df, unmatched_df = (
            join_skewed(df, keys, keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        erased_df = matched_df.withColumns(
            dict.fromkeys(pii_columns, lit(None).cast("string"))
        )
        if name in star.DIMENSIONS:
            erased_df = erased_df.distinct()
        if not matched_df.exceptAll(erased_df).isEmpty():
            warehouse.rewrite(
                name,
                unmatched_df.unionByName(erased_df),
                sort_key=star.SORT_KEYS.get(name),
            )

    run_concurrently(warehouse.spark, erase_pii, PERSONAL_COLUMNS)


def lapsed_players(
    sessions: DataFrame,
    subscriptions: DataFrame,
    registrations: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return each ``user_id`` whose last session started, and whose subscriptions all ended, before the cutoff."""
    starts = sessions.select(
        "user_id", col("start_datetime").alias("at"), lit(True).alias("is_game")
    ).dropna()
    user_subscriptions = billing.with_owner(subscriptions, registrations)
    ends = user_subscriptions.select(
        "user_id", coalesce("end_date", timestamp_literal(OPEN_END_DATE)), lit(False)
    )
    is_lapsed = bool_or("is_game") & (F.max("at") < timestamp_literal(cutoff))
    return (
        starts.union(ends)
        .groupBy("user_id")
        .agg(is_lapsed.alias("lapsed"))
        .filter("lapsed")
        .drop("lapsed")
    )


def lapsed_payment_methods(
    subscriptions: DataFrame, registrations: DataFrame, player_ids: DataFrame
) -> DataFrame:
    """Return each ``payment_detail_id`` used exclusively by the given players' subscriptions."""
    lapsed_accounts = join_skewed(
        billing.registration_owners(registrations), player_ids, ["user_id"], "left_semi"
    )
    usage_df = subscriptions.select("payment_detail_id", "user_registration_id").filter(
        isnotnull("payment_detail_id")
    )
    by_method = join_skewed(
        usage_df, lapsed_accounts, ["user_registration_id"], "left"
    ).groupBy("payment_detail_id")
    return (
        by_method.agg(bool_and(isnotnull("user_id")).alias("lapsed"))
        .filter("lapsed")
        .drop("lapsed")
    )


def count_personal_values(warehouse: Warehouse) -> DataFrame:
    """Return ``row_count`` and the number of non-null ``personal_values`` per PII table, format and key."""

    def count_by_key(name: str, fmt: str) -> DataFrame:
        df = warehouse.read(name, fmt)
        pii_count = sum(count(column) for column in PERSONAL_COLUMNS[name]).alias(
            "personal_values"
        )
        return df.groupBy(df[0].cast("bigint").alias("key_value")).agg(
            count("*").alias("row_count"), pii_count
        )

    counts = {
        name: {fmt: count_by_key(name, fmt) for fmt in FORMATS}
        for name in PERSONAL_COLUMNS
    }
    return union_labelled(
        "table_name",
        {name: union_labelled("format", dfs) for name, dfs in counts.items()},
    )
