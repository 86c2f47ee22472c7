"""Typed tables and reports built from valid extract records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from playledger.extracts.records import to_source_table, explode_fields, has_column
from playledger.functions import keywords
from playledger.functions.kinds import TEMPORAL_KEYWORDS
from playledger.functions.timestamps import parse_timestamp
from playledger.operators.aggregates import union_all
from playledger.operators.checks import RowRule, check_status
from playledger.operators.joins import lookup_code
from playledger.operators.keys import append_stub_members
from playledger.plans.rules import WAREHOUSE_RULES
from playledger.plans.star import with_duration
from playledger.sources.catalog import (
    CHANNELS,
    FREQUENCIES,
    PAYMENTS,
    PLANS,
    PROFILES,
    REGISTRATIONS,
    SESSIONS,
    SUBSCRIPTIONS,
    SourceSpec,
)

USER_SOURCES = (PROFILES, REGISTRATIONS, SESSIONS)
CODE_SOURCES = (CHANNELS, FREQUENCIES)
FACT_SOURCES = (SESSIONS, SUBSCRIPTIONS, PAYMENTS)


def sessions(valid_records: DataFrame) -> DataFrame:
    """Convert session records to typed rows and add their duration."""
    return with_duration(
        to_source_table(valid_records, SESSIONS).select("record_id", *SESSIONS.columns)
    )


def users(valid_records: DataFrame) -> DataFrame:
    """Return every profile record with an id, plus a stub member for each referenced user without a profile."""
    profiles, *referencing_tables = (
        to_source_table(valid_records, spec) for spec in USER_SOURCES
    )
    members = append_stub_members(
        profiles.select(*PROFILES.columns).dropna(subset="user_id"),
        referencing_tables,
        "user_id",
    )
    return members.select(*PROFILES.columns, (~col("is_stub")).alias("has_profile"))


def prices(valid_records: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Convert price records to typed plan rows and look up the English description of each frequency."""
    plans = to_source_table(valid_records, PLANS).select("record_id", *PLANS.columns)
    return lookup_code(
        plans,
        frequencies,
        FREQUENCIES.key,
        english_description=col("english_description"),
    )


def classify_codes(valid_records: DataFrame) -> DataFrame:
    """Classify channel and frequency records by their file's English description column, falling back to French.

    In a file with no description column, a channel is labelled with its code and a frequency
    defaults to monthly.
    """
    description = col("description")
    has_description = col("is_described")
    channels = _select_code_descriptions(valid_records, CHANNELS).withColumn(
        "label",
        when(has_description, keywords.channel_group(description)).otherwise(
            col("code")
        ),
    )
    periods = when(has_description, keywords.periods_per_year(description)).otherwise(
        keywords.DEFAULT_PERIODS
    )
    frequencies = _select_code_descriptions(valid_records, FREQUENCIES).withColumns(
        {"label": keywords.billing_type(description), "periods_per_year": periods}
    )
    return union_all([channels, frequencies]).drop("is_described")


def profile_temporal_columns(valid_records: DataFrame) -> DataFrame:
    """Report missing, parsed and unparseable counts and the range of each column inferred as a timestamp by name."""
    values = explode_fields(valid_records).filter(
        col("column_name").rlike("|".join(TEMPORAL_KEYWORDS))
    )
    return (
        values.withColumn("time", parse_timestamp(col("value")))
        .groupBy("source_name", "column_name")
        .agg(
            count("*").alias("records"),
            (count("*") - count("value")).alias("missing"),
            count("time").alias("parsed"),
            (count("value") - count("time")).alias("lost"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def run_file_checks(valid_records: DataFrame) -> DataFrame:
    """Run the warehouse's row-level checks on each fact file, skipping checks whose input columns are missing."""
    counts = union_all(
        to_source_table(valid_records, spec)
        .groupBy("file_name")
        .agg(_count_violations(spec).alias("checks"))
        for spec in FACT_SOURCES
    )
    applicable_checks = counts.select("file_name", inline("checks")).filter(
        col("records") > 0
    )
    return applicable_checks.withColumn("status", check_status(col("violations")))


def _select_code_descriptions(valid_records: DataFrame, spec: SourceSpec) -> DataFrame:
    english_col = "english_description"
    french_col = "french_description"
    return to_source_table(valid_records, spec).select(
        "record_id",
        lit(spec.name).alias("source_name"),
        col(spec.key).alias("code"),
        when(has_column(spec, english_col), col(english_col))
        .otherwise(col(french_col))
        .alias("description"),
        (has_column(spec, english_col) | has_column(spec, french_col)).alias(
            "is_described"
        ),
    )


def _count_violations(spec: SourceSpec) -> Column:
    def build_rule_counts(rule: RowRule) -> Column:
        is_applicable = reduce(
            and_, (has_column(spec, name) for _, name in rule.inputs)
        )
        return struct(
            lit(rule.label).alias("check"),
            count_if(is_applicable).alias("records"),
            count_if(is_applicable & rule.violated()).alias("violations"),
        )

    row_rules = (rule for rule in WAREHOUSE_RULES if isinstance(rule, RowRule))
    return array(
        *(
            build_rule_counts(rule)
            for rule in row_rules
            if rule.table == spec.published_as
        )
    )
