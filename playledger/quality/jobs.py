"""Jobs that diagnose data quality issues in the sources."""

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.aggregates import union_labelled
from playledger.operators.keys import missing_keys
from playledger.plans import star
from playledger.plans.channels import daily_sessions, load_sessions
from playledger.quality import delivery, integrity, profiling, screening
from playledger.sources.catalog import (
    CHANNELS,
    PAYMENTS,
    PLANS,
    PROFILES,
    RECEIVED_AT,
    REGISTRATIONS,
    SESSIONS,
    SOURCE_SPECS,
    STATUSES,
    SUBSCRIPTIONS,
    Sources,
)
from playledger.sources.scratch import output_dir, save

_SESSION_PARENTS = (PROFILES, CHANNELS, STATUSES)
_SUBSCRIPTION_PARENTS = (PLANS, REGISTRATIONS, PAYMENTS)


def load_source_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and parse all nine sources, and count the rows, nulls and distinct values of each column."""
    sources = Sources.delivered(spark, source_dir).open_all()
    return profiling.profile_columns(
        {spec.name: sources[spec].drop(RECEIVED_AT) for spec in SOURCE_SPECS}
    )


def profile_timestamp_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the timestamp formats in each column and how many values parse to null."""
    return profiling.count_timestamp_formats(_load_raw_timestamps(spark, source_dir))


def infer_free_form_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer timestamps for values in unsupported formats, such as spelled-out, dotted or day-first dates."""
    return profiling.infer_dates(_load_raw_timestamps(spark, source_dir))


def score_coercion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the result of coercing each distinct raw score to an integer."""
    return profiling.profile_score_coercions(
        Sources.at(spark, source_dir).raw(SESSIONS)
    )


def user_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every user ID found in any source, with its row count per source."""
    sources = Sources.at(spark, source_dir)
    specs_by_alias = {
        "profile_rows": PROFILES,
        "registration_rows": REGISTRATIONS,
        "session_rows": SESSIONS,
    }
    return integrity.key_coverage(
        {alias: sources[spec] for alias, spec in specs_by_alias.items()}, "user_id"
    )


def missing_parent_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the foreign key values in sessions and subscriptions that are missing from their parent tables."""
    sources = Sources.at(spark, source_dir)
    foreign_keys = {
        parent.key: (sources[child], sources[parent], parent.key)
        for child, parents in (
            (SESSIONS, _SESSION_PARENTS),
            (SUBSCRIPTIONS, _SUBSCRIPTION_PARENTS),
        )
        for parent in parents
    }
    return missing_keys(foreign_keys).withColumnRenamed("link", "key_column")


def orphan_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the subscriptions that lack a matching plan, registration or payment method."""
    sources = Sources.at(spark, source_dir)
    parents = {parent.key: sources[parent] for parent in _SUBSCRIPTION_PARENTS}
    return integrity.find_orphans(star.build_fact(sources[SUBSCRIPTIONS]), parents)


def reversed_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the sessions and subscriptions that end before they start."""
    sources = Sources.at(spark, source_dir)
    bounds = {
        SESSIONS: ("start_datetime", "end_datetime"),
        SUBSCRIPTIONS: ("start_date", "end_date"),
    }
    violations = {
        spec.published_as: integrity.reversed_intervals(
            sources[spec], spec.key, *bounds[spec]
        )
        for spec in bounds
    }
    return union_labelled("table_name", violations)


def key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys that would cause join fan-out, distinguishing exact duplicates from conflicting versions."""
    sources = Sources.at(spark, source_dir)
    specs = (PROFILES, REGISTRATIONS, PAYMENTS, SESSIONS)
    duplicate_keys = {
        spec.name: integrity.key_conflicts(sources[spec].drop(RECEIVED_AT), spec.key)
        for spec in specs
    }
    return union_labelled("source_name", duplicate_keys)


def enrich_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add account and payment attributes to subscriptions, keeping unmatched rows."""
    sources = Sources.at(spark, source_dir)
    return integrity.enrich_subscriptions(
        sources[SUBSCRIPTIONS], sources[REGISTRATIONS], sources[PAYMENTS]
    )


def join_registration_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join registrations to user profiles to find mismatched email addresses."""
    sources = Sources.at(spark, source_dir)
    return integrity.compare_emails(sources[REGISTRATIONS], sources[PROFILES])


def quarantine_sessions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sessions that pass every check, and quarantine the rest with their rejection reasons."""
    sources = Sources.at(spark, source_dir)
    out_dir = output_dir(spark, out_dir)
    accepted_df, rejected_df = screening.validate_sessions(
        sources.raw(SESSIONS), sources[CHANNELS], sources[STATUSES]
    )
    save(accepted_df, f"{out_dir}/accepted_sessions")
    return save(rejected_df, f"{out_dir}/quarantined_sessions")


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure arrival delays per channel group, to decide how long loads should wait for late data."""
    return delivery.arrival_delays(load_sessions(Sources.at(spark, source_dir)))


def daily_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect drops and spikes in daily session volume per channel group, e.g. after an outage."""
    return delivery.detect_volume_anomalies(
        daily_sessions(load_sessions(Sources.at(spark, source_dir)))
    )


def _load_raw_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources.at(spark, source_dir)
    return profiling.stack_raw_timestamps(
        sources.raw(spec) for spec in (SESSIONS, SUBSCRIPTIONS, PAYMENTS)
    )
