"""Jobs that build, publish and audit the warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playledger.concurrency import run_concurrently
from playledger.functions.numbers import MONEY_TOTAL
from playledger.functions.periods import DEFAULT_YEAR, Year
from playledger.operators.aggregates import count_by_group, union_labelled
from playledger.plans import billing, build, channels, ledger, retention, star
from playledger.plans.audit import audit
from playledger.plans.reconcile import reconcile
from playledger.sources.catalog import (
    CHANNELS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
    Sources,
)
from playledger.sources.csv import time_columns
from playledger.sources.scratch import materialize, output_dir, save, scratch_scope
from playledger.sources.warehouse import CSV, FORMATS, Warehouse


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    year: int = DEFAULT_YEAR,
    short_times: Sequence[str] = (),
) -> DataFrame:
    """Build the star schema, data quality report, two insights and revenue total from the nine extracts.

    Tables listed in ``short_times`` use compact timestamps in CSV: date-only where possible, with minimal precision.
    """
    if unknown_tables := set(short_times) - set(star.TABLES):
        raise ValueError(f"The warehouse has no tables {sorted(unknown_tables)}")
    return build.build(
        Sources.delivered(spark, source_dir),
        Warehouse(spark, warehouse_dir, short_times),
        Year(year),
    )


def audit_warehouse(
    spark: SparkSession, warehouse_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the four acceptance tests on a published warehouse, and list failed checks and missing keys."""
    return audit(Warehouse(spark, warehouse_dir), out_dir).tests


def warehouse_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count the rows and keys of each published table in both formats, to validate a rerun."""
    return build.count_keys(Warehouse(spark, warehouse_dir))


def reconcile_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each table's CSV and Parquet copies against its sources, and write out the mismatched rows."""
    return reconcile(
        Sources.delivered(spark, source_dir),
        Warehouse(spark, warehouse_dir),
        output_dir(spark, out_dir),
    )


def erase_lapsed_players(
    spark: SparkSession, warehouse_dir: str, cutoff: date, out_dir: str | None = None
) -> DataFrame:
    """Erase the PII of players with no session or subscription since the cutoff, and count the remaining PII."""
    warehouse = Warehouse(spark, warehouse_dir)
    retention.erase_lapsed(warehouse, cutoff, output_dir(spark, out_dir))
    return retention.count_personal_values(warehouse)


def release_warehouse(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    findings_dir: str | None = None,
) -> DataFrame:
    """Publish the warehouse, then run the acceptance tests on the published files."""
    warehouse = _warehouse(spark, out_dir)
    build.publish_all(Sources.delivered(spark, source_dir), warehouse)
    return audit_warehouse(spark, warehouse.folder, findings_dir)


def dq_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the 23 not-null, foreign key and date order checks and publish the report."""
    tables = star.build_star_schema(Sources.delivered(spark, source_dir).open_all())
    return build.publish_quality_report(tables, _warehouse(spark, out_dir))


def sessions_by_channel(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish session counts for online, mobile app and other channels."""
    sources = Sources.at(spark, source_dir)
    insight = channels.sessions_by_channel(sources[SESSIONS], sources[CHANNELS])
    return build.publish_insight(
        build.CHANNEL_INSIGHT, insight, _warehouse(spark, out_dir)
    )


def plan_adoption(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish registration counts for one-time and subscription plans."""
    sources = Sources.at(spark, source_dir)
    insight = billing.plan_adoption(
        sources[SUBSCRIPTIONS], billing.load_plan_terms(sources)
    )
    return build.publish_insight(
        build.ADOPTION_INSIGHT, insight, _warehouse(spark, out_dir)
    )


def subscription_revenue(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Calculate revenue per subscription for the given year."""
    sources = Sources.at(spark, source_dir)
    return billing.subscription_revenue(
        star.build_fact(sources[SUBSCRIPTIONS]),
        billing.load_plan_terms(sources),
        Year(year),
    )


def gross_revenue(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum prorated recurring revenue and one-time revenue for the given year."""
    sources = Sources.at(spark, source_dir)
    return billing.gross_revenue(
        sources[SUBSCRIPTIONS], billing.load_plan_terms(sources), Year(year)
    )


def billing_ledger(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write every charge due in the given year, with its sequence number, due time and amount."""
    sources = Sources.at(spark, source_dir)
    charges = ledger.generate_charges(
        sources[SUBSCRIPTIONS], billing.load_plan_terms(sources), Year(year)
    )
    return save(charges, f"{output_dir(spark, out_dir)}/billing_ledger/{year}")


def plan_billing_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plan's billing terms, annualized price and subscription count."""
    sources = Sources.at(spark, source_dir)
    subscription_counts = count_by_group(
        sources[SUBSCRIPTIONS], "plan_id", "plan_id", "subscriptions"
    )
    terms = billing.load_plan_terms(sources).withColumn(
        "yearly_price", col("yearly_price").cast(MONEY_TOTAL)
    )
    return terms.join(subscription_counts, "plan_id", "left").fillna(0, "subscriptions")


def describe_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize sessions for reporting, replacing codes with their descriptions."""
    sources = Sources.at(spark, source_dir)
    return channels.enrich_sessions(
        sources[SESSIONS], sources[CHANNELS], sources[STATUSES], sources.accounts()
    )


def dim_user(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every user found in profiles, registrations or sessions, sorted by ID."""
    return _publish_table(spark, source_dir, out_dir, "dim_user")


def dim_user_registration(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated registrations."""
    return _publish_table(spark, source_dir, out_dir, "dim_user_registration")


def dim_plan(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the plans with cleaned prices and payment frequency descriptions."""
    return _publish_table(spark, source_dir, out_dir, "dim_plan")


def code_dimensions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the channel, status and payment frequency dimensions, and list all their codes."""
    table_names = ("dim_channel", "dim_status", "dim_payment_frequency")
    published = build.publish_tables(
        Sources.delivered(spark, source_dir), _warehouse(spark, out_dir), table_names
    )
    return union_labelled(
        "dimension",
        {
            name: df.withColumnRenamed(df.columns[0], "code")
            for name, df in published.items()
        },
    )


def fact_play_session(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sessions with typed timestamps and scores, plus derived durations."""
    return _publish_table(spark, source_dir, out_dir, "fact_play_session")


def fact_user_plan(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the subscriptions with typed dates; a null end date means the subscription is ongoing."""
    return _publish_table(spark, source_dir, out_dir, "fact_user_plan")


def fact_payment_detail(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the payment methods with typed expiry dates."""
    return _publish_table(spark, source_dir, out_dir, "fact_payment_detail")


def publish_table_copies(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    table: str = "dim_user_registration",
) -> DataFrame:
    """Publish a table twice and read back both formats, to test that writes to the target are idempotent."""
    sources = Sources.delivered(spark, source_dir)
    warehouse = _warehouse(spark, out_dir)
    build.publish_tables(sources, warehouse, [table])
    schema = build.publish_tables(sources, warehouse, [table])[table].schema
    return union_labelled(
        "format", {fmt: warehouse.read(table, fmt, schema) for fmt in FORMATS}
    )


def publish_compact_timestamps(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fact tables as CSV with compact timestamps, and count rows per written timestamp string."""
    sources = Sources.at(spark, source_dir)
    warehouse = Warehouse(spark, output_dir(spark, out_dir), short_times=star.FACTS)

    def export_fact(name: str) -> DataFrame:
        fact_df = star.FACTS[name](sources)
        with scratch_scope():
            warehouse.publish_csv(
                name, materialize(fact_df)
            )  # Parse once for both format selection and the write.
        return warehouse.read(name, CSV).unpivot(
            [], time_columns(fact_df), "column_name", "written"
        )

    written_timestamps = union_labelled(
        "table_name", run_concurrently(spark, export_fact, star.FACTS)
    )
    return written_timestamps.groupBy(*written_timestamps.columns).agg(
        count("*").alias("row_count")
    )


def scan_warehouse_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the session fact as CSV, read it back with schema inference and compute control totals."""
    warehouse = _warehouse(spark, out_dir)
    name = "fact_play_session"
    warehouse.publish_csv(name, star.TABLES[name](Sources.at(spark, source_dir)))
    # The casts are only needed for all-null columns, whose types cannot be inferred.
    return (
        warehouse.read_inferred(name)
        .groupBy(col("channel_code").cast("string"))
        .agg(
            count("*").alias("row_count"),
            F.max("play_session_id").cast("bigint").alias("max_session_id"),
            F.min("start_datetime").cast("timestamp_ntz").alias("first_start"),
            F.max("end_datetime").cast("timestamp_ntz").alias("last_end"),
            F.max("total_score").cast("bigint").alias("max_score"),
            F.max("duration_seconds").cast("double").alias("max_duration_seconds"),
        )
    )


def _warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir(spark, out_dir))


def _publish_table(
    spark: SparkSession, source_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    return build.publish_tables(
        Sources.delivered(spark, source_dir), _warehouse(spark, out_dir), [name]
    )[name]
