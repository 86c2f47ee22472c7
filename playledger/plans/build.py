"""Build and publish the full warehouse.

The build is idempotent: every output is fully overwritten and nothing is read from a previous build,
so an interrupted build can be recovered by rerunning it.
"""

from collections.abc import Iterable, Mapping
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, count_distinct, lit, substring_index

from playledger.concurrency import run_concurrently
from playledger.functions.periods import Year
from playledger.operators.aggregates import (
    build_cartesian_grid,
    sort_by_measure_desc,
    union_all,
)
from playledger.operators.checks import run_checks
from playledger.plans import billing, channels, star
from playledger.plans.rules import WAREHOUSE_RULES
from playledger.sources.catalog import PROFILES, Sources
from playledger.sources.warehouse import CSV, FORMATS, Warehouse

QUALITY_REPORT = "dq_results"
CHANNEL_INSIGHT = "insight_sessions_by_channel"
ADOPTION_INSIGHT = "insight_plan_adoption"
INSIGHTS = (CHANNEL_INSIGHT, ADOPTION_INSIGHT)

Tables = Mapping[str, DataFrame]


def build(sources: Sources, warehouse: Warehouse, year: Year) -> DataFrame:
    """Publish all outputs and return a manifest with row counts read back from the published files."""
    outputs = publish_all(sources, warehouse)
    revenue = billing.gross_revenue(
        outputs["fact_user_plan"], _plan_terms_from_dimensions(outputs), year
    ).first()["gross_revenue"]
    copies = {
        (name, file_format): warehouse.read(name, file_format, df.schema).select()
        for name, df in outputs.items()
        for file_format in ((CSV,) if name in INSIGHTS else FORMATS)
    }
    return _count_copies(warehouse, copies).withColumns(
        {"gross_revenue": lit(revenue), "path": concat_ws("/", "format", "table_name")}
    )


def publish_all(sources: Sources, warehouse: Warehouse) -> Tables:
    """Publish all tables and reports. Failed data quality checks do not block publishing.

    Each source is parsed once: ``dim_user`` and the reports are computed from the published tables.
    """
    sources.open_all()  # Fail fast on a missing source, before any output is overwritten.
    tables = publish_tables(
        sources, warehouse, [name for name in star.TABLES if name != "dim_user"]
    )

    def publish_users_and_checks() -> Tables:
        users = star.dim_user(
            sources[PROFILES],
            tables["dim_user_registration"],
            tables["fact_play_session"],
        )
        user_tables = {
            "dim_user": warehouse.publish(
                "dim_user", users, sort_key=star.SORT_KEYS["dim_user"]
            )
        }
        return user_tables | {
            QUALITY_REPORT: publish_quality_report(
                tables | user_tables, warehouse
            ).drop("position")
        }

    def publish_insights() -> Tables:
        insights = {
            CHANNEL_INSIGHT: channels.sessions_by_channel(
                tables["fact_play_session"], tables["dim_channel"]
            ),
            ADOPTION_INSIGHT: billing.plan_adoption(
                tables["fact_user_plan"], _plan_terms_from_dimensions(tables)
            ),
        }
        return {
            name: publish_insight(name, insight, warehouse)
            for name, insight in insights.items()
        }

    published = run_concurrently(
        warehouse.spark, call, (publish_users_and_checks, publish_insights)
    )
    return tables | published[publish_users_and_checks] | published[publish_insights]


def publish_tables(
    sources: Sources, warehouse: Warehouse, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Build and publish the given star schema tables, and return their published copies."""

    def publish_table(name: str) -> DataFrame:
        return warehouse.publish(
            name, star.TABLES[name](sources), sort_key=star.SORT_KEYS.get(name)
        )

    return run_concurrently(warehouse.spark, publish_table, table_names)


def publish_quality_report(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Run the data quality checks, publish the results in rule order, and return them with ``position``."""
    check_results = run_checks(tables, WAREHOUSE_RULES)
    report = warehouse.spark.createDataFrame(
        check_results.toArrow(), check_results.schema
    )  # One row per rule.
    warehouse.publish(
        QUALITY_REPORT,
        report.coalesce(1).sortWithinPartitions("position").drop("position"),
    )
    return report


def publish_insight(name: str, insight: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish a small aggregate with one measure as a single CSV file, sorted by that measure descending."""
    warehouse.publish_csv(
        name, sort_by_measure_desc(insight.repartition(1), insight.columns[-1])
    )
    return warehouse.read(name, CSV, insight.schema)


def count_keys(warehouse: Warehouse) -> DataFrame:
    """Compute control totals (rows, distinct keys, null keys) for each star schema table and format."""

    def read_keys(table_and_format: tuple[str, str]) -> DataFrame:
        df = warehouse.read(*table_and_format)
        return df.select(df[0].cast("string").alias("key"))

    copies = run_concurrently(
        warehouse.spark,
        read_keys,
        ((name, fmt) for name in star.TABLES for fmt in FORMATS),
    )
    return _count_copies(
        warehouse,
        copies,
        count_distinct("key").alias("distinct_keys"),
        (count("row") - count("key")).alias("null_keys"),
    )


def _plan_terms_from_dimensions(tables: Tables) -> DataFrame:
    return billing.plan_terms(tables["dim_plan"], tables["dim_payment_frequency"])


def _count_copies(
    warehouse: Warehouse,
    copies: Mapping[tuple[str, str], DataFrame],
    *extra_aggs: Column
) -> DataFrame:
    """Compute ``table_name, format, row_count`` and ``extra_aggs`` for every copy, even if empty, in one job."""
    dfs_by_label = {
        "/".join(table_and_format): df for table_and_format, df in copies.items()
    }
    tagged_dfs = (
        df.withColumns({"copy": lit(label), "row": lit(True)})
        for label, df in dfs_by_label.items()
    )
    name, file_format = (substring_index("copy", "/", index) for index in (1, -1))
    return (
        union_all(
            [build_cartesian_grid(warehouse.spark, {"copy": dfs_by_label}), *tagged_dfs]
        )
        .groupBy("copy")
        .agg(
            name.alias("table_name"),
            file_format.alias("format"),
            count("row").alias("row_count"),
            *extra_aggs
        )
        .drop("copy")
    )
