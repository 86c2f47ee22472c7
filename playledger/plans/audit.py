"""Acceptance tests for a published warehouse. They read only its CSV files and never modify it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from playledger.operators.aggregates import build_cartesian_grid, sum_or_zero, union_all
from playledger.operators.checks import failed_checks
from playledger.operators.columns import cast_columns
from playledger.plans.build import CHANNEL_INSIGHT, QUALITY_REPORT
from playledger.sources.scratch import output_dir, save
from playledger.sources.warehouse import CSV, Warehouse

# Maps each test name to (child table, parent table, key column).
FOREIGN_KEYS = {
    "fk_fact_play_session_user": ("fact_play_session", "dim_user", "user_id"),
    "fk_fact_user_plan_plan": ("fact_user_plan", "dim_plan", "plan_id"),
}
QUALITY_TEST = "dq_all_pass"
INSIGHT_TEST = "sessions_by_channel_exists"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    tests: DataFrame
    """``test_name, offending, passed`` for each of the four tests."""
    failed_checks: DataFrame
    """The failed checks from the data quality report."""
    missing_keys: DataFrame
    """``test_name, key_value, child_rows`` for each orphan key, including null keys."""


def audit(warehouse: Warehouse, findings_dir: str | None = None) -> AuditResult:
    """Run the acceptance tests and write failures to ``findings_dir``. Raises if a table is missing."""
    report, insight = (
        warehouse.read(name, CSV) for name in (QUALITY_REPORT, CHANNEL_INSIGHT)
    )
    orphans = union_all(
        _find_orphan_keys(warehouse, test_name, *fk)
        for test_name, fk in FOREIGN_KEYS.items()
    )

    findings_dir = output_dir(warehouse.spark, findings_dir)
    failed = save(failed_checks(report), f"{findings_dir}/failed_checks")
    missing_keys = save(orphans, f"{findings_dir}/missing_keys")
    for check in failed.toLocalIterator():
        _log.warning("Failed check: %s", check.asDict())

    is_insight_valid = {"channel_group", "session_count"} <= set(
        insight.columns
    ) and not insight.isEmpty()
    violations = union_all(
        [
            build_cartesian_grid(
                warehouse.spark, {"test_name": [QUALITY_TEST, *FOREIGN_KEYS]}
            ),
            build_cartesian_grid(
                warehouse.spark,
                {"test_name": [INSIGHT_TEST], "rows": [0 if is_insight_valid else 1]},
            ),
            failed.select(lit(QUALITY_TEST).alias("test_name"), lit(1).alias("rows")),
            missing_keys.select("test_name", col("child_rows").alias("rows")),
        ]
    )
    test_results = violations.groupBy("test_name").agg(
        sum_or_zero("rows").alias("offending")
    )
    return AuditResult(
        test_results.withColumn("passed", col("offending") == 0), failed, missing_keys
    )


def _find_orphan_keys(
    warehouse: Warehouse, test_name: str, child_table: str, parent_table: str, key: str
) -> DataFrame:
    child, parent = (
        cast_columns(warehouse.read(name, CSV).select(key))
        for name in (child_table, parent_table)
    )
    key_counts = child.groupBy(key).agg(count("*").alias("child_rows"))
    return key_counts.join(parent.distinct(), key, "left_anti").select(
        lit(test_name).alias("test_name"), col(key).alias("key_value"), "child_rows"
    )
