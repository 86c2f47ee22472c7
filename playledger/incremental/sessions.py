"""Persisted session tables with idempotent updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    equal_null,
    isnotnull,
    isnull,
    xxhash64,
)

from playledger.concurrency import run_concurrently
from playledger.functions.timestamps import day_of
from playledger.operators.aggregates import greatest_by_key
from playledger.plans.star import with_duration
from playledger.sources.catalog import RECEIVED_AT, SESSIONS
from playledger.sources.scratch import materialize, scratch_scope
from playledger.sources.stored_table import Layout, StoredTable

# Deduplication order: for each session, keep the report that sorts highest on these columns.
REPORT_ORDER = (
    RECEIVED_AT,
    "end_datetime",
    "total_score",
    "status_code",
    "channel_code",
    "start_datetime",
    "user_id",
)


class SessionFact:
    """Fact table with the latest report per session. Reports without a session id are stored separately."""

    def __init__(self, spark: SparkSession, base_dir: str):
        layout = Layout.of(spark, base_dir)
        report_schema = (
            f"{SESSIONS.schema}, duration_seconds double, {RECEIVED_AT} timestamp_ntz"
        )
        self.sessions = StoredTable(
            spark,
            f"{base_dir}/latest_reports",
            report_schema,
            layout.by_id(SESSIONS.key),
        )
        self.unidentified = StoredTable(
            spark,
            f"{base_dir}/unidentified",
            f"{report_schema}, copies bigint",
            layout.by_day(RECEIVED_AT),
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert session reports. The merge is idempotent."""
        with scratch_scope():
            parsed = materialize(
                with_duration(reports)
            )  # Materialize to avoid reparsing on each read below.
            run_concurrently(
                parsed.sparkSession,
                lambda merge_fn: merge_fn(parsed),
                (self._merge_latest, self._merge_unidentified),
            )

    def _merge_latest(self, reports: DataFrame) -> None:
        self.sessions.upsert(
            reports.filter(isnotnull(SESSIONS.key)), SESSIONS.key, latest_reports
        )

    def _merge_unidentified(self, reports: DataFrame) -> None:
        self.unidentified.merge(
            reports.filter(isnull(SESSIONS.key))
            .groupBy(*reports.columns)
            .agg(count("*").alias("copies")),
            reports.columns,
            lambda df: df.groupBy(*reports.columns).agg(
                F.max("copies").alias("copies")
            ),
        )


def latest_reports(reports: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest report for each session id, breaking ties by the highest ``tie_breakers`` values."""
    return with_duration(
        greatest_by_key(reports, [SESSIONS.key], (*REPORT_ORDER, *tie_breakers))
    )


class DailySummary:
    """Session and distinct player counts per day and channel group.

    Each row stores a checksum of its source sessions. A refresh compares the checksums, which support
    map-side aggregation, and recounts distinct players only for days that differ. This detects inserted,
    updated and deleted sessions regardless of their arrival time.
    """

    def __init__(self, spark: SparkSession, base_dir: str, name: str = "daily_summary"):
        schema = "day date, channel_group string, session_count bigint, players bigint, checksum decimal(38,0)"
        self._table = StoredTable(
            spark,
            f"{base_dir}/{name}",
            schema,
            Layout.of(spark, base_dir).by_day("day"),
        )

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._table.read().drop("checksum")

    def start_from(self, other: "DailySummary") -> None:
        """Initialize this summary from another one. Does nothing if it already has rows."""
        if not self._table.partitions():
            self._table.exchange(self._table.read(), other._table.read())

    def refresh(self, sessions: DataFrame) -> DataFrame:
        """Update the summary to match ``sessions``, recomputing only the days that changed."""
        group_keys = ["day", "channel_group"]
        dated_sessions = sessions.filter(isnotnull("start_datetime")).withColumn(
            "day", day_of("start_datetime")
        )
        checksum = F.sum(
            xxhash64(isnull(SESSIONS.key), "user_id").cast("decimal(28,0)")
        ).alias("checksum")
        comparison = (
            dated_sessions.groupBy(*group_keys)
            .agg(checksum.alias("current"))
            .join(self._table.read(), group_keys, "full")
        )
        # The valid timestamp range spans fewer than 214,000 days, so the changed days are safe to broadcast.
        changed_days = materialize(
            comparison.filter(~equal_null("current", "checksum"))
            .select("day")
            .distinct()
        )
        if partitions := self._table.partitions_of(changed_days):
            counts = count(SESSIONS.key).alias("session_count"), count_distinct(
                "user_id"
            ).alias("players")
            recomputed = (
                dated_sessions.join(broadcast(changed_days), "day", "left_semi")
                .groupBy(*group_keys)
                .agg(*counts, checksum)
            )
            self._table.exchange(
                self._table.read(partitions).join(
                    broadcast(changed_days), "day", "left_semi"
                ),
                recomputed,
            )
        return self.read()
