"""Profile how raw source strings are parsed into typed values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playledger.functions import free_form_dates, timestamps
from playledger.functions.kinds import Kind
from playledger.functions.numbers import coerce_int
from playledger.functions.text import null_if_missing
from playledger.operators.aggregates import build_cartesian_grid, sum_or_zero, union_all
from playledger.operators.columns import add_pushdown_barrier


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the typed tables.

    Values are unpivoted into one column per data type, so each table is scanned once and all tables
    share one shuffle.
    """
    columns = [(source, name) for source, df in tables.items() for name in df.columns]
    column_ids = {
        column: column_id for column_id, column in enumerate(columns, start=1)
    }
    stacked_df = union_all(
        _stack_by_type(df, {name: column_ids[source, name] for name in df.columns})
        for source, df in tables.items()
    )
    value_counts = stacked_df.groupBy(*stacked_df.columns).agg(count("*").alias("rows"))
    column_stats = (
        union_all(
            [
                value_counts,
                build_cartesian_grid(
                    stacked_df.sparkSession, {"number": column_ids.values()}
                ),
            ]
        )
        .groupBy("number")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(col("is_null"), col("rows"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    labels = {
        "source_name": [source for source, _ in columns],
        "column_name": [name for _, name in columns],
        "kind": [Kind.of(name).value for _, name in columns],
    }
    label_columns = (
        element_at(lit(values), col("number")).alias(name)
        for name, values in labels.items()
    )
    return column_stats.select(
        *label_columns, "row_count", "null_count", "distinct_count"
    )


def stack_raw_timestamps(raw_tables: Iterable[DataFrame]) -> DataFrame:
    """Unpivot the tables' timestamp columns into ``column_name, raw_value`` rows."""
    return union_all(
        df.unpivot(
            [],
            [name for name in df.columns if Kind.of(name) is Kind.TIME],
            "column_name",
            "raw_value",
        )
        for df in raw_tables
    )


def count_timestamp_formats(raw_df: DataFrame) -> DataFrame:
    """Count :func:`stack_raw_timestamps` values per column by detected format or parse failure reason."""
    text = col("raw_value")
    timestamp = col("time")
    parsed_df = add_pushdown_barrier(
        raw_df.withColumn("wall_clock", timestamps.parse_wall_clock(text)),
        ["wall_clock"],
    )
    outcome = (
        when(
            timestamp.isNotNull(),
            concat(lit("form_"), timestamps.detect_timestamp_format(text)),
        )
        .when(
            col("wall_clock") >= timestamps.timestamp_literal("0001-01-01"),
            "out_of_range",
        )
        .when(null_if_missing(text).isNull(), "missing")
        .otherwise("unreadable")
    )
    return (
        parsed_df.withColumn("time", timestamps.null_out_of_range(col("wall_clock")))
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            count("*").alias("value_count"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )
    )


def infer_dates(raw_df: DataFrame) -> DataFrame:
    """Infer a timestamp for each distinct unparseable value from :func:`stack_raw_timestamps`.

    ``guessed`` and ``layout`` are null if no layout matches. ``alternative`` is set if another layout
    yields a different timestamp, as with the ambiguous ``03.04.2024``.
    """
    text = col("raw_value")
    unparseable_df = raw_df.filter(
        null_if_missing(text).isNotNull() & timestamps.parse_wall_clock(text).isNull()
    )
    value_counts = (
        unparseable_df.groupBy("column_name", "raw_value")
        .agg(count("*").alias("value_count"))
        .withColumns(
            {
                "words": free_form_dates.normalize_date_text(text),
                "clock": free_form_dates.extract_time_text(text),
            }
        )
    )
    attempts = array(
        *(
            struct(
                free_form_dates.parse_with_layout(
                    col("words"), col("clock"), layout
                ).alias("time"),
                lit(layout.name).alias("layout"),
            )
            for layout in free_form_dates.LAYOUTS
        )
    )
    candidates = F.filter(
        attempts,
        lambda attempt: timestamps.null_out_of_range(attempt["time"]).isNotNull(),
    )
    return value_counts.withColumn("readings", candidates).select(
        "column_name",
        "raw_value",
        "value_count",
        get("readings.time", 0).alias("guessed"),
        get("readings.layout", 0).alias("layout"),
        get(array_distinct("readings.time"), 1).alias("alternative"),
    )


def profile_score_coercions(raw_sessions: DataFrame) -> DataFrame:
    """Return each distinct raw score with its integer value, coercion outcome and session count."""
    raw_score = col("raw_score")
    score = col("score")
    outcome = (
        when(null_if_missing(raw_score).isNull(), "missing")
        .when(score.isNull(), "rejected")
        .when(score.cast("string") == raw_score, "plain")
        .otherwise("converted")
    )
    return (
        raw_sessions.filter(isnotnull("total_score"))
        .groupBy(col("total_score").alias("raw_score"))
        .agg(count("*").alias("sessions"))
        .withColumn("score", coerce_int(raw_score))
        .select(raw_score, score, outcome.alias("outcome"), "sessions")
    )


def _stack_by_type(df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    column_types = {field.name: field.dataType.typeName() for field in df.schema}
    distinct_types = sorted(set(column_types.values()))
    value_structs = (
        struct(
            lit(column_id).alias("number"),
            isnull(name).alias("is_null"),
            *(
                (col(name) if dtype == column_types[name] else lit(None)).alias(dtype)
                for dtype in distinct_types
            ),
        )
        for name, column_id in column_ids.items()
    )
    return df.select(inline(array(*value_structs)))
