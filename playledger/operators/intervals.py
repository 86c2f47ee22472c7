"""Operators on time intervals grouped by key. All of them avoid pairwise interval comparisons."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from playledger.functions.timestamps import (
    OPEN_END_DATE,
    timestamp_literal,
    interval_literal,
    microsecond_index,
)
from playledger.operators.aggregates import union_all
from playledger.operators.joins import join_skewed
from playledger.operators.skew import detect_hot_keys
from playledger.operators.skew import row_salt
from playledger.operators.timeline import Timeline, last_before, max_before, sum_before
from playledger.sources.scratch import materialize


def number_spans(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    *,
    hot: Column | None,
    gap: timedelta = timedelta(0)
) -> DataFrame:
    """Group intervals into contiguous spans (gaps and islands), adding a 1-based ``span_no`` per key.

    An interval continues a span if it starts at most ``gap`` after the latest preceding end. Bounds
    must not be null, and start times must be unique within a key.
    """
    is_new_span = coalesce(
        col(start_col) - col("_reach") > interval_literal(gap), lit(True)
    )
    return (
        Timeline.of(intervals, [key], [start_col], hot)
        .measure(_reach=max_before(end_col))
        .then(lambda df: df.withColumn("_opens", is_new_span.cast("int")))
        .measure(_opened=sum_before("_opens"))
        .rows.select(
            *intervals.columns, (col("_opened") + col("_opens")).alias("span_no")
        )
    )


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    *,
    hot: Column | None
) -> DataFrame:
    """Left join each event to the latest change for its key at or before the event time.

    Both inputs must have ``key`` and a non-null ``time_col``, with at most one change per key and
    timestamp. Events with a null key never match.
    """
    value_cols = [name for name in changes.columns if name not in (key, time_col)]
    merged = union_all(
        [
            changes.filter(col(key).isNotNull()).select(
                key, time_col, struct(*value_cols).alias("_change")
            ),
            # The salt sorts events after a change with the same timestamp and lets even duplicates span tasks.
            events.withColumn("_event", row_salt(events)),
        ]
    )
    timeline = Timeline.of(merged, [key], [time_col, "_event"], hot)
    matched = timeline.measure(_last=last_before("_change")).rows
    return matched.filter(isnotnull("_event")).select(*events.columns, "_last.*")


def top_priority_changes(intervals: DataFrame, key: str) -> DataFrame:
    """Return the highest priority among a key's active intervals at each interval boundary.

    Expects non-null ``key, start, end, priority``, where intervals are half-open: ``[start, end)``.
    Returns ``key, at, priority``; the priority is null when no interval is active.

    Uses an interval tree. The time axis is bisected recursively and each interval is assigned to the
    first split point inside it, so it covers a suffix of one block and a prefix of the next. When either
    block is scanned towards the split point, an interval stays active once reached. The top priority in
    a block is therefore a running maximum, forwards in even blocks and backwards in odd ones. Each
    boundary is looked up in one block per tree level that its key uses, at most 59.
    """
    first_us = microsecond_index(col("start"))
    last_us = microsecond_index(col("end")) - 1
    indexed = materialize(
        intervals.filter(col("start") < col("end"))
        .groupBy(key, "start", "end")
        .agg(F.max("priority").alias("priority"))
        .withColumn("level", length(F.bin(first_us.bitwiseXOR(last_us))) - 1)
    )
    # Endpoints mark where an interval becomes active in its two blocks; probes query every start and end.
    endpoints = indexed.select(
        key, "level", explode(array(first_us, last_us)).alias("microsecond"), "priority"
    )
    boundaries = indexed.select(key, explode(array("start", "end")).alias("at")).filter(
        col("at") < timestamp_literal(OPEN_END_DATE)
    )
    boundaries = boundaries.distinct().withColumn(
        "microsecond", microsecond_index(col("at"))
    )
    probes = join_skewed(boundaries, indexed.select(key, "level").distinct(), [key])
    points = (
        union_all([endpoints, probes])
        .withColumn(
            "block", call_function("shiftright", col("microsecond"), col("level"))
        )
        .withColumn(
            "position",
            col("microsecond") * when(col("block") % 2 == 0, 1).otherwise(-1),
        )
        .groupBy(key, "position", "level", "block")
        .agg(F.max("at").alias("at"), F.max("priority").alias("priority"))
    )
    return (
        Timeline.of(
            points,
            [key, "level", "block"],
            ["position"],
            detect_hot_keys(indexed, [key]),
        )
        .measure(best_before=max_before("priority"))
        .rows.filter(isnotnull("at"))
        .groupBy(key, "at")
        .agg(F.max(greatest("priority", "best_before")).alias("priority"))
    )
