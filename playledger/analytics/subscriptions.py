"""Subscription analytics: daily activity, plan transitions, coverage, survival and sessions by billing type."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    nullif,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from playledger.analytics.common import bit, play_seconds
from playledger.functions.keywords import BILLING_TYPES
from playledger.functions.numbers import clip
from playledger.functions.periods import Year, fill_open_interval
from playledger.functions.timestamps import (
    OPEN_START_DATE,
    OPEN_END_DATE,
    day_of,
    timestamp_literal,
    month_of,
    whole_days,
)
from playledger.operators.aggregates import build_cartesian_grid, sum_or_zero, union_all
from playledger.operators.intervals import (
    join_as_of,
    number_spans,
    top_priority_changes,
)
from playledger.operators.skew import combine_hot_keys, detect_hot_keys
from playledger.operators.timeline import Timeline, last_before
from playledger.plans import billing
from playledger.sources.scratch import materialize

FREE = "Free"

_REGISTRATION_KEY = "user_registration_id"
_DAYS_PER_MASK = 32


def daily_active_subscriptions(
    subscriptions: DataFrame, terms: DataFrame, year: Year
) -> DataFrame:
    """Count active subscriptions and distinct registrations at each midnight of the year, by billing type.

    Active days are encoded as bitmasks, 32 days per row. A bitwise OR of a registration's masks
    counts it once per day without exploding to one row per subscription and day.
    """

    def count_midnights_before(timestamp: Column) -> Column:
        last_day = day_of(timestamp - expr("INTERVAL 1 MICROSECOND"))
        return clip(datediff(last_day, lit(year.first_day)) + 1, 0, year.days)

    def build_mask_before(day_col: str) -> Column:
        return bit(clip(col(day_col) - col("offset"), 0, _DAYS_PER_MASK)) - 1

    start, end = _closed_bounds()
    first, stop = col("first"), col("stop")
    masks = (
        billing.with_terms(subscriptions, terms, "inner")
        .withColumns(
            {
                "first": count_midnights_before(start),
                "stop": count_midnights_before(end),
            }
        )
        .filter(first < stop)
        .withColumn(
            "offset",
            explode(
                sequence(first - first % _DAYS_PER_MASK, stop - 1, lit(_DAYS_PER_MASK))
            ),
        )
        .withColumn("mask", build_mask_before("stop") - build_mask_before("first"))
    )
    # One grouping set counts subscriptions per mask; the other merges each registration's masks.
    group_cols = ("billing_type", "offset")
    daily_counts = (
        masks.groupingSets(
            [(*group_cols, "mask"), (*group_cols, _REGISTRATION_KEY)],
            *group_cols,
            "mask",
            _REGISTRATION_KEY
        )
        .agg(bit_or("mask").alias("days"), count("*").alias("rows"))
        .groupBy(*group_cols, "days")
        .agg(
            F.sum(when(isnotnull("mask"), col("rows"))).alias("subscriptions"),
            count(_REGISTRATION_KEY).alias("registrations"),
        )
        .withColumn("bit", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1))))
        .filter(bit_get("days", "bit") == 1)
        .withColumn("number", col("offset") + col("bit"))
    )
    date_spine = build_cartesian_grid(
        subscriptions.sparkSession, {"billing_type": BILLING_TYPES}
    ).withColumn("number", explode(sequence(lit(0), lit(year.days - 1))))
    return (
        union_all([daily_counts, date_spine])
        .groupBy(date_add(lit(year.first_day), "number").alias("day"), "billing_type")
        .agg(
            sum_or_zero("subscriptions").alias("subscriptions"),
            sum_or_zero("registrations").alias("registrations"),
        )
    )


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count plan-to-plan transitions within a registration, classified as seamless, after a gap or overlapping."""
    order_cols = ["start_date", "end", "plan_id"]
    plan_periods = (
        subscriptions.dropna(subset=[_REGISTRATION_KEY, "plan_id", "start_date"])
        .withColumn("end", _closed_bounds()[1])
        .select(_REGISTRATION_KEY, *order_cols)
        .distinct()
    )
    timeline = Timeline.of(
        plan_periods,
        [_REGISTRATION_KEY],
        order_cols,
        detect_hot_keys(subscriptions, [_REGISTRATION_KEY]),
    )
    start = col("start_date")
    previous_end = col("previous.end")
    return (
        timeline.measure(previous=last_before(struct("plan_id", "end")))
        .rows.filter(isnotnull("previous"))
        .groupBy(
            col("previous.plan_id").alias("from_plan_id"),
            col("plan_id").alias("to_plan_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_if(start == previous_end).alias("seamless"),
            count_if(start > previous_end).alias("after_gap"),
            count_if(start < previous_end).alias("overlapping"),
        )
    )


def coverage_spans(subscriptions: DataFrame) -> DataFrame:
    """Merge each registration's overlapping and adjacent subscriptions into contiguous spans."""
    start, end = _closed_bounds()
    intervals = (
        subscriptions.filter(isnotnull(_REGISTRATION_KEY) & (start <= end))
        .groupBy(_REGISTRATION_KEY, start.alias("start"))
        .agg(F.max(end).alias("end"), count("*").alias("rows"))
    )
    spans = number_spans(
        intervals,
        _REGISTRATION_KEY,
        "start",
        "end",
        hot=detect_hot_keys(subscriptions, [_REGISTRATION_KEY]),
    )
    return (
        spans.groupBy(_REGISTRATION_KEY, "span_no")
        .agg(
            nullif(F.min("start"), timestamp_literal(OPEN_START_DATE)).alias(
                "span_start"
            ),
            nullif(F.max("end"), timestamp_literal(OPEN_END_DATE)).alias("span_end"),
            F.sum("rows").alias("subscriptions"),
        )
        .withColumn("span_no", col("span_no").cast("int"))
    )


def survival(
    subscriptions: DataFrame, terms: DataFrame, observed_until: date
) -> DataFrame:
    """Compute Kaplan-Meier curves by billing type; subscriptions that are still active are right-censored."""
    start = col("start_date")
    end = _closed_bounds()[1]
    cutoff = timestamp_literal(observed_until)
    tenures = (
        billing.with_terms(subscriptions, terms, "inner")
        .filter((start < cutoff) & (end >= start))
        .groupBy(
            "billing_type",
            whole_days(start, least(end, cutoff)).cast("int").alias("tenure_days"),
        )
        .agg(count("*").alias("leaving"), count_if(end <= cutoff).alias("ended"))
    )
    window = Window.partitionBy(
        "billing_type"
    )  # Each partition has at most one row per day of tenure.
    survival_probability = product(1 - col("ended") / col("at_risk")).over(
        window.orderBy("tenure_days")
    )
    return (
        tenures.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(desc("tenure_days")))
        )
        .filter(col("ended") > 0)
        .select(
            "billing_type",
            "tenure_days",
            "at_risk",
            "ended",
            survival_probability.alias("survival"),
        )
    )


def sessions_by_billing_type(
    sessions: DataFrame,
    subscriptions: DataFrame,
    terms: DataFrame,
    registrations: DataFrame,
) -> DataFrame:
    """Aggregate sessions by month, channel group and the player's billing type at session start.

    If several subscriptions are active, the latest start takes priority, then the largest plan id.
    Each owner's subscriptions are first reduced to a change history for an as-of join. This avoids
    a many-to-many join, which would be expensive for players with many sessions and subscriptions.
    """
    start, end = _closed_bounds()
    user_subscriptions = (
        billing.with_owner(
            billing.with_terms(subscriptions, terms, "inner"), registrations
        )
        .withColumns({"start": start, "end": end})
        .withColumn("priority", struct("start", "plan_id", "billing_type"))
    )
    changes = materialize(
        top_priority_changes(user_subscriptions, "user_id").select(
            "user_id", "at", "priority.billing_type"
        )
    )
    session_totals = (
        sessions.filter(isnotnull("start_datetime"))
        .groupBy("user_id", col("start_datetime").alias("at"), "channel_group")
        .agg(
            count("*").alias("rows"),
            F.sum(play_seconds()).alias("seconds"),
            count(play_seconds()).alias("timed"),
        )
    )
    hot_keys = combine_hot_keys(
        detect_hot_keys(changes, ["user_id"]), detect_hot_keys(sessions, ["user_id"])
    )
    return (
        join_as_of(session_totals, changes, "user_id", "at", hot=hot_keys)
        .fillna(FREE, "billing_type")
        .groupBy(month_of("at").alias("month"), "channel_group", "billing_type")
        .agg(
            F.sum("rows").alias("sessions"),
            count_distinct("user_id").alias("players"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
        )
    )


def _closed_bounds() -> tuple[Column, Column]:
    return fill_open_interval(col("start_date"), col("end_date"))
