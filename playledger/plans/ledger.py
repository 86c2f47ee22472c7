"""Billing ledger of the actual charges due in a year, which prorated revenue only estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    make_dt_interval,
    make_ym_interval,
    sequence,
    try_divide,
    when,
)

from playledger.functions.keywords import ONE_TIME
from playledger.functions.periods import Year, is_active
from playledger.functions.timestamps import day_of, month_index
from playledger.operators.joins import lookup_code

# Billing interval in calendar months or days, keyed by billing periods per year.
STEP_MONTHS = {12: 1, 1: 12}
STEP_DAYS = {52: 7, 365: 1}


def generate_charges(
    subscriptions: DataFrame, terms: DataFrame, year: Year
) -> DataFrame:
    """Return one row per charge due in the year, for subscriptions with a start date and a priced plan.

    One-time plans are charged on the start date. Recurring plans are charged on the start date and every
    billing cycle while active. Cycles are anchored to the start date, so January 31 is followed by the last
    day of February and then March 31. Only cycles near the year are generated, regardless of subscription age.
    """
    plan_columns = {
        "billing_type": col("billing_type"),
        "amount": col("cost_amount"),
        "months": _billing_interval(STEP_MONTHS),
        "days": _billing_interval(STEP_DAYS),
    }
    priced_df = lookup_code(
        subscriptions, terms, "plan_id", "inner", **plan_columns
    ).dropna(subset=["start_date", "amount"])
    start, months, days, cycle = map(col, ("start_date", "months", "days", "step"))
    is_one_time = col("billing_type") == ONE_TIME

    def count_cycles_until(day: Column) -> Column:
        month_cycles = try_divide(month_index(day) - month_index(start), months)
        cycles = floor(
            coalesce(month_cycles, try_divide(datediff(day, day_of(start)), days))
        )
        return greatest(when(~is_one_time, cycles), lit(0)).cast("int")

    first_cycle, last_cycle = (
        count_cycles_until(lit(year.month_starts[index])) for index in (0, -1)
    )
    due_at = (
        start + make_ym_interval(months=cycle * months) + make_dt_interval(cycle * days)
    )
    return (
        priced_df.withColumn("step", explode(sequence(first_cycle, last_cycle)))
        .filter(
            (F.year(day_of(due_at)) == year.number)
            & (is_one_time | is_active(start, col("end_date"), due_at))
        )
        .select(
            "user_registration_id",
            "payment_detail_id",
            "plan_id",
            "billing_type",
            (cycle + 1).alias("charge_no"),
            due_at.alias("due_at"),
            "amount",
        )
    )


def _billing_interval(intervals: dict[int, int]) -> Column:
    cases = (
        when(col("periods_per_year") == periods, interval)
        for periods, interval in intervals.items()
    )
    return coalesce(*cases, lit(0))
