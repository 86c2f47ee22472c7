"""Forecast the distribution of accounts across plans with a Markov chain of one year's monthly transitions.

A registration's *state* is the plan of its latest active subscription, or ``none``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from playledger.analytics.common import is_active_on
from playledger.functions.periods import Year
from playledger.operators.aggregates import sum_or_zero, union_all
from playledger.operators.joins import join_lookup
from playledger.sources.scratch import materialize

NO_PLAN = "none"


def forecast_plan_mix(
    subscriptions: DataFrame, year: Year, horizon_months: int = 12
) -> DataFrame:
    """Return the expected registration count per state for each of the ``horizon_months`` months after the year."""
    transition_counts = materialize(_count_transitions(subscriptions, year))
    transition_probs = materialize(_transition_probabilities(transition_counts))
    initial_count = sum_or_zero(when(isnull("next_state"), col("steps"))).cast("double")
    forecast = transition_counts.groupBy("state").agg(
        lit(0).alias("months_ahead"), initial_count.alias("registrations")
    )
    months_ahead = col("months_ahead")
    step_months = col("months")
    for month_offset in range(horizon_months):
        forecast = (
            join_lookup(forecast, transition_probs, ["state"], "inner")
            .filter((step_months == 0) | (months_ahead == month_offset))
            .groupBy(
                (months_ahead + step_months).alias("months_ahead"),
                col("next_state").alias("state"),
            )
            .agg(F.sum(col("registrations") * col("chance")).alias("registrations"))
        )
    return forecast.filter(months_ahead > 0)


def _count_transitions(subscriptions: DataFrame, year: Year) -> DataFrame:
    """Count ``state, next_state`` pairs over the 13 month starts. The last month has a null ``next_state``."""
    has_plan = isnotnull("plan_id")
    latest_plans = (
        F.max(when(has_plan & is_active_on(day), struct("start_date", "plan_id")))
        for day in year.month_starts
    )
    states = array(
        *(
            coalesce(plan["plan_id"].cast("string"), lit(NO_PLAN))
            for plan in latest_plans
        )
    )
    return (
        subscriptions.filter(isnotnull("user_registration_id"))
        .groupBy("user_registration_id")
        .agg(states.alias("states"))
        .select("states", posexplode("states").alias("month", "state"))
        .groupBy("state", get("states", col("month") + 1).alias("next_state"))
        .agg(count("*").alias("steps"))
    )


def _transition_probabilities(counts: DataFrame) -> DataFrame:
    """Return each transition's probability and duration as ``state, next_state, chance, months``.

    In addition to the observed transitions, every state gets two self-loops. A one-month loop makes
    the state absorbing if it has no observed transitions, even to itself. A zero-month loop
    carries the months already forecast into the next iteration.
    """
    is_observed = isnotnull("next_state")
    total_outgoing = F.sum("steps").over(Window.partitionBy("state"))
    observed = counts.filter(is_observed).withColumns(
        {"chance": col("steps") / total_outgoing, "months": lit(1)}
    )
    self_loops = (
        counts.groupBy("state")
        .agg(bool_or(is_observed).alias("is_seen"))
        .withColumn("next_state", col("state"))
    )
    absorbing = self_loops.withColumns(
        {"chance": when(col("is_seen"), 0.0).otherwise(1.0), "months": lit(1)}
    )
    carry_forward = self_loops.withColumns({"chance": lit(1.0), "months": lit(0)})
    return union_all([observed, absorbing, carry_forward]).select(
        "state", "next_state", "chance", "months"
    )
