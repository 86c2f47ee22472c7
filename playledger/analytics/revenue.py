"""Revenue broken down by month, plan, payment method and channel. Every breakdown adds up to the total."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from playledger.analytics.common import (
    is_active_on,
    filter_valid_sessions,
    aggregate_by_channel_group,
)
from playledger.functions.keywords import CHANNEL_GROUPS, ONE_TIME, UNKNOWN
from playledger.functions.numbers import MONEY_TOTAL
from playledger.functions.periods import Year
from playledger.functions.timestamps import (
    OPEN_END_DATE,
    day_of,
    timestamp_literal,
    month_of,
)
from playledger.operators.aggregates import (
    dedupe_by_key,
    build_cartesian_grid,
    sum_or_zero,
    union_all,
)
from playledger.plans import billing

NO_PLAY = "No play"


def monthly_revenue_by_plan(
    subscriptions: DataFrame, terms: DataFrame, year: Year
) -> DataFrame:
    """Compute billed days and revenue per plan and month, zero-filling months without revenue."""
    month = col("month")
    months = explode(lit(year.month_starts[:-1])).alias("month")
    first_day = day_of(year.clamp(col("start_date"), col("end_date"))[0])
    billed_days = (
        when(col("billing_type") != ONE_TIME, billing.overlap_days(year))
        .otherwise(0)
        .cast("int")
    )
    billed_periods = billing.with_terms(subscriptions, terms, "inner").select(
        "plan_id",
        "yearly_price",
        first_day.alias("first_day"),
        date_add(first_day, billed_days).alias("end_day"),
        billing.one_time_accrual(year).alias("one_time"),
    )
    days_in_month = datediff(
        least("end_day", add_months(month, 1)), greatest("first_day", month)
    )
    is_first_month = month_of("first_day") == month
    monthly_accruals = (
        billed_periods.select("*", months)
        .withColumn("days", greatest(days_in_month, lit(0)))
        .filter((col("days") > 0) | is_first_month)
        .withColumn(
            "accrual",
            year.prorate_recurring(col("yearly_price"), col("days"))
            + when(is_first_month, col("one_time")).otherwise(0),
        )
    )
    return (
        union_all([monthly_accruals, terms.select("plan_id", months)])
        .groupBy("plan_id", "month")
        .agg(
            sum_or_zero("days").alias("billed_days"),
            year.revenue(F.sum("accrual")).alias("revenue"),
        )
    )


def revenue_by_payment_method(
    subscriptions: DataFrame,
    terms: DataFrame,
    payments: DataFrame,
    years: Sequence[Year],
) -> DataFrame:
    """Compute revenue per year and payment method, using the method with the latest expiry for each payment id."""
    latest_expiry_first = timestamp_literal(OPEN_END_DATE) - col(
        "payment_method_expiry"
    )
    payment_methods = dedupe_by_key(
        payments.drop("payment_method_value"),
        ["payment_detail_id"],
        [latest_expiry_first, "payment_method_code"],
    )
    accruals = billing.with_terms(subscriptions, terms).select(
        "payment_detail_id",
        *(billing.accrual(year).alias(f"accrual_{year.number}") for year in years),
    )
    payment_totals = accruals.groupBy("payment_detail_id").agg(
        *(
            F.sum(f"accrual_{year.number}").alias(f"total_{year.number}")
            for year in years
        ),
        *(
            count_if(col(f"accrual_{year.number}") != 0).alias(f"earning_{year.number}")
            for year in years
        ),
    )
    yearly_totals = array(
        *(
            struct(
                lit(year.number).alias("revenue_year"),
                F.sum(f"earning_{year.number}").alias("earning_subscriptions"),
                year.revenue(F.sum(f"total_{year.number}")).alias("revenue"),
            )
            for year in years
        )
    )
    return (
        payment_totals.join(payment_methods, "payment_detail_id", "left")
        .groupBy(coalesce("payment_method_code", lit(UNKNOWN)).alias("payment_method"))
        .agg(yearly_totals.alias("years"))
        .select("payment_method", inline("years"))
    )


def accrual_by_owner(
    subscriptions: DataFrame, terms: DataFrame, registrations: DataFrame, year: Year
) -> DataFrame:
    """Return ``user_id, accrual`` per subscription owner; subscriptions without an owner get a null ``user_id``."""
    registration_accruals = (
        billing.with_terms(subscriptions, terms, "inner")
        .groupBy("user_registration_id")
        .agg(F.sum(billing.accrual(year)).alias("accrual"))
    )
    joined = registration_accruals.join(
        billing.registration_owners(registrations), "user_registration_id", "left"
    )
    return joined.groupBy("user_id").agg(F.sum("accrual").alias("accrual"))


def revenue_by_channel(
    accruals: DataFrame, sessions: DataFrame, year: Year
) -> DataFrame:
    """Allocate :func:`accrual_by_owner` amounts to channel groups in proportion to the owner's sessions in the year."""
    session_shares = (
        filter_valid_sessions(sessions)
        .filter(F.year(day_of("start_datetime")) == year.number)
        .groupBy("user_id")
        .agg(
            aggregate_by_channel_group(
                lambda in_group: count_if(in_group) / count("*")
            ).alias("shares")
        )
    )
    allocations = (
        accruals.join(session_shares, "user_id", "left")
        .select("accrual", inline_outer("shares"))
        .fillna({"value": 1.0, "channel_group": NO_PLAY})
    )
    return (
        union_all(
            [
                allocations,
                build_cartesian_grid(
                    sessions.sparkSession, {"channel_group": [*CHANNEL_GROUPS, NO_PLAY]}
                ),
            ]
        )
        .groupBy("channel_group")
        .agg(year.revenue(F.sum(col("accrual") * col("value"))).alias("revenue"))
    )


def recurring_revenue_movements(
    subscriptions: DataFrame, terms: DataFrame, year: Year
) -> DataFrame:
    """Compute monthly movements in annual recurring revenue (ARR), classified at the registration level."""
    months = {"month": year.month_starts[:-1]}
    opening_arr = col("before")
    closing_arr = col("after")
    month_start_arr = (
        sum_or_zero(when(is_active_on(day), col("yearly_price")))
        for day in year.month_starts
    )
    monthly_arr_pairs = arrays_zip(
        lit(months["month"]).alias("month"),
        F.slice("rates", 1, 12).alias("before"),
        F.slice("rates", 2, 12).alias("after"),
    )
    registration_arr = (
        billing.with_terms(subscriptions, terms, "inner")
        .filter(isnotnull("user_registration_id") & isnotnull("yearly_price"))
        .groupBy("user_registration_id")
        .agg(array(*month_start_arr).alias("rates"))
        .select(inline(monthly_arr_pairs))
    )
    is_retained = (opening_arr != 0) & (closing_arr != 0)
    amounts = {
        "opening": opening_arr,
        "new_business": when(opening_arr == 0, closing_arr),
        "expansion": when(
            is_retained & (closing_arr > opening_arr), closing_arr - opening_arr
        ),
        "contraction": when(
            is_retained & (closing_arr < opening_arr), closing_arr - opening_arr
        ),
        "churn": when(closing_arr == 0, -opening_arr),
        "closing": closing_arr,
    }
    return (
        union_all(
            [registration_arr, build_cartesian_grid(subscriptions.sparkSession, months)]
        )
        .groupBy("month")
        .agg(
            *(
                sum_or_zero(amount).cast(MONEY_TOTAL).alias(name)
                for name, amount in amounts.items()
            )
        )
    )


def unpriced_subscriptions(
    subscriptions: DataFrame, terms: DataFrame, year: Year
) -> DataFrame:
    """Count, by plan and cause, the subscriptions that accrue no revenue in the year due to a data quality issue."""
    start = col("start_date")
    end = col("end_date")
    is_one_time = col("billing_type") == ONE_TIME
    starts_in_year = year.contains(start)
    is_active_in_year = (billing.overlap_days(year) > 0) | starts_in_year
    should_accrue = when(
        is_one_time, coalesce(starts_in_year, is_active_in_year)
    ).otherwise(is_active_in_year)
    cause = (
        when(isnull("plan_id"), "no plan")
        .when(isnull("billing_type"), "unknown plan")
        .when(isnull("cost_amount"), "unreadable price")
        .when(is_one_time & start.isNull(), "one-time payment without a start")
        .when(~is_one_time & (start > end), "ends before it starts")
    )
    return (
        billing.with_terms(subscriptions, terms)
        .filter(should_accrue & cause.isNotNull())
        .groupBy("plan_id", cause.alias("cause"))
        .agg(
            count("*").alias("subscriptions"),
            count_distinct("user_registration_id").alias("registrations"),
        )
    )


def expiring_payment_methods(
    subscriptions: DataFrame,
    terms: DataFrame,
    payments: DataFrame,
    as_of: date,
    cutoff_date: date,
) -> DataFrame:
    """Find payment methods that expire before ``cutoff_date`` and have recurring subscriptions active on ``as_of``."""
    expiring_methods = (
        payments.groupBy("payment_detail_id")
        .agg(F.max("payment_method_expiry").alias("expiry"))
        .filter(col("expiry") < timestamp_literal(cutoff_date))
        .withColumn(
            "state",
            when(col("expiry") < timestamp_literal(as_of), "expired").otherwise(
                "expiring"
            ),
        )
    )
    recurring_totals = (
        billing.with_terms(subscriptions, terms, "inner")
        .filter(is_active_on(as_of) & (col("billing_type") != ONE_TIME))
        .groupBy("payment_detail_id")
        .agg(
            count("*").alias("subscriptions"),
            sum_or_zero("yearly_price").cast(MONEY_TOTAL).alias("yearly_amount"),
        )
    )
    return expiring_methods.join(recurring_totals, "payment_detail_id")
