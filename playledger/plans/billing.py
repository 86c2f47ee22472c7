"""Plan pricing, plan adoption and subscription revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from playledger.functions import keywords
from playledger.functions.periods import Year
from playledger.operators.aggregates import count_distinct_by_group
from playledger.operators.joins import join_skewed, lookup_code
from playledger.plans.channels import description_column
from playledger.sources.catalog import FREQUENCIES, PLANS, Sources


def plan_terms(plans: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Derive each plan's billing terms from its payment frequency description.

    ``defaulted`` is true when no keyword matched for ``periods_per_year``. ``yearly_price`` is null
    for one-time plans and unparseable costs.
    """
    description = col("description")
    periods = coalesce(
        keywords.periods_per_year(description), lit(keywords.DEFAULT_PERIODS)
    )
    enriched = lookup_code(
        plans,
        frequencies,
        "payment_frequency_code",
        description=description_column(frequencies),
    )
    return enriched.withColumn("periods_per_year", periods).select(
        "plan_id",
        "cost_amount",
        keywords.billing_type(description).alias("billing_type"),
        "periods_per_year",
        keywords.first_match(description, keywords.PERIOD_RULES)
        .isNull()
        .alias("defaulted"),
        when(
            ~keywords.flag_one_time(description),
            col("cost_amount") * col("periods_per_year"),
        ).alias("yearly_price"),
    )


def load_plan_terms(sources: Sources) -> DataFrame:
    """Compute :func:`plan_terms` from the source tables."""
    return plan_terms(sources[PLANS], sources[FREQUENCIES])


def with_terms(
    subscriptions: DataFrame, terms: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the plan's billing type and prices. ``how="inner"`` drops subscriptions to unknown plans."""
    exprs = {
        name: col(name) for name in ("billing_type", "cost_amount", "yearly_price")
    }
    return lookup_code(subscriptions, terms, "plan_id", how, **exprs)


def registration_owners(registrations: DataFrame) -> DataFrame:
    """Return the lowest ``user_id`` for each registration id, ignoring rows where either is null."""
    return (
        registrations.dropna(subset=["user_registration_id", "user_id"])
        .groupBy("user_registration_id")
        .agg(F.min("user_id").alias("user_id"))
    )


def with_owner(subscriptions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add the owner's ``user_id`` to each subscription, dropping subscriptions without an owner."""
    return join_skewed(
        subscriptions, registration_owners(registrations), ["user_registration_id"]
    )


def overlap_days(year: Year) -> Column:
    """Return the number of whole days that a subscription overlaps the year."""
    return year.overlap_days(col("start_date"), col("end_date"))


def recurring_accrual(year: Year) -> Column:
    """Return the accrual for recurring plans, otherwise 0. Requires the :func:`with_terms` columns."""
    return year.prorate_recurring(col("yearly_price"), overlap_days(year))


def one_time_accrual(year: Year) -> Column:
    """Return the accrual for one-time plans, otherwise 0. Requires the :func:`with_terms` columns."""
    cost = when(col("billing_type") == keywords.ONE_TIME, col("cost_amount"))
    return year.recognize_one_time(cost, col("start_date"))


def accrual(year: Year) -> Column:
    """Return revenue times the days in the year, as an exact decimal. Requires the :func:`with_terms` columns."""
    return recurring_accrual(year) + one_time_accrual(year)


def plan_adoption(subscriptions: DataFrame, terms: DataFrame) -> DataFrame:
    """Count distinct registrations per billing type over all time; a registration can count under several."""
    enriched = with_terms(subscriptions, terms)
    return count_distinct_by_group(
        enriched, "billing_type", "user_registration_id", "unique_users"
    )


def subscription_revenue(
    subscriptions: DataFrame, terms: DataFrame, year: Year
) -> DataFrame:
    """Return each subscription with its overlap days and revenue for the year."""
    return with_terms(subscriptions, terms).select(
        *subscriptions.columns,
        overlap_days(year).alias("overlap_days"),
        *_revenue_columns(year, recurring_accrual(year), one_time_accrual(year)),
    )


def gross_revenue(subscriptions: DataFrame, terms: DataFrame, year: Year) -> DataFrame:
    """Return one row with the year's recurring, one-time and total revenue; zeros if none accrued."""
    return with_terms(subscriptions, terms).agg(
        lit(year.number).alias("revenue_year"),
        count("*").alias("subscriptions"),
        *_revenue_columns(
            year, F.sum(recurring_accrual(year)), F.sum(one_time_accrual(year))
        ),
    )


def _revenue_columns(year: Year, recurring: Column, one_time: Column) -> list[Column]:
    return [
        year.revenue(recurring).alias("recurring_revenue"),
        year.revenue(one_time).alias("one_time_revenue"),
        year.revenue(recurring + one_time).alias("gross_revenue"),
    ]
