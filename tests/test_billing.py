from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playledger.analytics import jobs as analytics
from playledger.functions import keywords
from playledger.functions.periods import Year
from playledger.operators.columns import cast_columns
from playledger.plans import billing, channels, jobs
from tests.support import apply, rows

FREQUENCY_SCHEMA = "payment_frequency_code string, english_description string, french_description string"
SUBSCRIPTION_SCHEMA = (
    "user_registration_id bigint, plan_id bigint, start_date string, end_date string"
)
MONTHLY = 1
ANNUAL = 2
ONCE = 3
DAILY = 4
NO_SUCH_PLAN = 5


@pytest.fixture(scope="module")
def plans(spark):
    prices = [
        (MONTHLY, "M", "10"),
        (ANNUAL, "Y", "9.99"),
        (ONCE, "O", "14.99"),
        (DAILY, "D", "1"),
    ]
    return spark.createDataFrame(
        [(plan_id, code, Decimal(cost)) for plan_id, code, cost in prices],
        "plan_id bigint, payment_frequency_code string, cost_amount decimal(18,4)",
    )


@pytest.fixture(scope="module")
def frequencies(spark):
    frequency_rows = [
        ("M", "Monthly", "Mensuel"),
        ("Y", "Annually", "Annuel"),
        ("O", "Onetime", "Une fois"),
    ]
    return spark.createDataFrame(
        [*frequency_rows, ("D", "Daily", None)], FREQUENCY_SCHEMA
    )


def test_channels_are_grouped_by_first_matching_keyword(spark):
    expected = {"Browser": "Online", "Web app": "Mobile App", "Kiosk": "Mobile App"}
    expected |= {"Console": "Other", None: "Unknown"}
    assert apply(spark, keywords.channel_group, expected) == expected


def test_billing_type_and_periods_are_derived_from_keywords(spark):
    expected = {
        "Monthly": ("Subscription", 12),
        "ANNUALLY": ("Subscription", 1),
        "Biweekly": ("Subscription", 52),
        "Every day": ("Subscription", 365),
        "Daily": ("Subscription", 12),
        "Une fois": ("Subscription", 12),
        "One time": ("One-time", 0),
        "one  time": ("Subscription", 12),
        "Once a month": ("One-time", 12),
        None: ("Unknown", None),
    }
    actual = apply(
        spark,
        lambda text: struct(
            keywords.billing_type(text), keywords.periods_per_year(text)
        ),
        expected,
    )
    assert actual == expected


def test_keyword_rules_can_be_overridden(spark):
    rules = [("quarter", 4), *keywords.PERIOD_RULES]
    assert apply(
        spark, lambda text: keywords.periods_per_year(text, rules), ["Quarterly"]
    ) == {"Quarterly": 4}


def test_revenue_per_subscription(spark, plans, frequencies):
    cases = [
        (ANNUAL, "2024-03-02", None, 304, 8.297705),
        (ANNUAL, "2024-05-15", "2024-11-24", 193, 5.267951),
        (MONTHLY, None, None, 365, 119.672131),
        (DAILY, "2023-06-01", None, 365, 11.967213),
        (MONTHLY, "2024-01-01 23:00", "2024-01-02 01:00", 0, 0),
        (MONTHLY, "2023-01-01", "2023-06-01", 0, 0),
        (ONCE, "2024-03-31", "2024-01-01", 0, 14.99),
        (ONCE, "2024-12-31 23:59:59", None, 0, 14.99),
        (ONCE, "2024-12-31 23:59:59.5", None, 0, 0),
        (ONCE, None, None, 365, 0),
        (NO_SUCH_PLAN, None, None, 365, 0),
    ]
    subscription_rows = [
        (i, plan_id, start, end) for i, (plan_id, start, end, *_) in enumerate(cases)
    ]
    subscriptions_df = cast_columns(
        spark.createDataFrame(subscription_rows, SUBSCRIPTION_SCHEMA)
    )
    revenue_df = billing.subscription_revenue(
        subscriptions_df, billing.plan_terms(plans, frequencies), Year(2024)
    )
    assert rows(
        revenue_df.select("user_registration_id", "overlap_days", "gross_revenue")
    ) == [
        (i, days, pytest.approx(revenue, abs=1e-6))
        for i, (*_, days, revenue) in enumerate(cases)
    ]


def test_proration_uses_actual_days_in_year(spark, plans, frequencies):
    open_ended_df = cast_columns(
        spark.createDataFrame([(1, MONTHLY, None, None)], SUBSCRIPTION_SCHEMA)
    )
    total = billing.gross_revenue(
        open_ended_df, billing.plan_terms(plans, frequencies), Year(2023)
    ).first()
    assert (total.revenue_year, total.gross_revenue) == (
        2023,
        pytest.approx(120 * 364 / 365),
    )


def test_falls_back_to_french_only_when_english_column_is_missing(plans, frequencies):
    def get_one_time_plan_terms(frequencies_df):
        terms_df = billing.plan_terms(plans, frequencies_df).filter(
            col("plan_id") == ONCE
        )
        return rows(terms_df.select("billing_type", "periods_per_year"))

    assert get_one_time_plan_terms(frequencies) == [("One-time", 0)]
    assert get_one_time_plan_terms(frequencies.drop("english_description")) == [
        ("Subscription", 12)
    ]
    assert get_one_time_plan_terms(frequencies.select("payment_frequency_code")) == [
        ("Unknown", 12)
    ]


def test_channels_without_descriptions_are_counted_by_code(spark):
    session_rows = [(1, "A"), (2, "A"), (None, "B"), (3, None)]
    sessions_df = spark.createDataFrame(
        session_rows, "play_session_id long, channel_code string"
    )
    codes_df = spark.createDataFrame([("A",)], "channel_code string")
    assert rows(channels.sessions_by_channel(sessions_df, codes_df)) == [
        ("A", 2),
        ("B", 0),
        (None, 1),
    ]


def test_conflicting_frequency_rows_raise_instead_of_inflating_revenue(
    spark, plans, frequencies
):
    conflicting_df = frequencies.union(
        spark.createDataFrame([("M", "Monthly", "Par mois")], FREQUENCY_SCHEMA)
    )
    with pytest.raises(
        SparkRuntimeException, match="Differing rows for payment_frequency_code M"
    ):
        billing.plan_terms(plans, conflicting_df).collect()


@pytest.mark.parametrize(
    "breakdown",
    [
        analytics.monthly_revenue_by_plan,
        analytics.revenue_by_channel,
        lambda spark, source_dir, year: analytics.revenue_by_payment_method(
            spark, source_dir, [year]
        ),
    ],
)
def test_breakdowns_sum_to_gross_revenue_for_non_default_year(
    spark, awkward_dir, breakdown
):
    total = jobs.gross_revenue(spark, awkward_dir, 2025).first().gross_revenue
    assert total > 0
    assert breakdown(spark, awkward_dir, 2025).agg(F.sum("revenue")).first()[
        0
    ] == pytest.approx(total)
