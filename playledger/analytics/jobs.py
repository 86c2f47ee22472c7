"""Jobs that run the reports on a directory of source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import (
    engagement,
    estimates,
    games,
    plan_mix,
    players,
    revenue,
    subscriptions,
)
from playledger.functions.periods import DEFAULT_YEAR, Year
from playledger.operators.aggregates import union_labelled
from playledger.plans.billing import load_plan_terms
from playledger.plans.channels import load_sessions
from playledger.sources.catalog import (
    CHANNELS,
    PAYMENTS,
    PROFILES,
    SESSIONS,
    SUBSCRIPTIONS,
    Sources,
)
from playledger.sources.scratch import output_dir, save


def monthly_revenue_by_plan(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Break down the year's revenue by month and plan."""
    sources = Sources.at(spark, source_dir)
    return revenue.monthly_revenue_by_plan(
        sources[SUBSCRIPTIONS], load_plan_terms(sources), Year(year)
    )


def revenue_by_payment_method(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = (DEFAULT_YEAR - 1, DEFAULT_YEAR, DEFAULT_YEAR + 1),
) -> DataFrame:
    """Compare gross revenue by payment method across years."""
    sources = Sources.at(spark, source_dir)
    return revenue.revenue_by_payment_method(
        sources[SUBSCRIPTIONS],
        load_plan_terms(sources),
        sources[PAYMENTS],
        [Year(year) for year in years],
    )


def revenue_by_channel(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Attribute the year's revenue to the channel groups used by paying players."""
    sources = Sources.at(spark, source_dir)
    return revenue.revenue_by_channel(
        _accrual_by_owner(sources, year), load_sessions(sources), Year(year)
    )


def recurring_revenue_movements(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Break down each month's change in annual recurring revenue into new, expansion, contraction and churn."""
    sources = Sources.at(spark, source_dir)
    return revenue.recurring_revenue_movements(
        sources[SUBSCRIPTIONS], load_plan_terms(sources), Year(year)
    )


def unpriced_subscriptions(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report subscriptions that silently count as zero in the year's revenue, with the reason."""
    sources = Sources.at(spark, source_dir)
    return revenue.unpriced_subscriptions(
        sources[SUBSCRIPTIONS], load_plan_terms(sources), Year(year)
    )


def expiring_payment_methods(
    spark: SparkSession,
    source_dir: str,
    as_of: date = date(2025, 1, 1),
    horizon: date = date(2025, 4, 1),
) -> DataFrame:
    """Find expired and soon-to-expire payment methods, and the annual revenue at risk."""
    sources = Sources.at(spark, source_dir)
    return revenue.expiring_payment_methods(
        sources[SUBSCRIPTIONS],
        load_plan_terms(sources),
        sources[PAYMENTS],
        as_of,
        horizon,
    )


def daily_active_subscriptions(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count active subscriptions and subscribed accounts for each day of the year."""
    sources = Sources.at(spark, source_dir)
    return subscriptions.daily_active_subscriptions(
        sources[SUBSCRIPTIONS], load_plan_terms(sources), Year(year)
    )


def plan_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count plan-to-plan transitions within an account, and report whether coverage was continuous."""
    return subscriptions.plan_transitions(Sources.at(spark, source_dir)[SUBSCRIPTIONS])


def subscription_coverage_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each account's subscriptions into continuous coverage intervals."""
    return subscriptions.coverage_spans(Sources.at(spark, source_dir)[SUBSCRIPTIONS])


def subscription_survival(
    spark: SparkSession, source_dir: str, observed_until: date = date(2025, 4, 1)
) -> DataFrame:
    """Estimate subscription survival by billing type, treating active subscriptions as right-censored."""
    sources = Sources.at(spark, source_dir)
    return subscriptions.survival(
        sources[SUBSCRIPTIONS], load_plan_terms(sources), observed_until
    )


def sessions_by_billing_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare activity in each channel group by the player's billing type at session time."""
    sources = Sources.at(spark, source_dir)
    return subscriptions.sessions_by_billing_type(
        load_sessions(sources),
        sources[SUBSCRIPTIONS],
        load_plan_terms(sources),
        sources.accounts(),
    )


def plan_mix_projection(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Forecast the distribution of accounts across plans for the twelve months after the year."""
    return plan_mix.forecast_plan_mix(
        Sources.at(spark, source_dir)[SUBSCRIPTIONS], Year(year)
    )


def rolling_active_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active player counts for each day with activity."""
    return engagement.rolling_active_players(Sources.at(spark, source_dir)[SESSIONS])


def player_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each player's first active month."""
    return engagement.retention_cohorts(Sources.at(spark, source_dir)[SESSIONS])


def play_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each player's longest streak of consecutive active days."""
    return engagement.play_streaks(Sources.at(spark, source_dir)[SESSIONS])


def session_outcome_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize sessions by month, channel group and status, with all subtotals."""
    return games.outcome_cube(load_sessions(Sources.at(spark, source_dir)))


def monthly_leaderboard(
    spark: SparkSession, source_dir: str, size: int = 10
) -> DataFrame:
    """Rank the top players per month and channel group."""
    return games.monthly_leaderboard(load_sessions(Sources.at(spark, source_dir)), size)


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the daily peak number of concurrent sessions, for capacity planning."""
    return games.peak_concurrent_sessions(Sources.at(spark, source_dir)[SESSIONS])


def overlapping_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts with overlapping sessions, a sign of account sharing."""
    return games.overlapping_sessions(Sources.at(spark, source_dir)[SESSIONS])


def score_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag outlier scores within each channel group and status."""
    return games.score_outliers(load_sessions(Sources.at(spark, source_dir)))


def player_summary(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Summarize activity, accounts and revenue in one row per player."""
    sources = Sources.at(spark, source_dir)
    return players.player_summary(
        load_sessions(sources),
        sources[PROFILES],
        sources.accounts(),
        _accrual_by_owner(sources, year),
        Year(year),
    )


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many new players register and subscribe, and the median time to subscribe."""
    sources = Sources.at(spark, source_dir)
    return players.conversion_funnel(
        load_sessions(sources), sources.accounts(), sources[SUBSCRIPTIONS]
    )


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group users who share an email address or a payment card, to count unique customers."""
    sources = Sources.at(spark, source_dir)
    return players.linked_accounts(
        sources[PROFILES], sources.accounts(), sources[SUBSCRIPTIONS], sources[PAYMENTS]
    )


def approx_active_players(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches and use them to estimate daily, monthly and all-time active players."""
    sketches = estimates.daily_player_sketches(
        load_sessions(Sources.at(spark, source_dir))
    )
    return estimates.active_players(
        save(sketches, f"{output_dir(spark, out_dir)}/daily_player_sketches")
    )


def approx_plan_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate plan adoption per year and billing type without shuffling registration ids."""
    sources = Sources.at(spark, source_dir)
    return estimates.plan_adoption(sources[SUBSCRIPTIONS], load_plan_terms(sources))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per month and channel group."""
    return estimates.duration_quantiles(load_sessions(Sources.at(spark, source_dir)))


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among users, accounts, payment methods and IP addresses."""
    sources = Sources.at(spark, source_dir)
    specs_by_key = {
        "user_id": SESSIONS,
        "user_registration_id": SUBSCRIPTIONS,
        "payment_detail_id": SUBSCRIPTIONS,
        "ip_address": PROFILES,
    }
    return union_labelled(
        "key_column",
        {
            key: estimates.find_heavy_hitters(sources[spec], key, share)
            for key, spec in specs_by_key.items()
        },
    )


def approx_channel_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the player overlap for each pair of channels."""
    sources = Sources.at(spark, source_dir)
    return estimates.channel_overlap(sources[SESSIONS], sources[CHANNELS])


def sample_sessions_for_review(
    spark: SparkSession, source_dir: str, size: int = 400, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of sessions, stratified by channel group, for manual review."""
    return estimates.sample_sessions(
        load_sessions(Sources.at(spark, source_dir)), size, seed
    )


def _accrual_by_owner(sources: Sources, year: int) -> DataFrame:
    return revenue.accrual_by_owner(
        sources[SUBSCRIPTIONS], load_plan_terms(sources), sources.accounts(), Year(year)
    )
