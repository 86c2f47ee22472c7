"""Classify free-text descriptions by ordered keyword rules.

A rule is a (pattern, result) pair. Patterns match anywhere in the lowercased description and the first
match wins, so "kiosk" (which contains "ios") is a mobile channel and "daily" does not match "day".
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from playledger.functions.text import WHITE_SPACE

Rules = Sequence[tuple[str, str | int]]

UNKNOWN = "Unknown"

MOBILE_APP = "Mobile App"
ONLINE = "Online"
OTHER = "Other"
CHANNEL_GROUPS = (MOBILE_APP, ONLINE, OTHER, UNKNOWN)

ONE_TIME = "One-time"
SUBSCRIPTION = "Subscription"
BILLING_TYPES = (ONE_TIME, SUBSCRIPTION, UNKNOWN)

# Business-defined keywords for channels, one-time payments and billing periods per year.
CHANNEL_RULES = (("mobile|app|ios|android", MOBILE_APP), ("web|online|browser", ONLINE))
ONE_TIME_WORDS = f"once|one[{WHITE_SPACE}-]?time|single"
BILLING_RULES = ((ONE_TIME_WORDS, ONE_TIME),)
PERIOD_RULES = (
    ("month", 12),
    ("year|annual", 1),
    ("week", 52),
    ("day", 365),
    (ONE_TIME_WORDS, 0),
)
DEFAULT_PERIODS = 12


def first_match(description: Column, rules: Rules) -> Column:
    """Return the result of the first matching rule, or null if none match."""
    lowercased = lower(description)
    return coalesce(
        *(when(lowercased.rlike(pattern), result) for pattern, result in rules)
    )


def classify(
    description: Column, rules: Rules, *, unmatched: str | int, missing: str | None
) -> Column:
    """Apply :func:`first_match`, returning ``unmatched`` if no rule matches and ``missing`` for a null description."""
    result = coalesce(first_match(description, rules), lit(unmatched))
    return when(description.isNull(), missing).otherwise(result)


def channel_group(description: Column, rules: Rules = CHANNEL_RULES) -> Column:
    """Map a channel description to one of :data:`CHANNEL_GROUPS`."""
    return classify(description, rules, unmatched=OTHER, missing=UNKNOWN)


def billing_type(description: Column, rules: Rules = BILLING_RULES) -> Column:
    """Map a payment frequency description to one of :data:`BILLING_TYPES`."""
    return classify(description, rules, unmatched=SUBSCRIPTION, missing=UNKNOWN)


def periods_per_year(description: Column, rules: Rules = PERIOD_RULES) -> Column:
    """Return the number of billing periods per year for a frequency, or null if its description is null."""
    return classify(description, rules, unmatched=DEFAULT_PERIODS, missing=None)


def flag_one_time(description: Column, rules: Rules = BILLING_RULES) -> Column:
    """Return true if the description indicates a one-time payment; never null."""
    return billing_type(description, rules) == ONE_TIME
