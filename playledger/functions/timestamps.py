"""Parsing and arithmetic for wall-clock (``timestamp_ntz``) timestamps.

Each value is parsed independently, in one of nine formats::

    1  2024-3-5               4  2024-3-5 7:05:09.25    7  5-Mar-2024
    2  2024-3-5 7:05          5  3/5/2024               8  2024-03-05T07:05:09.25-06:00
    3  2024-3-5 7:05:09       6  3/5/2024 7:05          9  03/24

Spark's ``to_timestamp``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone,
which applies UTC offsets and shifts timestamps in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    find_in_set,
    floor,
    hour,
    length,
    lit,
    lower,
    make_dt_interval,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    to_date,
    trim,
    trunc,
    unix_date,
    when,
    year,
)

# The range of 64-bit nanosecond timestamps. Values outside it, such as year 9999, are treated as missing.
MIN_TIMESTAMP = "1677-09-21 00:12:43.145225"
MAX_TIMESTAMP = "2262-04-11 23:47:16.854775"

# Sentinels for open-ended intervals; both are outside the valid timestamp range.
OPEN_START_DATE = "0001-01-01"
OPEN_END_DATE = "9999-01-01"

# Two-digit years at or above the pivot map to the 1900s, lower ones to the 2000s.
CENTURY_PIVOT = "69"

MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

SECONDS_PER_DAY = 86_400

_ISO_8601 = r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_SPACE_SEPARATED = r"\d\d\d\d-\d\d?-\d\d?(?: \d\d?:\d\d?(?::\d\d?(?:\.\d{1,9})?)?)?"
_YEAR_FIRST = rf"^({_ISO_8601}|{_SPACE_SEPARATED}\z)(?:[+-]\d\d:\d\d|Z)?\z"
_MONTH_FIRST = r"^(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d?)?\z"
_NAMED_MONTH = r"^\d\d?-[A-Za-z]{3}-\d{4}\z"
_MONTH_YEAR = r"^\d\d/\d\d\z"


def timestamp_literal(value: str | date) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal for the given duration."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def month_number(month_name: Column) -> Column:
    """Map a three-letter English month name (case-insensitive) to 1-12, or 0 if unrecognized."""
    return find_in_set(lower(month_name), lit(MONTH_NAMES))


def full_year(two_digit_year: Column) -> Column:
    """Expand a two-digit year to four digits."""
    return concat(
        when(two_digit_year >= CENTURY_PIVOT, "19").otherwise("20"), two_digit_year
    )


def _is_year_first(text: Column) -> Column:
    return text.substr(5, 1) == "-"


def _strip_utc_offset(text: Column) -> Column:
    """Strip the UTC offset from format 8. Formats 1-4 are unchanged; anything else becomes an empty string."""
    return regexp_extract(text, _YEAR_FIRST, 1)


def _reorder_named_month(text: Column) -> Column:
    """Rewrite format 7 as year-month-day."""
    day = substring_index(text, "-", 1)
    return concat_ws("-", text.substr(-4, 4), month_number(text.substr(-8, 3)), day)


def _expand_month_year(text: Column) -> Column:
    """Rewrite format 9 as year-month-day, using the first day of the month."""
    return concat_ws("-", full_year(text.substr(4, 2)), text.substr(1, 2), lit("1"))


def parse_wall_clock(text: Column) -> Column:
    """Parse a wall-clock timestamp without a range check. Any UTC offset is dropped, not applied.

    Every format is normalized to year-first order and cast once, which is much cheaper than trying
    each date pattern in turn. The cast rejects invalid dates and times.
    """
    text = trim(text)
    normalized = (
        when(_is_year_first(text), _strip_utc_offset(text))
        .when(
            text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4")
        )
        .when(text.rlike(_MONTH_YEAR), _expand_month_year(text))
        .when(text.rlike(_NAMED_MONTH), _reorder_named_month(text))
    )
    return normalized.try_cast("timestamp_ntz")


def null_out_of_range(timestamp: Column) -> Column:
    """Replace timestamps outside :data:`MIN_TIMESTAMP` to :data:`MAX_TIMESTAMP` with null."""
    return when(
        (timestamp >= timestamp_literal(MIN_TIMESTAMP))
        & (timestamp <= timestamp_literal(MAX_TIMESTAMP)),
        timestamp,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in any supported format. Malformed, invalid and out-of-range values become null."""
    return null_out_of_range(parse_wall_clock(text))


def detect_timestamp_format(text: Column) -> Column:
    """Return the format number (1-9) of a string that :func:`parse_wall_clock` can parse."""
    text = trim(text)
    colon_count = length(text) - length(replace(text, lit(":")))
    return (
        when(text.substr(11, 1) == "T", 8)
        .when(text.contains("."), 4)
        .when(_is_year_first(text), 1 + colon_count)
        .when(text.contains("-"), 7)
        .when(length(text) == 5, 9)
        .otherwise(5 + colon_count)
    )


def exact_seconds(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def duration_seconds(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed, fractional seconds, or null if either is null."""
    return exact_seconds(start, end).cast("double")


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from start to end, unlike ``datediff``, which counts date boundaries."""
    return floor((end - start).cast("bigint") / SECONDS_PER_DAY)


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(timestamp), "month")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def day_bucket(timestamp: Column | str, bucket_days: int) -> Column:
    """Return a sequential bucket index, where each bucket spans ``bucket_days`` calendar days."""
    return floor(unix_date(day_of(timestamp)) / bucket_days)


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    day = day_of(timestamp)
    return year(day) * 12 + month(day) - 1


def microsecond_index(timestamp: Column) -> Column:
    """Return the number of microseconds since :data:`OPEN_START_DATE`."""
    return (
        exact_seconds(timestamp_literal(OPEN_START_DATE), timestamp) * 1_000_000
    ).cast("bigint")
