"""Best-effort parsing of timestamps that match none of the nine accepted formats.

The results are suggestions for correcting the source data; the warehouse never uses them.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from playledger.functions.timestamps import full_year, month_number

_MONTH = (
    "(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_TIME_PATTERN = (
    r"(?:[ ,]+(?:at )?|(?<=\d)t)(\d\d?)(:\d\d(?::\d\d(?:\.\d{1,9})?)?)"
    r" ?([ap]m)? ?(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?)?\z"
)
_FILLER_PATTERN = (
    r"^(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*|(?<=\d)(?:st|nd|rd|th)\b|\bof\b"
)


class Layout(NamedTuple):
    """A date format: a regex over normalized date text, and the capture group index of each date part."""

    name: str
    pattern: str
    year: int
    month: int
    day: int | None = None


# In priority order. Slash-separated month-first dates are already an accepted format, so day-first takes precedence.
LAYOUTS = (
    Layout("year first", r"(\d{4}) (\d\d?) (\d\d?)", year=1, month=2, day=3),
    Layout("digits only", r"(\d{4})(\d\d)(\d\d)", year=1, month=2, day=3),
    Layout("day first", r"(\d\d?) (\d\d?) (\d{4}|\d\d)", year=3, month=2, day=1),
    Layout("month first", r"(\d\d?) (\d\d?) (\d{4}|\d\d)", year=3, month=1, day=2),
    Layout(
        "month name, day", rf"{_MONTH} (\d\d?) (\d{{4}}|\d\d)", year=3, month=1, day=2
    ),
    Layout(
        "day, month name", rf"(\d\d?) ?{_MONTH} ?(\d{{4}}|\d\d)", year=3, month=2, day=1
    ),
    Layout("month and year", r"(\d\d?) (\d{4}|\d\d)", year=2, month=1),
    Layout("year and month", r"(\d{4}) (\d\d?)", year=1, month=2),
    Layout("month name and year", rf"{_MONTH} (\d{{4}})", year=2, month=1),
)


def normalize_date_text(text: Column) -> Column:
    """Normalize a date to its numbers and month name, separated by single spaces: ``aug 17 2024``."""
    date_text = regexp_replace(
        lower(trim(text)), f"{_TIME_PATTERN}|{_FILLER_PATTERN}", ""
    )
    return trim(regexp_replace(date_text, "[ ,./-]+", " "))


def extract_time_text(text: Column) -> Column:
    """Extract the trailing time of day in 24-hour format, defaulting to midnight."""
    hour, minutes_seconds, am_pm = (
        regexp_extract(lower(trim(text)), _TIME_PATTERN, group) for group in (1, 2, 3)
    )
    hour = hour.try_cast("int")
    hour = (
        when((am_pm == "pm") & (hour < 12), hour + 12)
        .when((am_pm == "am") & (hour == 12), 0)
        .otherwise(hour)
    )
    return coalesce(concat(hour.cast("string"), minutes_seconds), lit("0:00"))


def parse_with_layout(date_text: Column, time_text: Column, layout: Layout) -> Column:
    """Parse :func:`normalize_date_text` and :func:`extract_time_text` output with one layout; null on failure."""
    pattern = rf"^{layout.pattern}\z"
    year = regexp_extract(date_text, pattern, layout.year)
    month = regexp_extract(date_text, pattern, layout.month)
    ymd_text = concat_ws(
        "-",
        when(length(year) == 2, full_year(year)).otherwise(year),
        month_number(month.substr(1, 3)) if _MONTH in layout.pattern else month,
        regexp_extract(date_text, pattern, layout.day) if layout.day else lit("1"),
    )
    return when(
        date_text.rlike(pattern),
        concat_ws(" ", ymd_text, time_text).try_cast("timestamp_ntz"),
    )
