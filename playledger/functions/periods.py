"""Validity intervals, calendar years and revenue proration.

An interval has a start and an end. A null start or end means the interval is unbounded on that side.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, when

from playledger.functions.timestamps import (
    OPEN_START_DATE,
    OPEN_END_DATE,
    timestamp_literal,
    whole_days,
)

DEFAULT_YEAR = 2024


def add_months(start_date: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, min(start_date.day, monthrange(year, month + 1)[1]))


def fill_open_interval(start: Column, end: Column) -> tuple[Column, Column]:
    """Replace null bounds with sentinels that sort before and after every valid timestamp."""
    return coalesce(start, timestamp_literal(OPEN_START_DATE)), coalesce(
        end, timestamp_literal(OPEN_END_DATE)
    )


def is_reversed(start: Column, end: Column) -> Column:
    """Return whether both bounds are set and the start is after the end. Never returns null."""
    return (start > end).eqNullSafe(True)


def is_active(start: Column, end: Column, as_of: Column) -> Column:
    """Return whether ``as_of`` falls in the half-open interval ``[start, end)``."""
    start, end = fill_open_interval(start, end)
    return (start <= as_of) & (end > as_of)


@dataclass(frozen=True)
class Year:
    """A calendar year, from January 1 00:00:00 to December 31 23:59:59."""

    number: int

    @property
    def first_day(self) -> date:
        return date(self.number, 1, 1)

    @property
    def days(self) -> int:
        return (date(self.number + 1, 1, 1) - self.first_day).days

    @property
    def month_starts(self) -> list[date]:
        """The first day of each month, followed by January 1 of the next year (13 dates)."""
        return [add_months(self.first_day, months) for months in range(13)]

    @property
    def _bounds(self) -> tuple[Column, Column]:
        return timestamp_literal(self.first_day), timestamp_literal(
            f"{date(self.number, 12, 31)} 23:59:59"
        )

    def contains(self, timestamp: Column) -> Column:
        """Return whether a timestamp falls within the year, inclusive of both bounds."""
        return timestamp.between(*self._bounds)

    def clamp(self, start: Column, end: Column) -> tuple[Column, Column]:
        """Clamp an interval to the year. Null bounds become the year's bounds."""
        year_start, year_end = self._bounds
        return greatest(start, year_start), least(end, year_end)

    def overlap_days(self, start: Column, end: Column) -> Column:
        """Return the number of whole days an interval overlaps the year, or 0 if there is no overlap.

        The year ends one second before midnight, so a full year yields ``days - 1``.
        """
        return greatest(whole_days(*self.clamp(start, end)), lit(0))

    def prorate_recurring(self, yearly_price: Column, overlap_days: Column) -> Column:
        """Return a recurring plan's *accrual*: its revenue multiplied by the number of days in the year.

        Accruals are exact decimals, so their sum does not depend on row order.
        Sum them first and call :meth:`revenue` once.
        """
        return coalesce(yearly_price * overlap_days, lit(0))

    def recognize_one_time(self, cost: Column, start: Column) -> Column:
        """Return a one-time payment's accrual, recognized in full if it starts within the year."""
        return coalesce(when(self.contains(start), cost * self.days), lit(0))

    def revenue(self, accrual: Column) -> Column:
        """Convert an accrual, or a sum of accruals, to revenue. Null is treated as 0."""
        return coalesce(accrual.cast("double") / self.days, lit(0.0))
