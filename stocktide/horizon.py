"""Planning horizons and lookback periods relative to a business date."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

# Defaults for when the caller passes no date. Jobs never read the system clock, so runs are reproducible.
DEFAULT_BUSINESS_DATE = date(2025, 3, 15)
DEFAULT_RUN_TIME = datetime(2025, 3, 15, 9, 5)


def add_months(day: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end on {self.end}, before its start {self.start}"
            )

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        return [self.start + timedelta(offset) for offset in range(self.day_count)]

    def month_ends(self) -> list[date]:
        return [day for day in self.days() if (day + timedelta(1)).day == 1]

    def holds(self, column: str) -> Column:
        """Check whether the date in ``column`` is within the period; null if the date is null."""
        return col(column).between(self.start, self.end)


def planning_horizon(as_of: date, days: int = 180) -> Period:
    """Return the period from the first of the ``as_of`` month (the last stock count) to ``days`` days later."""
    start = as_of.replace(day=1)
    return Period(start, start + timedelta(days))


def closed_months(as_of: date, months: int) -> Period:
    """Return the period covering the last ``months`` full months before the ``as_of`` month."""
    month_start = as_of.replace(day=1)
    return Period(add_months(month_start, -months), month_start - timedelta(1))
