"""Date and timezone-naive timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_sql(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def time_sql(timestamp: datetime) -> str:
    """Format a timestamp as a SQL TIMESTAMP_NTZ literal with second precision."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ', 'seconds')}'"


def days_before(as_of: datetime, days: int) -> date:
    """Return the date `days` days before `as_of`."""
    return as_of.date() - timedelta(days=days)


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from `start` to `end`. Unlike `timestampdiff`, this ignores daylight saving time."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def date_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.expr(f"CAST({column} AS DATE)")


def month_of(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.expr(f"trunc(CAST({column} AS DATE), 'month')")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if isinstance(self.first, datetime) or isinstance(self.last, datetime):
            raise TypeError("a day range takes dates without a time of day")
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def since(cls, as_of: datetime, days: int) -> DayRange:
        """Return the "last N days" range used by reports: from midnight N days ago, with no upper bound."""
        return cls(first=days_before(as_of, days))

    @classmethod
    def through_today(cls, as_of: datetime, days: int) -> DayRange:
        """Return the range covering the `as_of` date and the preceding `days` days."""
        return cls(days_before(as_of, days), as_of.date())

    @classmethod
    def completed(cls, as_of: datetime) -> DayRange:
        """Return the range of all dates before the `as_of` date."""
        return cls(last=days_before(as_of, 1))

    def covers_sql(self, column: str) -> str:
        """Build a range predicate on the uncast date or timestamp column to allow pushdown. Nulls never match."""
        predicates = [f"{column} IS NOT NULL"]
        if self.first:
            predicates.append(f"{column} >= {date_sql(self.first)}")
        if self.last:
            predicates.append(f"{column} < date_add({date_sql(self.last)}, 1)")
        return f"({' AND '.join(predicates)})"

    def covers(self, column: str) -> Column:
        return F.expr(self.covers_sql(column))


ALL_DAYS = DayRange()
