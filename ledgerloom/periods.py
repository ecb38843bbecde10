"""Date ranges and calendar helpers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from ledgerloom.functions.literals import date_literal

ONE_DAY = timedelta(days=1)


def from_unix_days(unix_days: Iterable[int]) -> list[date]:
    """Convert Spark `unix_date` values to sorted dates.

    Collecting date columns directly would shift some historical dates.
    """
    return [date(1970, 1, 1) + timedelta(offset) for offset in sorted(unix_days)]


def get_month_starts(days: Iterable[date]) -> list[date]:
    """Return the first day of each distinct month in `days`, in ascending order."""
    return sorted({day.replace(day=1) for day in days})


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before its start {self.first}"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        """Create a single-day period."""
        return cls(day, day)

    @classmethod
    def month_before(cls, run_date: date) -> Period:
        """Return the reporting period for `run_date`, e.g. 28 February to 30 March for 31 March."""
        previous_month_end = run_date.replace(day=1) - ONE_DAY
        start_date = previous_month_end.replace(
            day=min(run_date.day, previous_month_end.day)
        )
        return cls(start_date, run_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def whole_months(self) -> list[Period]:
        """Return the calendar months fully contained in the period."""
        month_ends = [day for day in self.days() if (day + ONE_DAY).day == 1]
        return [
            Period(end.replace(day=1), end)
            for end in month_ends
            if end.replace(day=1) >= self.first
        ]

    def split(self, days_per_chunk: int) -> list[Period]:
        """Split the period into consecutive chunks of `days_per_chunk` days; the last may be shorter."""
        end_offset = timedelta(days_per_chunk - 1)
        return [
            Period(day, min(day + end_offset, self.last))
            for day in self.days()[::days_per_chunk]
        ]

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` falls within the period."""
        return f"{date_expr} BETWEEN {date_literal(self.first)} AND {date_literal(self.last)}"
