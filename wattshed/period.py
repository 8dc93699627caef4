"""Reporting periods and month arithmetic."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def month_after(day: date, months: int = 1) -> date:
    """Return the first day of the month offset from ``day`` by ``months``, which may be negative."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both bounds."""

    from_date: date
    to_date: date

    def __post_init__(self) -> None:
        if self.from_date >= self.to_date:
            raise ValueError(
                f"from_date {self.from_date} must be before to_date {self.to_date}"
            )

    def __str__(self) -> str:
        return f"{self.from_date}:{self.to_date}"

    @classmethod
    def of_months(cls, start: date, num_months: int) -> Period:
        """Create a period of ``num_months`` whole months beginning on ``start``."""
        return cls(start, month_end(month_after(start, num_months - 1)))

    def whole_months(self) -> Period:
        """Return the period extended to the end of its last month, as covered by monthly reports.

        Raises ``ValueError`` if the period starts mid-month, since a partial month would be
        reported as a full one.
        """
        if self.from_date.day != 1:
            raise ValueError(
                f"from_date {self.from_date} must be the first day of a month"
            )
        return Period(self.from_date, month_end(self.to_date))

    def months(self) -> list[date]:
        """Return the first day of each month in the period, in order."""
        start = self.whole_months().from_date
        end = self.to_date
        num_months = (end.year - start.year) * 12 + end.month - start.month + 1
        return [month_after(start, offset) for offset in range(num_months)]

    def year_before(self) -> Period:
        """Return the same whole months one year earlier."""
        return Period.of_months(month_after(self.from_date, -12), len(self.months()))

    @property
    def day_after(self) -> date:
        """The exclusive end date of the period."""
        return self.to_date + timedelta(days=1)

    @property
    def stamp(self) -> str:
        """The date range formatted for file names, such as ``20220701_20230630``."""
        return f"{self.from_date:%Y%m%d}_{self.to_date:%Y%m%d}"


# The financial year that jobs report on by default.
REPORTING_YEAR = Period(date(2022, 7, 1), date(2023, 6, 30))
