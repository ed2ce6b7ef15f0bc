"""The reporting window: the range of calendar months covered by the revenue models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after the month containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return shift_month(day, 1) - timedelta(days=1)


@dataclass(frozen=True)
class ReportingWindow:
    """An inclusive range of months. `first_month` and `last_month` are truncated to the first day of the month."""

    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "first_month", self.first_month.replace(day=1))
        object.__setattr__(self, "last_month", self.last_month.replace(day=1))
        if self.first_month > self.last_month:
            raise ValueError(
                f"the window starts in {self.first_month:%Y-%m}, after its end {self.last_month:%Y-%m}"
            )

    @classmethod
    def parse(cls, text: str) -> ReportingWindow:
        """Read a window written as `2023-01:2024-12`."""
        first_month, last_month = (
            date.fromisoformat(f"{month}-01") for month in text.split(":")
        )
        return cls(first_month, last_month)

    def __str__(self) -> str:
        return f"{self.first_month:%Y-%m}:{self.last_month:%Y-%m}"

    @property
    def last_day(self) -> date:
        return month_end(self.last_month)

    @property
    def month_count(self) -> int:
        years = self.last_month.year - self.first_month.year
        return years * 12 + self.last_month.month - self.first_month.month + 1

    @property
    def months(self) -> list[date]:
        return [
            shift_month(self.first_month, offset) for offset in range(self.month_count)
        ]


DEFAULT_WINDOW = ReportingWindow(date(2023, 1, 1), date(2024, 12, 1))
