"""Date ranges for a run, and the train/test split of its months.

Months are always represented by their month-end date. Nothing in this module reads the system clock.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from sparecast.errors import ConfigurationError

WINDOW_MONTHS = 24


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def months_before(day: date, num_months: int) -> date:
    """Subtract `num_months` from `day`, clamping to the last day of the resulting month."""
    end = month_end(day, -num_months)
    return end.replace(day=min(day.day, end.day))


@dataclass(frozen=True)
class Calendar:
    """The date range from the start of history through the run date.

    Planning uses two definitions of "the last 24 months". Sales and purchase metrics use the dates
    from `window_start` through the run date, even if history starts later. Classes and demand features
    use the last 24 entries of `months`, including the current partial month.
    """

    run_date: date
    history_start: date

    def __post_init__(self) -> None:
        if self.history_start > self.run_date:
            raise ConfigurationError(
                f"History starts on {self.history_start}, after the run date {self.run_date}"
            )

    @property
    def window_start(self) -> date:
        return months_before(self.run_date, WINDOW_MONTHS)

    @property
    def first_day(self) -> date:
        """The earlier of `history_start` and `window_start`."""
        return min(self.history_start, self.window_start)

    @property
    def window(self) -> tuple[date, date]:
        return self.window_start, self.run_date

    @property
    def months(self) -> tuple[date, ...]:
        start, end = self.history_start, self.run_date
        num_months = (end.year - start.year) * 12 + end.month - start.month + 1
        return tuple(month_end(start, offset) for offset in range(num_months))

    def coming_months(self, num_months: int) -> tuple[date, ...]:
        return tuple(
            month_end(self.run_date, offset) for offset in range(1, num_months + 1)
        )

    def require_full_window(self) -> None:
        """Raise `ConfigurationError` if the history is too short for the 24-month metrics."""
        covered_months = len(self.months) - (self.history_start.day > 1)
        if covered_months < WINDOW_MONTHS:
            raise ConfigurationError(
                f"{WINDOW_MONTHS} months of history are needed, "
                f"but {self.history_start} to {self.run_date} covers only {covered_months}"
            )


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split that holds out the last `horizon` months for testing and trains on the earlier ones."""

    months: tuple[date, ...]
    horizon: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.horizon < len(self.months):
            raise ConfigurationError(
                f"A horizon of {self.horizon} in {len(self.months)} months leaves no training or no test month"
            )

    @classmethod
    def by_fraction(
        cls, months: tuple[date, ...], train_fraction: float = 0.8
    ) -> HoldoutSplit:
        """Create a split that trains on the first `train_fraction` of `months`, rounded down to whole months."""
        return cls(months, len(months) - int(train_fraction * len(months)))

    @property
    def train_length(self) -> int:
        return len(self.months) - self.horizon

    @property
    def train_months(self) -> tuple[date, ...]:
        return self.months[: self.train_length]

    @property
    def test_months(self) -> tuple[date, ...]:
        return self.months[self.train_length :]
