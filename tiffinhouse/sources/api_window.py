"""The order time window for a delivery API request."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class ApiWindow:
    """The half-open interval [`start`, `end`), with bounds at midnight. None means unbounded."""

    start: date | None
    end: date | None

    @classmethod
    def looking_back(
        cls, run_date: date, days: int = DAYS_PER_WEEK, lag_days: int = 0
    ) -> "ApiWindow":
        """Return the lookback window from `days` to `lag_days` before `run_date`.

        Weekly runs with a lag leave gaps.
        """
        return cls(run_date - timedelta(days), run_date - timedelta(lag_days))

    @classmethod
    def for_runs(cls, first_date: date, last_date: date) -> "ApiWindow":
        """Return the combined one-week lookback windows of the Monday runs in the date range."""
        first_monday = first_date + timedelta(-first_date.weekday() % DAYS_PER_WEEK)
        last_monday = last_date - timedelta(last_date.weekday())
        return cls(cls.looking_back(first_monday).start, last_monday)

    def holds(self, day: Column) -> Column:
        condition = day >= self.start if self.start else day.isNotNull()
        return condition & (day < self.end) if self.end else condition

    def parameters(self) -> dict[str, str]:
        """Return the window bounds as request parameters."""
        bounds = {"from": self.start, "to": self.end}
        return {name: f"{day} 00:00:00" for name, day in bounds.items() if day}
