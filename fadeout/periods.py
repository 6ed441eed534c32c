"""The study calendar: three observation windows followed by a label window."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_WINDOW = 4


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, date_col: str) -> str:
        """Return a SQL range predicate on ``date_col`` that file scans can use for pruning."""
        return f"({date_col} >= DATE'{self.first}' AND {date_col} <= DATE'{self.last}')"


@dataclass(frozen=True)
class Calendar:
    """Four chronological windows, numbered from 1. They may have gaps but must not overlap."""

    windows: tuple[Period, ...]

    def __post_init__(self):
        if len(self.windows) != LABEL_WINDOW:
            raise ValueError(
                "a calendar needs three observation windows and a label window"
            )
        if any(
            earlier.last >= later.first for earlier, later in pairwise(self.windows)
        ):
            raise ValueError("calendar windows must be in order and must not overlap")

    @property
    def anchor(self) -> date:
        """The first day of the label window, used as the reference date for recency."""
        return self.windows[-1].first

    def moved_to(self, anchor: date) -> "Calendar":
        """Return a copy shifted so that the label window starts on ``anchor``."""
        shift = anchor - self.anchor
        return Calendar(
            tuple(Period(w.first + shift, w.last + shift) for w in self.windows)
        )

    def window_id(self, date_col: str = "log_date") -> Column:
        """Return the number of the window containing ``date_col``, or null if there is none."""
        cases = (
            f"WHEN {w.holds(date_col)} THEN {n}" for n, w in enumerate(self.windows, 1)
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def covers(self, date_col: str = "log_date") -> Column:
        return _in_any_period(self.windows, date_col)

    def observes(self, date_col: str = "log_date") -> Column:
        return _in_any_period(self.windows[:-1], date_col)

    def labels(self, date_col: str = "log_date") -> Column:
        return F.expr(self.windows[-1].holds(date_col))


def _in_any_period(periods: tuple[Period, ...], date_col: str) -> Column:
    merged_periods = [periods[0]]
    for period in periods[1:]:
        if period.first - merged_periods[-1].last == timedelta(1):
            period = Period(merged_periods.pop().first, period.last)
        merged_periods.append(period)
    return F.expr(" OR ".join(period.holds(date_col) for period in merged_periods))


# The spring 2017 study: three 11-day observation windows followed by a 12-day label window.
DEFAULT_CALENDAR = Calendar(
    (
        Period(date(2017, 3, 29), date(2017, 4, 8)),
        Period(date(2017, 4, 9), date(2017, 4, 19)),
        Period(date(2017, 4, 20), date(2017, 4, 30)),
        Period(date(2017, 5, 1), date(2017, 5, 12)),
    )
)

# Days of inactivity after which a user counts as churned, equal to the label window length.
CHURN_DAYS = len(DEFAULT_CALENDAR.windows[-1].days)
