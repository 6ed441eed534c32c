"""Churn analytics for music services on Spark, from raw activity logs to classifier comparison."""

from fadeout.periods import DEFAULT_CALENDAR, Calendar, Period
from fadeout.schema import DOWN, PLAY
from fadeout.session import build_session

__all__ = ["DEFAULT_CALENDAR", "DOWN", "PLAY", "Calendar", "Period", "build_session"]
