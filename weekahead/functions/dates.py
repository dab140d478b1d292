"""Date and timestamp expressions."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, date_expr: str) -> str:
        return f"({date_expr} BETWEEN {date_literal(self.first)} AND {date_literal(self.last)})"


def in_any_period(periods: Iterable[Period], date_expr: str) -> str:
    return " OR ".join(period.contains(date_expr) for period in periods) or "false"


def date_literal(day: date | None) -> str:
    return "date(NULL)" if day is None else f"DATE'{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a SQL timestamp literal. ``timestamp`` must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP'{timestamp.isoformat()}'"


def week_end(date_expr: str) -> str:
    """Return the Friday that ends the Saturday-to-Friday week containing the date."""
    return f"next_day(date_sub({date_expr}, 1), 'FRI')"


def utc_date(timestamp_expr: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / {SECONDS_PER_DAY})))"
