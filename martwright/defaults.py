"""Default reporting dates for the built-in queries.

Batch models never read the system clock. The run time is always a parameter, so every run is reproducible.
"""

from datetime import UTC, datetime


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC)


RUN_AT = utc_midnight(2026, 5, 1)
