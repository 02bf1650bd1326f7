"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def to_utc_date(instant: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return instant.astimezone(UTC).date()


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month as a date."""
    return F.trunc(utc_date(instant), "month")


def months_apart(earlier: Column | str, later: Column | str) -> Column:
    """Return the signed number of month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return elapsed_micros(start, end) / MICROS_PER_SECOND


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncated toward zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(MICROS_PER_SECOND))


def shift_months(month: date, months: int) -> date:
    """Add ``months`` to a Python date and return the first day of the resulting month."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def month_range(first: Column, last: Column) -> Column:
    """Return an array of month start dates from ``first`` to ``last``, inclusive."""
    return F.sequence(first, last, F.expr("interval 1 month"))
