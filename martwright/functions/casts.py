"""Strict casts that return null for invalid input instead of raising an error or coercing it.

Spark's built-in casts are too permissive for raw CRM text: they parse '10:00' as a time today, '2024' as
January 1 and 'yes' as true. These parsers validate the format first and leave range checks to Spark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.decimals import DECIMAL, zero

# Java regex fragments for the accepted formats.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER = r"[+-]?\d++"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
# Below this limit, a double represents every integer exactly and Java formats it without extra digits.
_EXACT_DOUBLE_LIMIT = 1e15


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def text_to_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset. The offset defaults to UTC."""
    with_zone = (
        F.when(_matches_pattern(text, _DATE + _TIME + _ZONE), text)
        .when(
            _matches_pattern(text, _DATE + _TIME), F.concat(F.rtrim(text), F.lit("Z"))
        )
        .when(
            _matches_pattern(text, _DATE), F.concat(F.rtrim(text), F.lit("T00:00:00Z"))
        )
    )
    return with_zone.try_cast("timestamp_ltz")


def text_to_decimal(text: Column) -> Column:
    """Parse plain or scientific notation as a decimal, rounding half away from zero to nine places."""
    # Avoid casting long exponents: rounding 1e-99999999 digit by digit would stall a task for minutes.
    is_castable = _matches_pattern(text, _MANTISSA + r"(?:[eE][+-]?0*\d{1,4})?")
    rounds_to_zero = _matches_pattern(
        text,
        rf"{_MANTISSA}[eE]-0*+\d{{5,}}|(?=[+-]?[0.]++[eE]){_MANTISSA}[eE]{_INTEGER}",
    )
    return F.coalesce(
        F.when(is_castable, text).try_cast(DECIMAL), F.when(rounds_to_zero, zero())
    )


def text_to_bigint(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Values such as '3.0' return null."""
    return F.when(_matches_pattern(text, _INTEGER), text).try_cast("bigint")


def text_to_double(text: Column) -> Column:
    """Parse plain or scientific notation as a finite double."""
    number = text.try_cast("double")
    is_valid = _matches_pattern(text, f"{_MANTISSA}(?:[eE]{_INTEGER})?") & (
        F.abs(number) < float("inf")
    )
    return F.when(is_valid, number)


def text_to_boolean(text: Column) -> Column:
    """Parse a boolean, accepting only 'true' or 'false' (case-insensitive)."""
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text).try_cast("boolean")


TEXT_PARSERS = {
    "timestamp": text_to_timestamp,
    "decimal": text_to_decimal,
    "bigint": text_to_bigint,
    "double": text_to_double,
    "boolean": text_to_boolean,
}


def safe_cast(text: Column, target_type: str) -> Column:
    """Cast text to ``target_type``, which must be 'string' or a key of ``TEXT_PARSERS``."""
    return text if target_type == "string" else TEXT_PARSERS[target_type](text)


def _to_shortest_string(number: Column) -> Column:
    """Return a double's shortest round-trip digits. Java before 19 formats 2e23 as 1.9999999999999998E23."""
    text = F.when(F.abs(number) < _EXACT_DOUBLE_LIMIT, number.cast("string"))
    for precision in (14, 15, 16):
        candidate = F.format_string(f"%.{precision}e", number)
        text = text.when(candidate.try_cast("double") == number, candidate)
    return text


def double_to_decimal(number: Column) -> Column:
    """Round half away from zero to nine decimal places. Return null for NaN, infinity or overflow."""
    return _to_shortest_string(number).try_cast(DECIMAL)


def double_to_bigint(number: Column) -> Column:
    """Convert to bigint, rounding half away from zero. A plain cast would truncate."""
    is_exact_integer = (F.abs(number) < _EXACT_DOUBLE_LIMIT) & (
        F.rint(number) == number
    )
    rounded = _to_shortest_string(number).try_cast("decimal(38,0)")
    return F.when(is_exact_integer, number.try_cast("bigint")).otherwise(
        rounded.try_cast("bigint")
    )
