"""Exact arithmetic on decimal(38,9) amounts.

At precision 38, Spark reduces the result scale to eight for addition and six for multiplication.
These functions preserve a scale of nine. Typical values are cast to a lower precision so the exact result
fits; larger ones are computed as integers scaled by 10^9. Results that overflow decimal(38,9) are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(38,9)"
_INTEGER_DECIMAL = "decimal(38,0)"


def zero() -> Column:
    """Return a decimal(38,9) zero literal."""
    return F.lit(0).cast(DECIMAL)


def plain_text(amount: Column) -> Column:
    """Format an amount in fixed-point notation with nine decimals. A non-ANSI cast would format zero as 0E-9."""
    return amount.try_cast("string")


def _to_scaled_integer(amount: Column) -> Column:
    return F.replace(plain_text(amount), F.lit(".")).try_cast(_INTEGER_DECIMAL)


def _from_scaled_integer(scaled: Column) -> Column:
    return F.concat(scaled.cast("string"), F.lit("e-9")).try_cast(DECIMAL)


def _integer_part(amount: Column) -> Column:
    return F.substring_index(plain_text(amount), ".", 1).try_cast(_INTEGER_DECIMAL)


def _fractional_part(amount: Column) -> Column:
    return (amount % 1).cast("decimal(9,9)")


def exact_add(left: Column, right: Column) -> Column:
    """Return ``left + right``, preserving all nine decimal places."""
    fast_path = left.try_cast("decimal(30,9)") + right.try_cast("decimal(30,9)")
    fallback = _from_scaled_integer(
        F.try_add(_to_scaled_integer(left), _to_scaled_integer(right))
    )
    return F.coalesce(fast_path.cast(DECIMAL), fallback)


def exact_subtract(left: Column, right: Column) -> Column:
    """Return ``left - right``, preserving all nine decimal places."""
    fast_path = left.try_cast("decimal(30,9)") - right.try_cast("decimal(30,9)")
    fallback = _from_scaled_integer(
        F.try_subtract(_to_scaled_integer(left), _to_scaled_integer(right))
    )
    return F.coalesce(fast_path.cast(DECIMAL), fallback)


def exact_multiply(amount: Column, factor: Column) -> Column:
    """Return ``amount * factor``, rounded once to nine decimal places (half away from zero)."""
    fast_path = amount.try_cast("decimal(23,9)") * factor.try_cast("decimal(14,9)")
    # Only the partial product of the two fractional parts can exceed nine decimal places.
    exact_terms = F.try_add(
        F.try_multiply(_to_scaled_integer(amount), _integer_part(factor)),
        F.try_multiply(
            _integer_part(amount), _to_scaled_integer(_fractional_part(factor))
        ),
    )
    rounded_term = _to_scaled_integer(
        (_fractional_part(amount) * _fractional_part(factor)).cast("decimal(10,9)")
    )
    return F.coalesce(
        fast_path.cast(DECIMAL),
        _from_scaled_integer(F.try_add(exact_terms, rounded_term)),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning zero if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
