"""Arithmetic helpers for the library's two precision and rounding policies.

Cleaning uses doubles and rounds half to even. Reports use exact decimals and round half
away from zero. Each metric is computed under a single policy end to end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(5,2)"
RATIO_TYPE = "decimal(20,2)"

_OPERAND_TYPE = "decimal(30,6)"


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_filled(name: str) -> Column:
    """Replace nulls in column ``name`` with 0, keeping the column name."""
    return F.zeroifnull(name).alias(name)


def round_half_even(value: Column, places: int) -> Column:
    """Round a double as NumPy does: scale it, round half to even, then scale it back."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def ratio(
    numerator: Column | str, denominator: Column | str, data_type: str = RATIO_TYPE
) -> Column:
    """Return the exact quotient rounded once to the decimal ``data_type``, or null if the divisor is 0.

    Spark rounds a decimal quotient to an inferred scale, so rounding it again can introduce a
    double-rounding error. Truncating the quotient one digit past the target scale before
    rounding avoids this.
    """
    return _decimal_divide(numerator, denominator, data_type, shift=0)


def percent(
    part: Column | str, whole: Column | str, data_type: str = RATIO_TYPE
) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`ratio`."""
    return _decimal_divide(part, whole, data_type, shift=2)


def share(part: Column | str, whole: Column | str) -> Column:
    """Return a subset count as a :func:`percent` of the total count, between 0 and 100."""
    return percent(part, whole, PERCENT_TYPE)


def _decimal_divide(
    numerator: Column | str, denominator: Column | str, data_type: str, shift: int
) -> Column:
    digits = int(data_type.rstrip(")").split(",")[1]) + 1
    # Scaling by 10**6 makes both operands integers. Use bigint division when they fit, as it is much faster.
    dividend = column(numerator).cast(_OPERAND_TYPE) * 10 ** (digits + shift)
    divisor = column(denominator).cast(_OPERAND_TYPE)
    bigint_quotient = integer_divide(
        *(
            F.try_multiply(value, F.lit(10**6)).try_cast("bigint")
            for value in (dividend, divisor)
        )
    )
    decimal_quotient = F.try_divide(
        dividend - F.try_mod(dividend, divisor), divisor
    ).cast("decimal(28,0)")
    return (
        F.coalesce(bigint_quotient, decimal_quotient) * Decimal(1).scaleb(-digits)
    ).cast(data_type)


def integer_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient truncated toward zero as a bigint, or null if the divisor is 0."""
    return F.call_function("div", column(numerator), F.nullifzero(column(denominator)))


def integer_mean(value: Column | str) -> Column:
    """Aggregate integers to their mean, truncated toward zero like a SQL integer average."""
    return integer_divide(F.sum(value), F.count(value))


def safe_divide(amount: Column, count: Column) -> Column:
    """Divide an exact amount by a count, returning a double, or null if the count is 0."""
    return F.try_divide(amount.cast("double"), count)


def mean(value: Column | str) -> Column:
    """Aggregate to the mean as a double. The sum is exact, so the result is independent of partitioning."""
    return safe_divide(F.sum(value), F.count(value))


def rounded_mean(value: Column | str, data_type: str = RATIO_TYPE) -> Column:
    """Aggregate to the exact mean, rounded once to the decimal ``data_type``."""
    return ratio(F.sum(value), F.count(value), data_type)


def rounded_stddev(value: Column | str, data_type: str) -> Column:
    """Aggregate to the sample standard deviation, rounded to the decimal ``data_type``.

    Floating-point noise is removed first so that ties round deterministically.
    """
    return F.round(F.stddev_samp(value), 9).cast(data_type)


def stddev_from_sums(
    sum_squares: Column, sum_values: Column, count: Column, data_type: str
) -> Column:
    """Compute :func:`rounded_stddev` of ``count`` values from their exact decimal sum and sum of squares."""
    variance = safe_divide(
        count * sum_squares - sum_values * sum_values,
        count.cast("double") * (count - 1),
    )
    return F.round(F.sqrt(variance), 9).cast(data_type)


def total(name: str) -> Column:
    """Sum column ``name``, keeping the column name and returning 0 if it has no non-null values."""
    return F.zeroifnull(F.sum(name)).alias(name)
