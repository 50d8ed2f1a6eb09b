"""Exact decimal arithmetic on rupee amounts.

Spark reduces decimal scale to stay within 38 digits of precision, so dividing a sum and then
rounding causes double rounding. These expressions round once and work with ANSI mode on or off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CRORE = Decimal(10_000_000)
TOTAL_TYPE = "decimal(38,2)"

# Fits the sum of a trillion maximum-value amounts, with eight digits to spare for exact products.
_INTERMEDIATE_TYPE = "decimal(30,2)"


def to_exact_decimal(amount: Column | str) -> Column:
    """Cast to a decimal type that loses no scale when combined with a `multiply_exact` result."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(
        _INTERMEDIATE_TYPE
    )


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return zero_if_null(total(amount))


def sum_where(condition: Column, amount: str) -> Column:
    """Sum the amounts in a group that match `condition`, returning 0 if there are none."""
    return sum_or_zero(F.when(condition, F.col(amount)))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(value, places).cast(f"decimal(38,{places})")


def multiply_exact(amount: Column | str, factor: Column | Decimal) -> Column:
    """Multiply an amount by a factor of up to seven digits without losing precision."""
    return to_exact_decimal(amount) * factor


def to_crore(rupees: Column | str, places: int = 2) -> Column:
    """Convert rupees to crore, rounding half away from zero."""
    return round_half_up(multiply_exact(rupees, 1 / CRORE), places)


def to_crore_columns(*names: str, places: int = 2) -> list[Column]:
    """Convert the named rupee columns to crore, aliasing each with a `_cr` suffix."""
    return [to_crore(name, places).alias(f"{name}_cr") for name in names]


def percent(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return a percentage rounded half away from zero, or null if the denominator is 0.

    The quotient is first truncated to one extra decimal place, which preserves the rounding digit
    and avoids double rounding.
    """
    divisor = to_exact_decimal(denominator)
    dividend = multiply_exact(numerator, Decimal(10 ** (places + 3)))
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return round_half_up(
        quotient.cast("decimal(32,0)") * Decimal(1).scaleb(-places - 1), places
    )


def ratio_margin(
    numerator: Column | str, denominator: Column | str, threshold: Decimal
) -> Column:
    """Return a value with the same sign as `numerator / denominator - threshold`.

    No division is performed, so comparing the result with 0 is exact. Null if the denominator is 0.
    """
    margin = to_exact_decimal(numerator) - multiply_exact(denominator, threshold)
    divisor = to_exact_decimal(denominator)
    return F.when(divisor > 0, margin).when(divisor < 0, -margin)
