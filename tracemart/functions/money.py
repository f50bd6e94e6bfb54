"""Exact arithmetic on non-negative monetary amounts stored as doubles.

Floating-point sums depend on evaluation order, so the same data could round to different cents on
different clusters. Whole numbers add exactly, so amounts are summed in cents. The rare amount with
sub-cent precision also has a *rounding residual*, stored as a decimal with scale 24. This preserves every
digit of any amount of at least a millionth of a cent.

This is about twice as fast as summing high-precision decimals and cannot overflow. It is exact for totals
up to about 10**13, close to where a double loses cent precision. Amounts are rounded half up.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(37,24)"
DUST_TYPE = "decimal(34,24)"


def to_cents(amount: Column) -> Column:
    """Convert an amount to the nearest whole number of cents, as a double."""
    return F.rint(amount * 100)


def rounding_residual(amount: Column) -> Column:
    """Return the signed residual left by :func:`to_cents`, or null if there is none so that sums can skip it."""
    rounded = to_cents(amount) / 100
    return F.when(
        rounded != amount,
        (amount.try_cast(_EXACT) - rounded.try_cast(_EXACT)).cast(DUST_TYPE),
    )


def round_total_cents(total_cents: Column, total_residual: Column) -> Column:
    """Combine the sums of :func:`to_cents` and :func:`rounding_residual`, rounding once to whole cents."""
    carry_cents = F.floor(total_residual.cast(DUST_TYPE) + Decimal("0.005"), 2) * 100
    return total_cents + F.coalesce(carry_cents.cast("double"), F.lit(0.0))


def add_money(first: Column, second: Column) -> Column:
    """Add two amounts and round to two decimal places. Return null if either is null."""
    first_residual = rounding_residual(first)
    second_residual = rounding_residual(second)
    return (
        round_total_cents(
            to_cents(first) + to_cents(second),
            F.coalesce(
                first_residual + second_residual, first_residual, second_residual
            ),
        )
        / 100
    )


def sum_cents(amount: Column) -> Column:
    """Sum amounts already rounded to two decimal places. Return the total in cents, or 0 if there are none."""
    return F.coalesce(F.sum(to_cents(amount)), F.lit(0.0))


def sum_money(amount: Column) -> Column:
    """Sum amounts of any precision and round to two decimal places. Return 0 if there are none."""
    return F.coalesce(
        round_total_cents(F.sum(to_cents(amount)), F.sum(rounding_residual(amount)))
        / 100,
        F.lit(0.0),
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers to ``scale`` decimal places, with ties away from zero. Division by zero returns null.

    Spark rounds the decimal representation of a double. After a single integer division, that
    representation is a tie only if the exact quotient is.
    """
    return F.round(F.try_divide(numerator, denominator), scale)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal place. Unlike money, ties round to even."""
    return F.bround(F.try_divide(100 * part, whole), 1)
