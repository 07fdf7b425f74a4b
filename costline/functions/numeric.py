"""Deterministic rounding and summation that do not depend on partitioning.

A floating-point sum depends on the order of its terms, which can change a total
by a cent and flip an alert. Amounts are therefore summed as decimals with a scale
of six, and only the result is cast back to a double.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, as_column, reusable

EXACT_DECIMALS = 6

# Far above any realistic amount, but low enough that decimal sums cannot overflow.
MAX_AMOUNT = 1e18

_MAX_LONG = float(2**63)


@reusable
def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < float("inf"), value)


@reusable
def round_to(value: ColumnLike, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal string representation of a double
    and can give different results near ties. Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return F.rint(as_column(value) * scale) / scale + 0.0


def clamp(value: ColumnLike, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


@reusable
def exact(amount: ColumnLike, decimals: int = EXACT_DECIMALS) -> Column:
    """Convert the amount to a decimal, rounded like :func:`round_to`; null beyond ``MAX_AMOUNT``."""
    amount = as_column(amount)
    decimal_type = f"decimal(28, {decimals})"
    unscaled = F.rint(amount * float(10**decimals))
    # A direct cast round-trips through a string, so use it only if the unscaled value overflows a long.
    rescaled = (unscaled.cast("long") * F.lit(Decimal(1).scaleb(-decimals))).cast(
        decimal_type
    )
    return F.when(F.abs(unscaled) < _MAX_LONG, rescaled).when(
        F.abs(amount) <= MAX_AMOUNT, amount.cast(decimal_type)
    )


def round_to_cents(amount: ColumnLike) -> Column:
    """Convert the amount to a decimal with two places."""
    return exact(amount, 2)


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def exact_sum(amount: ColumnLike) -> Column:
    """Aggregate: return the decimal sum of the amounts, or null if there are none."""
    return F.sum(exact(amount))


@reusable
def as_amount(total: ColumnLike) -> Column:
    """Cast a decimal total to a double, replacing null with zero."""
    return zero_if_null(as_column(total).cast("double"))


@reusable
def to_cents(total: ColumnLike) -> Column:
    """Round a decimal total to cents, half to even, before casting it to a double."""
    return F.bround(total, 2).cast("double")


def sum_amounts(amount: ColumnLike) -> Column:
    """Aggregate: return the exact sum as a double, or zero if there are no amounts."""
    return as_amount(exact_sum(amount))


def mean_amount(amount: ColumnLike) -> Column:
    """Aggregate: return the exact sum divided by the count, or null if there are no amounts."""
    return ratio(exact_sum(amount), F.count(amount))


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def overrun_ratio(actual: ColumnLike, planned: ColumnLike) -> Column:
    """Return the unrounded fraction by which actual exceeds planned, or null if planned is zero."""
    return ratio(actual, planned) - 1
