"""Numeric helpers whose results are independent of row order and the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, bround, col, rint, try_divide

_ROUNDING_TOLERANCE = 1e-15


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double half to even by scaling, rounding and scaling back, matching NumPy.

    Spark's ``round`` and ``bround`` use the double's decimal representation and differ on some ties.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def exceeds_baseline(rate: Column, baseline: Column, factor: float) -> Column:
    """Return whether ``rate`` exceeds ``factor * baseline`` by more than floating-point error.

    Without the tolerance, 50% would compare as greater than 1.5 times one third.
    """
    return rate > baseline * (factor * (1 + _ROUNDING_TOLERANCE))


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to integer hundredths so that sums are exact."""
    return rint(value * 100).cast("bigint")


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of counts do not overflow or lose precision."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def decimal_mean(column: str, decimals: int) -> Column:
    """Aggregate: compute the mean of a column in decimal arithmetic, rounded half to even.

    Means of low-precision values often land on a rounding tie, where summing doubles would make the
    result depend on row order. Summing decimals is deterministic.
    """
    return bround(avg(col(column).cast("decimal(28,18)")), decimals).cast("double")


def ceil_to_grid(value: Column, steps_per_unit: int) -> Column:
    """Return the smallest multiple of ``1 / steps_per_unit`` that is at least ``value``, compared as doubles."""
    nearest = rint(value * steps_per_unit)
    return (nearest + (nearest / steps_per_unit < value).cast("int")) / steps_per_unit
