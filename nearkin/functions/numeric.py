"""Numeric helpers for results that do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, rint, sqrt, try_divide, when

DECIMALS = 9
EPSILON = 1e-9

# For doubles in [2^52, 2^53), the mantissa bits equal the low bits of the integer value.
MANTISSA_BITS = 52


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def round_for_comparison(value: Column, decimals: int = DECIMALS) -> Column:
    """Round for comparing and ranking, so that floating-point noise does not break ties."""
    scale = 10.0**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * scale) / scale + 0.0


def zero_if_negligible(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 for empty input."""
    return coalesce(F.sum(value), lit(0))


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square, or null for empty input."""
    return sqrt(avg(value * value))
