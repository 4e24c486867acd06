"""Numeric expressions for missing values, rounding and downcasting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    covar_pop,
    floor,
    greatest,
    lit,
    log2,
    nanvl,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from tallyard.functions import ColumnOrName, as_column

# IEEE 754 half precision: fraction bits, smallest normal number, overflow threshold.
_HALF_FRACTION_BITS = 10
_HALF_SMALLEST_NORMAL = 2.0**-14
_HALF_OVERFLOW = 65520.0


def is_finite(column: ColumnOrName) -> Column:
    """Check whether a value is finite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(column) < math.inf


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(column), as_column(column))


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return nanvl(column, lit(None))


def round_half_even(column: ColumnOrName, decimals: int) -> Column:
    """Round a double to `decimals` places with ties to even, matching NumPy."""
    scale = 10.0**decimals
    return rint(as_column(column) * scale) / scale


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 4
) -> Column:
    """Return the ratio of two counts rounded half to even, or null if `denominator` is 0.

    Decimal division preserves exact ties such as 1/20000, which double division would not.
    """
    counts = (
        as_column(count).cast("decimal(19,0)") for count in (numerator, denominator)
    )
    return bround(try_divide(*counts), decimals).cast("double")


def narrow_float(column: ColumnOrName) -> Column:
    """Round to the nearest half-precision value, stored as a float since Spark has no float16."""
    value = nan_to_null(column)
    magnitude = F.abs(value)
    exponent = floor(log2(greatest(magnitude, lit(_HALF_SMALLEST_NORMAL))))
    ulp = F.pow(2.0, exponent - _HALF_FRACTION_BITS)
    rounded = when(magnitude < _HALF_OVERFLOW, rint(value / ulp) * ulp)
    return rounded.otherwise(value * math.inf).cast("float")


def narrow_int(column: ColumnOrName) -> Column:
    """Downcast to a 32-bit integer, returning null on overflow."""
    return as_column(column).try_cast("int")


def is_nonzero(column: ColumnOrName) -> Column:
    """Convert a numeric flag to a boolean, returning null for null and NaN."""
    return nan_to_null(column) != 0


def threshold_label(column: ColumnOrName, threshold: float) -> Column:
    """Return 1 where the value exceeds `threshold` and 0 otherwise, preserving nulls."""
    return (as_column(column) > threshold).cast("int")


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate non-null pairs to their Pearson correlation, or null if either side is constant.

    Constant columns are detected with min and max, because merged variances carry rounding error.
    """
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
