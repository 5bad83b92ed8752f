"""Numeric cleaning, division and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, reflect, regexp_extract, try_divide, when

from cohortlake.functions.columns import ColumnOrName, as_column

# Differences between measurements below this tolerance are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9
_PRE_ROUND_DECIMALS = 10


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < math.inf, as_column(col))


def nan_as_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return when(~isnan(col), as_column(col))


def is_out_of_range(col: ColumnOrName, low: float, high: float) -> Column:
    """Check whether a value is outside the inclusive bounds; return null for null and NaN."""
    return ~nan_as_null(col).between(low, high)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Divide, optionally rounding half away from zero; return null if ``denominator`` is 0.

    Counts are divided only once so that exact ties round correctly.
    """
    quotient = try_divide(as_column(numerator).cast("double"), denominator)
    return quotient if decimals is None else F.round(quotient, decimals)


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``100 * numerator / denominator``, rounded as in :func:`ratio`."""
    return ratio(as_column(numerator) * 100.0, denominator, decimals)


def round_statistic(col: ColumnOrName, decimals: int) -> Column:
    """Round a floating-point statistic half away from zero.

    Pre-rounding removes floating-point error, which depends on row order in a distributed sum.
    This ensures that a mean of exactly 7.25 is reported as 7.3 on every run.
    """
    return F.round(F.round(col, _PRE_ROUND_DECIMALS), decimals)


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal like ``-36.6``; return null for exponents, commas, padding or other text."""
    text = as_column(text)
    return when(text.rlike(r"^-?\d+(\.\d+)?\z"), text.try_cast("double"))


def parse_integer_part(text: ColumnOrName) -> Column:
    """Parse the integer part of an optionally signed, space-padded decimal, or return null."""
    return regexp_extract(text, r"^ *([+-]?\d+)(\.\d+)? *\z", 1).try_cast("long")


def lenient_cast(text: ColumnOrName, dtype: str) -> Column:
    """Cast a string to ``dtype``, or return null; ``int`` and ``bigint`` truncate fractions."""
    return (
        parse_integer_part(text) if dtype in ("int", "bigint") else as_column(text)
    ).try_cast(dtype)


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of a t statistic using Spark's bundled beta function."""
    x = try_divide(degrees_of_freedom, degrees_of_freedom + t * t)
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        x,
        degrees_of_freedom / 2.0,
        lit(0.5),
    )
    return when(x.isNotNull(), p_value.cast("double"))
