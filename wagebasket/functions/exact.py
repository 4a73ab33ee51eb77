"""Exact decimal arithmetic for reported values.

Every function rounds once, half away from zero, and returns null for a null operand or a zero
divisor. Rates that are combined before rounding use a common denominator, so no precision is lost
in an intermediate quotient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when
from pyspark.sql.types import DecimalType

RAW_SCALE = 10
RAW_DECIMAL = DecimalType(28, RAW_SCALE)
REPORT_DECIMAL = DecimalType(28, 2)

_RAW_TOTAL_DECIMAL = DecimalType(38, RAW_SCALE)
_PRODUCT_DECIMAL = DecimalType(38, 4)
_INTEGER_DECIMAL = DecimalType(38, 0)

# Spark rounds the quotient of two 38-digit decimals to six decimal places.
_QUOTIENT_SCALE = 6


def _divide_with_single_rounding(
    wide_numerator: Column, denominator: Column, places: int
) -> Column:
    """Divide with a scaled divisor so that Spark's rounding of the quotient is the only one."""
    scale_factor = 10 ** (_QUOTIENT_SCALE - places)
    quotient = try_divide(
        wide_numerator, denominator.cast(_PRODUCT_DECIMAL) * scale_factor
    )
    return quotient * scale_factor


def round_for_report(value: Column, places: int = 2) -> Column:
    """Round a decimal to `places` decimal places for reporting."""
    return value.cast(DecimalType(REPORT_DECIMAL.precision, places))


def to_unscaled_integer(value: Column, scale: int) -> Column:
    """Convert a decimal with at most `scale` decimal places to its unscaled integer value.

    Spark reduces the scale of large decimal products, but integer products stay exact.
    """
    return (value * 10**scale).cast(_INTEGER_DECIMAL)


def divide_rounded(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide a raw value, total or reported value by a reported value or count, rounding once."""
    return round_for_report(
        _divide_with_single_rounding(
            numerator.cast(_RAW_TOTAL_DECIMAL), denominator, places
        ),
        places,
    )


def rounded_mean(value: Column | str) -> Column:
    """Aggregate non-null values to a two-decimal mean. `round(avg())` would round twice."""
    return divide_rounded(F.sum(value), F.count(value))


def unrounded_mean(total: Column, count: Column) -> Column:
    """Return the mean as a double, for display only. Use `cross_multiply_means` for comparisons."""
    return try_divide(total.cast("double"), count)


def cross_multiply_means(
    total_a: Column, count_a: Column, total_b: Column, count_b: Column
) -> tuple[Column, Column]:
    """Scale two means to integers by the same positive factor so they can be compared exactly."""
    return (
        to_unscaled_integer(total_a, RAW_SCALE) * count_b,
        to_unscaled_integer(total_b, RAW_SCALE) * count_a,
    )


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from `previous` to `value`."""
    return divide_rounded((value - previous) * 100, previous)


def rate_difference(
    a: Column, previous_a: Column, b: Column, previous_b: Column
) -> Column:
    """Subtract the unrounded growth rate of `b` from that of `a`, in percentage points."""
    numerator = (a * previous_b - b * previous_a).cast(_PRODUCT_DECIMAL)
    return round_for_report(
        _divide_with_single_rounding(numerator, previous_a * previous_b, 4) * 100
    )


def rate_ratio(a: Column, previous_a: Column, b: Column, previous_b: Column) -> Column:
    """Divide the unrounded growth rate of `a` by that of `b`."""
    numerator = (a - previous_a) * when(previous_b != 0, previous_b)
    return _divide_with_single_rounding(
        numerator.cast(_PRODUCT_DECIMAL), (b - previous_b) * previous_a, 2
    )
