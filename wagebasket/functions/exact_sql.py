"""SQL expression builders for the DuckDB queries that cross-check the jobs.

DuckDB divides decimals in floating point, so the queries represent two-decimal values as integer
hundredths and convert them only in the final step.
"""


def to_unscaled_integer(raw_value: str) -> str:
    """Convert a raw decimal of scale 10 to its unscaled integer value."""
    return f"CAST(replace(CAST({raw_value} AS VARCHAR), '.', '') AS HUGEINT)"


def nearest(numerator: str, denominator: str) -> str:
    """Divide two integers and round to the nearest integer, half away from zero."""
    n, d = f"({numerator})", f"({denominator})"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)))"


def to_hundredths(raw_value: str) -> str:
    """Round a raw value to integer hundredths."""
    return nearest(to_unscaled_integer(raw_value), "100000000")


def mean_hundredths(raw_value: str) -> str:
    """Aggregate raw values to their mean in integer hundredths."""
    return nearest(
        to_unscaled_integer(f"sum({raw_value})"), f"count({raw_value}) * 100000000"
    )


def mean_of_scaled_values(hundredths: str) -> str:
    """Aggregate values that are already in hundredths to their mean."""
    return nearest(f"sum({hundredths})", f"count({hundredths})")


def growth(value: str, previous: str) -> str:
    """Compute the growth rate from `previous` to `value`, in basis points."""
    return nearest(f"10000 * ({value} - {previous})", previous)


def to_double(hundredths: str) -> str:
    """Convert integer hundredths to a double, matching the job output."""
    return f"CAST({hundredths} AS DOUBLE) / 100"


def rate_difference(a: str, a0: str, b: str, b0: str) -> str:
    """Compute the growth rate from `a0` to `a` minus that from `b0` to `b`, in basis points."""
    return nearest(
        f"10000 * (({a} - {a0}) * {b0} - ({b} - {b0}) * {a0})", f"{a0} * {b0}"
    )


def rate_ratio(a: str, a0: str, b: str, b0: str) -> str:
    """Divide the growth rate from `a0` to `a` by that from `b0` to `b`, in hundredths."""
    return nearest(f"100 * ({a} - {a0}) * nullif({b0}, 0)", f"{a0} * ({b} - {b0})")


def rounded_rate_ratio(a: str, a0: str, b: str, b0: str) -> str:
    """Compute `rate_ratio` with both rates rounded first."""
    return nearest(f"100 * {growth(a, a0)}", growth(b, b0))
