"""Correlation and least squares for many series at once, from one aggregation.

The inputs are decimals with scale 2. Their sums of products use unscaled integers and stay exact
until the final division, at any size. Constant or collinear inputs are therefore detected exactly
rather than masked by rounding error.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, pandas_udf, struct

from wagebasket.functions.exact import to_unscaled_integer
from wagebasket.operators.moments import digit_groups, product_sum, decode_product_sum

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMAL_PLACES = 2


def correlation(a: str, b: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant."""

    @pandas_udf("double")
    def correlation_udf(sums: pd.DataFrame) -> pd.Series:
        return pd.Series(map(_correlation, _compute_moments(sums)), dtype=float)

    return correlation_udf(_aggregate_sums(a, b))


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], y: str, x: str, z: str
) -> DataFrame:
    """Fit `y = intercept + x_effect * x + z_effect * z` by least squares for each group.

    Also returns `row_count` and `r_squared`. The fit is null if it is not unique, and `r_squared`
    is also null if `y` is constant.
    """

    @pandas_udf("intercept double, x_effect double, z_effect double, r_squared double")
    def least_squares_udf(sums: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(_solve_least_squares, _compute_moments(sums)), dtype=float
        )

    sums_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"), _aggregate_sums(x, z, y).alias("sums")
    )
    return sums_df.withColumn("fit", least_squares_udf("sums")).select(
        *keys, "row_count", "fit.*"
    )


class _Moments(NamedTuple):
    """`co_moments` are the covariances of all pairs of columns, times the squared row count."""

    rows: int
    totals: list[int]
    co_moments: list[int]


def _aggregate_sums(*columns: str) -> Column:
    unscaled_cols = [
        to_unscaled_integer(col(name), _DECIMAL_PLACES) for name in columns
    ]
    pairs = combinations_with_replacement(map(digit_groups, unscaled_cols), 2)
    return struct(
        count("*").alias("rows"),
        array([F.sum(column) for column in unscaled_cols]).alias("totals"),
        array([product_sum(a, b) for a, b in pairs]).alias("products"),
    )


def _compute_moments(sums: pd.DataFrame) -> Iterator[_Moments]:
    for row_count, totals, products in sums.itertuples(index=False):
        totals = [int(total) for total in totals]
        pairs = zip(products, combinations_with_replacement(totals, 2))
        yield _Moments(
            row_count,
            totals,
            [row_count * decode_product_sum(ab) - a * b for ab, (a, b) in pairs],
        )


def _correlation(moments: _Moments) -> float | None:
    aa, ab, bb = moments.co_moments
    return math.copysign(math.sqrt(ab * ab / (aa * bb)), ab) if aa * bb else None


def _solve_least_squares(moments: _Moments) -> tuple[float | None, ...]:
    (x, z, y), (xx, xz, xy, zz, zy, yy) = moments.totals, moments.co_moments
    determinant = xx * zz - xz * xz
    if not determinant:
        return None, None, None, None
    x_numerator = xy * zz - zy * xz
    z_numerator = zy * xx - xy * xz
    return (
        (y * determinant - x * x_numerator - z * z_numerator)
        / (determinant * moments.rows * 10**_DECIMAL_PLACES),
        x_numerator / determinant,
        z_numerator / determinant,
        (xy * x_numerator + zy * z_numerator) / (determinant * yy) if yy else None,
    )
