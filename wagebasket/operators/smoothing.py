"""Hodrick-Prescott filter for series with missing periods."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def smooth_trend(periods: Column, values: Column, smoothing: float) -> Column:
    """Return the trend for every period in the range spanned by two or more ascending `periods`.

    The trend minimises the squared errors on the observed periods plus `smoothing` times its own
    squared second differences.
    """

    @pandas_udf("array<double>")
    def trend_udf(periods: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            _solve_trends(list(periods), list(values), smoothing), dtype=object
        )

    return trend_udf(periods, values)


def _solve_trends(
    periods: list[np.ndarray], values: list[np.ndarray], smoothing: float
) -> list:
    """Solve series in batches of similar length, to avoid padding short series to the longest."""
    lengths = np.array(
        [series_periods[-1] - series_periods[0] + 1 for series_periods in periods]
    )
    length_buckets = np.ceil(np.log2(lengths))
    trends = [None] * len(periods)
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        observed = np.full((lengths[indices].max(), len(indices)), np.nan)
        for column, series_idx in enumerate(indices):
            observed[periods[series_idx] - periods[series_idx][0], column] = values[
                series_idx
            ]
        smoothed = _smooth_columns(observed, smoothing)
        for column, series_idx in enumerate(indices):
            trends[series_idx] = smoothed[: lengths[series_idx], column]
    return trends


def _smooth_columns(observed: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the trend of each column by dynamic programming. NaN marks a missing value.

    The backward pass expresses the minimum cost of all remaining periods as a quadratic in the
    trend's current level and slope:
    `ll*level^2 + 2*ls*level*slope + ss*slope^2 - 2*(bl*level + bs*slope)`.
    The forward pass then picks the change of slope that minimises that cost in each period.
    """
    weights = np.isfinite(observed)
    targets = np.nan_to_num(observed)
    ll = ls = ss = bl = bs = np.zeros(observed.shape[1])
    update_coefs = []
    for weight, target in zip(weights[::-1], targets[::-1]):
        # Minimise over the change of slope after the next period, then step the level back.
        pivot = ss + smoothing
        update_coefs.append((bs / pivot, ls / pivot, ss / pivot))
        ll = ll - ls * ls / pivot
        bl = bl - ls * bs / pivot
        ls, ss, bs = (term * smoothing / pivot for term in (ls, ss, bs))
        ls, ss, bs = ll + ls, ll + 2 * ls + ss, bl + bs
        ll, bl = ll + weight, bl + target

    determinant = ll * ss - ls * ls
    level = (bl * ss - bs * ls) / determinant
    slope = (bs * ll - bl * ls) / determinant
    trend = np.empty_like(observed)
    for period, (intercept, level_coef, slope_coef) in enumerate(
        reversed(update_coefs)
    ):
        trend[period] = level
        level = level + slope
        slope = slope + intercept - level_coef * level - slope_coef * slope
    return trend
