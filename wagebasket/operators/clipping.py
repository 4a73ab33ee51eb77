"""Sigma clipping: iteratively remove outliers from each group until none remain.

Values are processed as unscaled integers, so rounding errors never drop a value that lies exactly
on a clipping bound. Both operators return, per group, the `kept_total`, `kept_count`,
`removed_count` and the number of `passes` that removed at least one value.
"""

import itertools
import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import mul

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from wagebasket.folders import pin, checkpoint_to_parquet
from wagebasket.functions.exact import RAW_SCALE, to_unscaled_integer
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.moments import digit_groups, product_sum, decode_product_sum

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Safety margin well above the relative error of a double-precision mean or standard deviation.
_ROUNDING_MARGIN = 1e-8
_NOT_CLIPPED = (None, None, None)


def clip(df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int) -> DataFrame:
    """Sigma-clip groups that each fit in a single task.

    One aggregation resolves groups whose minimum and maximum are clearly within bounds. Only the
    remaining groups are clipped in Python, using their sorted distinct values and counts.
    """

    @pandas_udf("kept_total string, kept_count long, passes int")
    def clip_groups(unscaled: pd.Series, counts: pd.Series) -> pd.DataFrame:
        results = (
            (
                _NOT_CLIPPED
                if n is None
                else _clip_sorted([*map(int, values)], n.tolist(), sigmas)
            )
            for values, n in zip(unscaled, counts)
        )
        return pd.DataFrame(results, dtype=object)

    count = col("count")
    approx_value = col(value_col).cast("double")
    groups = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("count"), F.sum(value_col).alias("total"))
        .groupBy(*keys)
        .agg(
            F.sum("total").alias("total"),
            F.sum(count).alias("size"),
            collect_list(struct(value_col, count, approx_value.alias("rough"))).alias(
                "values"
            ),
        )
        .withColumn("mean", col("total").cast("double") / col("size"))
    )
    sum_squares = aggregate(
        "values",
        lit(0.0),
        lambda acc, v: acc + v["count"] * (v.rough - col("mean")) ** 2,
    )
    low = array_min("values.rough")
    high = array_max("values.rough")
    margin = _ROUNDING_MARGIN * greatest(-low, high)
    max_deviation = greatest(high - col("mean"), col("mean") - low) + margin
    is_converged = (F.size("values") == 1) | (
        max_deviation < sigmas * sqrt(sum_squares / col("size"))
    )

    unscaled = transform(
        "open", lambda v: to_unscaled_integer(v[value_col], RAW_SCALE).cast("string")
    )
    kept_total = col("outcome.kept_total").cast(DecimalType(38, RAW_SCALE))
    kept_count = coalesce("outcome.kept_count", "size")
    return (
        groups.withColumn("open", when(~is_converged, sort_array("values")))
        .withColumn("outcome", clip_groups(unscaled, "open.count"))
        .select(
            *keys,
            coalesce(kept_total, "total").alias("kept_total"),
            kept_count.alias("kept_count"),
            (col("size") - kept_count).alias("removed_count"),
            zeroifnull("outcome.passes").alias("passes"),
        )
    )


def clip_hot_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int
) -> DataFrame:
    """Sigma-clip groups of any size, aggregating the unconverged groups once per pass."""
    unscaled, count = col("units"), col("count")
    counts = pin(
        df.groupBy(*keys, to_unscaled_integer(col(value_col), RAW_SCALE).alias("units"))
        .agg(F.count("*").alias("count"), F.sum(value_col).alias("total"))
        .withColumn("digits", digit_groups(unscaled))
    )
    unconverged = pin(
        counts.groupBy(*keys).agg(
            F.sum(count).alias("size"),
            F.min(unscaled).alias("low"),
            F.max(unscaled).alias("high"),
        )
    )
    results = []
    for passes in itertools.count():
        inliers = join_skewed(counts, unconverged, keys).where(
            "units BETWEEN low AND high"
        )
        if passes:
            inliers = checkpoint_to_parquet(inliers)
            counts = inliers.select(counts.columns)
        groups = pin(
            inliers.groupBy(*keys, "size").agg(
                F.sum("total").alias("kept_total"),
                F.sum(count).alias("kept_count"),
                F.min(unscaled).alias("least"),
                F.max(unscaled).alias("greatest"),
                _clip_bounds_agg(unscaled, col("digits"), count, sigmas).alias(
                    "allowed"
                ),
            )
        )
        is_converged = expr("allowed.low <= least AND greatest <= allowed.high")
        results.append(
            groups.where(is_converged).select(
                *keys,
                "kept_total",
                "kept_count",
                (col("size") - col("kept_count")).alias("removed_count"),
                lit(passes).alias("passes"),
            )
        )
        unconverged = groups.where(~is_converged).select(
            *keys,
            "size",
            greatest("least", "allowed.low").alias("low"),
            least("greatest", "allowed.high").alias("high"),
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, results)


def _clip_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the smallest and largest integers within `sigmas` standard deviations of the mean."""
    scaled_radius = math.isqrt(sigmas**2 * (count * sum_squares - total**2))
    return -((scaled_radius - total) // count), (total + scaled_radius) // count


def _clip_sorted(
    unscaled: list[int], counts: list[int], sigmas: int
) -> tuple[str, int, int]:
    totals = [*map(mul, unscaled, counts)]
    for passes in itertools.count():
        count, total = sum(counts), sum(totals)
        low, high = _clip_bounds(count, total, math.sumprod(unscaled, totals), sigmas)
        if low <= unscaled[0] and unscaled[-1] <= high:
            return f"{total}e-{RAW_SCALE}", count, passes
        inliers = slice(bisect_left(unscaled, low), bisect_right(unscaled, high))
        unscaled = unscaled[inliers]
        counts = counts[inliers]
        totals = totals[inliers]


def _clip_bounds_agg(
    unscaled: Column, digits: Column, count: Column, sigmas: int
) -> Column:
    """Build an aggregate that computes `_clip_bounds` over integers weighted by `count`."""

    @pandas_udf("low decimal(38,0), high decimal(38,0)")
    def compute_bounds(
        sizes: pd.Series, totals: pd.Series, products: pd.Series
    ) -> pd.DataFrame:
        bounds = [
            tuple(
                map(
                    Decimal,
                    _clip_bounds(size, int(total), decode_product_sum(parts), sigmas),
                )
            )
            for size, total, parts in zip(sizes, totals, products)
        ]
        return pd.DataFrame(bounds, columns=["low", "high"])

    return compute_bounds(
        F.sum(count), F.sum(unscaled * count), product_sum(digits, digits, count)
    )
