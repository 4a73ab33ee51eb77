"""Detection of period-over-period price jumps and persistent level shifts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expm1,
    greatest,
    inline,
    lag,
    lead,
    lit,
    median,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wagebasket.functions.exact import cross_multiply_means, unrounded_mean
from wagebasket.functions.predicates import not_null
from wagebasket.operators.medians import array_median
from wagebasket.operators.ordering import running_total
from wagebasket.operators.series import series_window
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits
from wagebasket.operators.skew import apply_by_group_size
from wagebasket.plans.annual import aggregate_value_totals
from wagebasket.plans.facts import SERIES_KEY, with_name
from wagebasket.plans.monthly import (
    first_of_month,
    food_month_window,
    decompose_log_prices,
)

POINT_KEY = (*SERIES_KEY, "date_from")

# A price level is the median over this many observed months.
_LEVEL_WINDOW_MONTHS = 6

# Minimum shift as a multiple of the food's median absolute monthly change (about four sigma).
_MIN_NOISE_MULTIPLE = 6

# Minimum share of a shift that must occur in a single step. This rules out rapid inflation.
_MIN_STEP_SHARE = 0.6

# Allowed drift in log price for each month with no quotes.
_UNOBSERVED_DRIFT = 0.015


def price_points(prices: DataFrame, key: Sequence[str] = POINT_KEY) -> DataFrame:
    """Sum and count the positive quotes per food, region and period.

    `key` may include extra columns derived from those three, such as a partition column.
    """
    valid_quotes = prices.filter(
        not_null("category_code", "date_from") & (col("value") > 0)
    )
    return aggregate_value_totals(valid_quotes, key)


def price_jumps(
    points: DataFrame, min_change_pct: int = 25, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return `price_points` whose mean differs from the previous one by at least `min_change_pct`.

    Periods can start at any timestamp, so series length is not bounded by the calendar.
    """
    point_columns = ("date_from", "value_total", "value_count")
    next_point = lead(struct(*point_columns)).over(
        series_window(SERIES_KEY, "date_from")
    )
    pairs = apply_by_group_size(
        points,
        ["category_code"],
        ordinary=lambda df: df.withColumn("following", next_point),
        hot=lambda df: running_total(df, SERIES_KEY, point_columns, lit(1)).drop(
            "running_total"
        ),
        limits=limits,
    )
    previous_totals = (col("value_total"), col("value_count"))
    current_totals = (col("following.value_total"), col("following.value_count"))
    current, previous = cross_multiply_means(*current_totals, *previous_totals)
    return pairs.filter(
        F.abs(current - previous) * 100 >= previous * min_change_pct
    ).select(
        *SERIES_KEY,
        "following.date_from",
        unrounded_mean(*current_totals).alias("price"),
        col("date_from").alias("prev_date_from"),
        unrounded_mean(*previous_totals).alias("prev_price"),
    )


def detect_price_level_shifts(
    monthly: DataFrame, categories: DataFrame, min_factor: float = 1.25
) -> DataFrame:
    """Detect months with a persistent upward or downward price shift of at least `min_factor`.

    Prices are seasonally adjusted and detrended first. `month_start` is the first observed month at
    the new level and `shift_pct` is the adjusted shift size. `price_before` and `price_after` are
    the median prices of the six observed months on either side. A shift is ignored if it reverts
    within six observed months or has fewer than six on either side.
    """
    threshold = math.log(min_factor) + _UNOBSERVED_DRIFT * col("unseen_months")
    is_abrupt = F.abs("step") >= _MIN_STEP_SHARE * threshold
    candidate = when(
        is_abrupt, struct("position", "month", "step", threshold.alias("threshold"))
    )
    candidate_steps = (
        _compute_level_steps(monthly)
        .groupBy("category_code")
        .agg(
            sort_array(collect_list(struct("month", "level", "avg_price"))).alias(
                "history"
            ),
            median("move").alias("noise"),
            collect_list(candidate).alias("abrupt"),
        )
        .select("category_code", "history", "noise", inline("abrupt"))
        .filter(
            col("position").between(
                _LEVEL_WINDOW_MONTHS, size("history") - _LEVEL_WINDOW_MONTHS
            )
        )
        .withColumns(
            {"old": _block_median("level", -1), "new": _block_median("level", 0)}
        )
    )

    shift = col("new") - col("old")
    midpoint = (col("new") + col("old")) / 2
    is_large = F.abs(shift) >= greatest("threshold", _MIN_NOISE_MULTIPLE * col("noise"))
    is_sudden = try_divide("step", shift) >= _MIN_STEP_SHARE
    was_stable = (midpoint - coalesce(_block_median("level", -2), "old")) * shift > 0
    is_persistent = (coalesce(_block_median("level", 1), "new") - midpoint) * shift > 0
    level_shifts = candidate_steps.filter(
        is_large & is_sudden & was_stable & is_persistent
    )
    return with_name(level_shifts, "category", categories).select(
        "category_code",
        first_of_month(),
        "category_name",
        when(shift > 0, "up").otherwise("down").alias("direction"),
        F.round(100 * expm1(shift), 2).alias("shift_pct"),
        F.round(_block_median("avg_price", -1), 3).alias("price_before"),
        F.round(_block_median("avg_price", 0), 3).alias("price_after"),
    )


def _compute_level_steps(monthly: DataFrame) -> DataFrame:
    """Add each month's zero-based `position`, raw absolute `move` and median-filtered `step`."""
    window = food_month_window()
    neighbours = [coalesce(func("level").over(window), "level") for func in (lag, lead)]
    despiked = sort_array(array("level", *neighbours))[1]
    return (
        decompose_log_prices(monthly)
        .withColumn("despiked", despiked)
        .withColumns(
            {
                "position": row_number().over(window) - 1,
                "move": F.abs(col("level") - lag("level").over(window)),
                "step": col("despiked") - lag("despiked").over(window),
                "unseen_months": col("month") - lag("month").over(window) - 1,
            }
        )
    )


def _block_median(field: str, block_offset: int) -> Column:
    """Return the median `field` over a block of observed months; offset 0 starts at `position`."""
    start = col("position") + block_offset * _LEVEL_WINDOW_MONTHS
    block = F.filter(
        "history",
        lambda _, index: index.between(start, start + _LEVEL_WINDOW_MONTHS - 1),
    )
    return array_median(block[field].cast("array<double>"))
