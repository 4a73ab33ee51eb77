"""Monthly prices: inflation, purchasing power, forward filling, seasonality and trends.

Price quotes are aggregated to one row per series and month before any window function or
`collect_list`, so group sizes are bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    map_from_arrays,
    median,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wagebasket import codes
from wagebasket.folders import pin
from wagebasket.functions import periods
from wagebasket.functions.exact import (
    divide_rounded,
    percent_change,
    rounded_mean,
    to_unscaled_integer,
)
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_calendar
from wagebasket.operators.series import lag_by_periods, series_window
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    repartition_for_aggregation,
    estimate_task_count,
)
from wagebasket.operators.smoothing import smooth_trend
from wagebasket.plans import facts
from wagebasket.plans.facts import PRICE, SALARY

# The standard Hodrick-Prescott smoothing parameter (lambda) for monthly data.
MONTHLY_STIFFNESS = 14400

_FOOD_COLUMN = "category_code"


def food_month_window() -> WindowSpec:
    """Return a window partitioned by food and ordered by month."""
    return series_window([_FOOD_COLUMN], "month")


def first_of_month() -> Column:
    """Convert the `month` index to a `month_start` date."""
    return periods.month_start(col("month")).alias("month_start")


def _monthly_means(
    prices: DataFrame, *keys: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    quotes = prices.filter(
        not_null(_FOOD_COLUMN, "date_from") & (col("value") > 0)
    ).select(*keys, periods.month_index("date_from").alias("month"), "value")
    grouped = repartition_for_aggregation(quotes, [*keys, "month"], limits).groupBy(
        *keys, "month"
    )
    return grouped.agg(rounded_mean("value").alias("avg_price"))


def monthly_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Average the positive national prices by `month` index for each food in `categories`."""
    means = _monthly_means(prices.filter(facts.is_national_price()), _FOOD_COLUMN)
    return facts.filter_listed_codes(means, _FOOD_COLUMN, categories)


def monthly_price_inflation(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year price changes and a trailing 12-month mean.

    Lags are measured in calendar months, not rows.
    """
    window = food_month_window()
    trailing_12m = window.rangeBetween(-11, 0)
    mean = divide_rounded(
        F.sum("avg_price").over(trailing_12m), count("*").over(trailing_12m)
    )
    return monthly.select(
        _FOOD_COLUMN,
        first_of_month(),
        "avg_price",
        percent_change(PRICE.value, lag_by_periods("avg_price", 1, window)).alias(
            "mom_pct"
        ),
        percent_change(PRICE.value, lag_by_periods("avg_price", 12, window)).alias(
            "yoy_pct"
        ),
        mean.alias("mean_12m"),
    )


def _latest_wage_by_quarter(
    payroll: DataFrame, first_quarter: int, last_quarter: int
) -> DataFrame:
    """Return the latest national wage from before each `quarter` in the inclusive range."""
    is_national_wage = (
        facts.is_total_wage()
        & facts.matches_value_type(codes.GROSS_WAGE)
        & (col("calculation_code") == codes.FULL_TIME_EQUIVALENT)
    )
    wages = (
        payroll.filter(is_national_wage & facts.has_valid_quarter() & not_null("value"))
        .withColumnsRenamed(
            {"payroll_year": "wage_year", "payroll_quarter": "wage_quarter"}
        )
        .groupBy("wage_year", "wage_quarter")
        .agg(rounded_mean("value").alias("avg_salary"))
        .withColumn(
            "quarter", periods.quarter_index(col("wage_year"), col("wage_quarter"))
        )
    )
    next_wage_quarter = lead("quarter").over(series_window(order="quarter"))
    validity_ranges = wages.withColumns(
        {
            "since": greatest(col("quarter") + 1, lit(first_quarter)),
            "until": least(next_wage_quarter, lit(last_quarter)),
        }
    )
    return validity_ranges.filter("since <= until").select(
        explode(sequence("since", "until")).alias("quarter"),
        "wage_year",
        "wage_quarter",
        "avg_salary",
    )


def monthly_purchasing_power(monthly: DataFrame, payroll: DataFrame) -> DataFrame:
    """Compute purchasable units per food and month using the latest completed quarter's wage.

    Forward-filling wages across the quarters in the price data turns the as-of join into an
    equi-join.
    """
    prices = pin(
        monthly.filter(PRICE.value > 0).withColumn("quarter", floor(col("month") / 3))
    )
    first_quarter, last_quarter = prices.agg(F.min("quarter"), F.max("quarter")).first()
    wages = _latest_wage_by_quarter(payroll, first_quarter or 0, last_quarter or 0)
    return join_calendar(prices, wages, "quarter", "left").select(
        _FOOD_COLUMN,
        first_of_month(),
        "avg_price",
        "wage_year",
        "wage_quarter",
        "avg_salary",
        divide_rounded(SALARY.value, PRICE.value, places=0).alias("purchasable_units"),
    )


def fill_monthly_prices(
    prices: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute monthly mean prices per food and region, forward-filling missing months."""
    keys = (_FOOD_COLUMN, "region_code")
    months_to_next = lead("month").over(series_window(keys, "month")) - col("month")
    return (
        _monthly_means(prices, *keys, limits=limits)
        .repartition(estimate_task_count(prices, prices.count(), limits), *keys)
        .withColumn("gap", coalesce(months_to_next - 1, lit(0)))
        .withColumn("months_carried", explode(sequence(lit(0), "gap")))
        .withColumn("month", col("month") + col("months_carried"))
        .select(*keys, first_of_month(), PRICE.value.alias("price"), "months_carried")
    )


def seasonal_price_factors(monthly: DataFrame) -> DataFrame:
    """Compute seasonal factors per food and calendar month.

    Each factor is the median ratio of the price to its centred 12-month moving average.
    """
    # Integer hundredths sum exactly as doubles, and much faster than decimals.
    scaled_prices = monthly.filter(PRICE.value > 0).select(
        _FOOD_COLUMN,
        "month",
        to_unscaled_integer(PRICE.value, 2).cast("double").alias("price"),
    )
    window = food_month_window()
    is_complete = lead("month", 6).over(window) - lag("month", 6).over(window) == 12
    endpoint_sum = lag("price", 6).over(window) + lead("price", 6).over(window)
    centred_mean = (
        F.sum("price").over(window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    return (
        scaled_prices.withColumn(
            "ratio", when(is_complete, col("price") / centred_mean)
        )
        .filter(not_null("ratio"))
        .groupBy(
            _FOOD_COLUMN, periods.month_of_year(col("month")).alias("month_of_year")
        )
        .agg(count("*").alias("ratio_count"), median("ratio").alias("seasonal_factor"))
    )


def decompose_log_prices(monthly: DataFrame) -> DataFrame:
    """Decompose the log of each positive price into `drift * month + season + level`.

    `drift` is the food's typical monthly log growth, and `season` is the calendar month's typical
    deviation from the detrended annual median. Both are medians, so they are robust to outliers
    and level shifts.
    """
    food_window = Window.partitionBy(_FOOD_COLUMN)
    food_year_window = Window.partitionBy(_FOOD_COLUMN, floor(col("month") / 12))
    calendar_month_window = Window.partitionBy(
        _FOOD_COLUMN, periods.month_of_year(col("month"))
    )
    log_price = col("log_price")
    detrended = col("detrended")
    return (
        monthly.filter(PRICE.value > 0)
        .withColumn("log_price", log(PRICE.value.cast("double")))
        .withColumn(
            "on_year", log_price - lag_by_periods(log_price, 12, food_month_window())
        )
        .withColumn(
            "drift", coalesce(median("on_year").over(food_window) / 12, lit(0.0))
        )
        .withColumn("detrended", log_price - col("drift") * col("month"))
        .withColumn("off_year", detrended - median(detrended).over(food_year_window))
        .withColumn("season", median("off_year").over(calendar_month_window))
        .select(
            *monthly.columns,
            "drift",
            "season",
            (detrended - col("season")).alias("level")
        )
    )


def price_trend(
    monthly: DataFrame, smoothing: float = MONTHLY_STIFFNESS, min_months: int = 12
) -> DataFrame:
    """Fit a Hodrick-Prescott trend to each food's log prices.

    Returns a row for every month from the food's first observation to its last.
    """
    observations = sort_array(collect_list(struct("month", "avg_price")))
    price_series = (
        monthly.filter(PRICE.value > 0)
        .groupBy(_FOOD_COLUMN)
        .agg(
            observations["month"].alias("months"),
            observations["avg_price"].alias("prices"),
        )
        .filter(size("months") >= min_months)
    )
    log_prices = transform("prices", lambda price: log(price.cast("double")))
    fitted = price_series.select(
        _FOOD_COLUMN,
        col("months")[0].alias("first_month"),
        map_from_arrays("months", "prices").alias("price_in"),
        smooth_trend(col("months"), log_prices, smoothing).alias("trend"),
    )
    # Trends are never empty, but with a non-outer explode Spark would add a non-empty filter that
    # evaluates each fit a second time.
    return (
        fitted.select("*", posexplode_outer("trend").alias("step", "log_trend"))
        .withColumn("month", col("first_month") + col("step"))
        .select(
            _FOOD_COLUMN,
            first_of_month(),
            try_element_at("price_in", "month").alias("avg_price"),
            exp("log_trend").alias("trend_price"),
        )
    )
