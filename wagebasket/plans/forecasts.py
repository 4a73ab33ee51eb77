"""Predictions for a held-out year, returned with the actual values for evaluation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    median,
    percentile,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wagebasket.folders import pin
from wagebasket.functions.exact import unrounded_mean
from wagebasket.functions.periods import month_of_year
from wagebasket.functions.predicates import not_null
from wagebasket.operators.medians import array_median
from wagebasket.operators.series import series_window
from wagebasket.plans.facts import PRICE, SERIES_KEY
from wagebasket.plans.monthly import first_of_month, decompose_log_prices
from wagebasket.plans.regional import aggregate_regional_prices

HELD_OUT_YEAR = 2018

_FOOD_COLUMN = "category_code"

# Fraction of a food's long-run drift, relative to other foods, that is expected to persist.
_DRIFT_PERSISTENCE = 0.5

# Clipping bounds for log changes, to limit the effect of outliers such as misplaced decimal points.
_MONTHLY_LIMIT = 0.05
_SIGNAL_LIMIT = 0.2


def forecast_prices(
    monthly: DataFrame,
    year: int = HELD_OUT_YEAR,
    min_months: int = 24,
    damping: float = 0.99,
) -> DataFrame:
    """Forecast the monthly prices of `year` from earlier months using a damped trend model.

    Each forecast combines the food's recent level, the recent market trend, a fraction of the
    food's own drift, and its seasonality. `baseline_price` is the naive benchmark: the last price
    observed before `year`.

    The trend decays by a factor of `damping`, which must be below 1, for each month after the last
    known level. Forecasts therefore flatten for foods with no recent observations.
    """
    start_month = year * 12
    valid_prices = pin(monthly.filter(PRICE.value > 0))
    states = pin(
        _estimate_food_states(
            valid_prices.filter(col("month") < start_month), min_months
        )
    )

    food_trend = _DRIFT_PERSISTENCE * col("drift")
    # Cast to decimal so the mean does not depend on row order.
    residual_trend = _clip_change(col("recent_pace") - food_trend, _MONTHLY_LIMIT).cast(
        "decimal(13,12)"
    )
    market_trend = states.filter(col("last_month") >= start_month - 3).agg(
        avg(residual_trend).cast("double")
    )
    trend = coalesce(food_trend + market_trend.scalar(), "drift")

    damped_horizon = (1 - F.pow(damping, col("month") - col("level_month"))) / (
        1 - damping
    )
    seasonality = coalesce(
        try_element_at("seasons", month_of_year(col("month"))), lit(0.0)
    )
    return (
        valid_prices.filter(col("month").between(start_month, start_month + 11))
        .join(states, _FOOD_COLUMN)
        .select(
            _FOOD_COLUMN,
            first_of_month(),
            PRICE.value.alias("actual_price"),
            col("last_price").alias("baseline_price"),
            exp(col("log_level") + trend * damped_horizon + seasonality).alias(
                "forecast_price"
            ),
        )
    )


def _estimate_food_states(history: DataFrame, min_months: int) -> DataFrame:
    """Estimate each food's drift and seasonality, plus its latest level and monthly trend."""
    observations = sort_array(
        collect_list(struct("month", "level", "avg_price")), asc=False
    )
    seasonality = collect_set(struct(month_of_year(col("month")), "season"))

    def median_level(offset: int, num_months: int) -> Column:
        return array_median(F.slice("points.level", offset + 1, num_months))

    def month_at(offset: int) -> Column:
        return get("points.month", offset)

    return (
        decompose_log_prices(history)
        .groupBy(_FOOD_COLUMN, "drift")
        .agg(
            observations.alias("points"), map_from_entries(seasonality).alias("seasons")
        )
        .filter(size("points") >= min_months)
        .select(
            _FOOD_COLUMN,
            "drift",
            "seasons",
            month_at(0).alias("last_month"),
            get("points.avg_price", 0).alias("last_price"),
            month_at(2).alias("level_month"),
            (median_level(0, 5) + col("drift") * month_at(2)).alias("log_level"),
            (
                col("drift")
                + (median_level(0, 3) - median_level(3, 3))
                / (month_at(1) - month_at(4))
            ).alias("recent_pace"),
        )
    )


def _clip_change(change: Column, limit: float) -> Column:
    """Clip `change` to `[-limit, limit]`, treating null as zero."""
    return least(greatest(coalesce(change, lit(0.0)), lit(-limit)), lit(limit))


def predict_price_fall_risk(
    prices: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Predict the probability that each regional price falls in `year`, with the actual outcome.

    A single logistic regression is trained on the earlier years across all foods and regions.
    """
    changes = [
        _quarterly_log_change(3).alias("summer_move"),
        _quarterly_log_change(4).alias("autumn_move"),
    ]
    examples = pin(
        _build_fall_examples(
            aggregate_regional_prices(prices, categories, regions, *changes)
        )
    )
    log_odds = _fit_log_odds(examples.filter(col("next_year") < year))
    return examples.filter(col("next_year") == year).select(
        *SERIES_KEY, "fell", (1 / (1 + exp(-log_odds))).alias("fall_probability")
    )


def _quarterly_log_change(quarter: int) -> Column:
    """Build an aggregate for the quarter-over-quarter log change in the mean positive price."""

    def log_mean(quarter_num: int) -> Column:
        value = when(
            (F.quarter("date_from") == quarter_num) & (col("value") > 0), col("value")
        )
        return log(unrounded_mean(F.sum(value), count(value)))

    return log_mean(quarter) - log_mean(quarter - 1)


def _build_fall_examples(regional_prices: DataFrame) -> DataFrame:
    """Build labeled examples per price series and year.

    The label `fell` is true if the price fell in `next_year`. `signals` holds the features, which
    use only data from before that year.
    """
    year_window = series_window(SERIES_KEY)
    cumulative_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    food_year_window = Window.partitionBy(_FOOD_COLUMN, "year")

    def diff_from_previous(column: str) -> Column:
        return col(column) - lag(column).over(year_window)

    def diff_from_prior_median(column: str) -> Column:
        return col(column) - percentile(column, 0.5).over(prior_years_window)

    enriched = (
        regional_prices.repartition(_FOOD_COLUMN)
        .withColumn("log_price", log(PRICE.value.cast("double")))
        .withColumn(
            "growth", diff_from_previous("log_price") / diff_from_previous("year")
        )
        .withColumns(
            {
                "food_growth": median("growth").over(food_year_window),
                "summer_move": median("summer_move").over(food_year_window),
                "autumn_move": median("autumn_move").over(food_year_window),
                "markup": col("log_price") - median("log_price").over(food_year_window),
            }
        )
    )
    features = [
        # The food's median annual growth to date.
        percentile("food_growth", 0.5).over(cumulative_window),
        # Carry-over effect: after a late-year drop, the next year starts below this year's mean.
        diff_from_prior_median("summer_move"),
        diff_from_prior_median("autumn_move"),
        # Mean reversion: an unusually high regional markup tends to return to its typical level.
        diff_from_prior_median("markup"),
    ]
    next_year = lead("year").over(year_window)
    return enriched.select(
        *SERIES_KEY,
        when(next_year == col("year") + 1, next_year).alias("next_year"),
        (lead("avg_price").over(year_window) < PRICE.value).alias("fell"),
        array([_clip_change(feature, _SIGNAL_LIMIT) for feature in features]).alias(
            "signals"
        ),
    ).filter(not_null("next_year"))


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit a logistic regression on `signals` and return the log odds of a price fall as a column.

    Returns zero (probability 0.5) if there are no training examples.
    """
    if examples.isEmpty():
        return lit(0.0)
    training_data = examples.select(
        array_to_vector("signals").alias("features"),
        col("fell").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_data)
    # Round for reproducibility: the low-order bits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = (weight * col("signals")[index] for index, weight in enumerate(weights))
    return sum(terms, lit(intercept))
