"""Wage and food price growth relative to GDP, and country comparisons from the macro mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    last,
    lit,
    rank,
    when,
)

from wagebasket import codes
from wagebasket.functions.exact import divide_rounded, percent_change
from wagebasket.functions.predicates import not_null
from wagebasket.operators import series
from wagebasket.operators.joins import join_calendar
from wagebasket.operators.regression import correlation, fit_linear_regression
from wagebasket.plans.facts import GDP, PRICE, SALARY, is_total_wage
from wagebasket.plans.questions import attach_gdp, national_history

_SERIES_KEY = ("series_kind", "category_code", "industry_branch_code")
_STATISTIC_DECIMALS = 4


def national_growth_rates(
    mart: DataFrame, macro: DataFrame, country_code: str = codes.HOME_COUNTRY
) -> DataFrame:
    """Return annual national GDP, wage and food price, their growth, and prior-year GDP growth."""
    rates = national_history(mart, macro, country_code).select(
        "year",
        "gdp",
        "avg_salary",
        "avg_price",
        "category_count",
        *[
            measure.growth.alias(measure.growth_column)
            for measure in (GDP, SALARY, PRICE)
        ],
    )
    prev_gdp_growth = series.lag_by_periods(
        GDP.growth_column, 1, series.series_window()
    )
    return rates.withColumn("gdp_growth_pct_lag", prev_gdp_growth)


def category_gdp_ratios(
    mart: DataFrame, macro: DataFrame, country_code: str = codes.HOME_COUNTRY
) -> DataFrame:
    """Compute the ratio of each food's price growth to same-year and prior-year GDP growth.

    If a food has missing years, GDP growth is measured over the same interval as its price growth.
    """
    keys = ["category_code"]
    levels = attach_gdp(mart.filter(is_total_wage()), macro, country_code)
    history = series.with_previous_values(levels, [PRICE, GDP], keys)
    lagged = series.with_lagged_growth_ratio(history, [PRICE], GDP, keys)
    return series.with_growth_ratio(lagged, [PRICE], GDP).select(
        *keys,
        "year",
        "price_growth_pct",
        "price_vs_gdp_growth",
        "price_vs_gdp_growth_lag",
    )


def yearly_rates(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each wage and price series' growth `rate` between consecutive calendar years."""
    wage_levels = wages.select(
        lit("wage").alias("series_kind"),
        "industry_branch_code",
        "year",
        SALARY.value.alias("level"),
    )
    price_levels = prices.select(
        lit("price").alias("series_kind"),
        "category_code",
        "year",
        PRICE.value.alias("level"),
    )
    levels = wage_levels.unionByName(price_levels, allowMissingColumns=True).filter(
        not_null("year")
    )
    prev_level = series.lag_by_periods("level", 1, series.series_window(_SERIES_KEY))
    rate = percent_change(col("level"), prev_level)
    return levels.select(*_SERIES_KEY, "year", rate.alias("rate")).filter(
        not_null("rate")
    )


def gdp_growth_correlation(
    rates: DataFrame, national_rates: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Correlate each series of `yearly_rates` with same-year and prior-year GDP growth."""
    gdp = (
        national_rates.filter(not_null("gdp_growth_pct"))
        .select("year", "gdp_growth_pct", explode(lit([0, 1])).alias("lag_years"))
        .withColumn("year", col("year") + col("lag_years"))
    )
    return (
        join_calendar(rates, gdp, "year")
        .groupBy(*_SERIES_KEY, "lag_years")
        .agg(
            count("*").alias("pair_count"),
            F.round(correlation("rate", "gdp_growth_pct"), _STATISTIC_DECIMALS).alias(
                "correlation"
            ),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def gdp_response_model(
    rates: DataFrame, national_rates: DataFrame, min_years: int = 5
) -> DataFrame:
    """Regress each series of `yearly_rates` on same-year and prior-year GDP growth."""
    regressors = ("gdp_growth_pct", "gdp_growth_pct_lag")
    gdp = national_rates.filter(not_null(*regressors)).select("year", *regressors)
    fits = fit_linear_regression(
        join_calendar(rates, gdp, "year"), _SERIES_KEY, "rate", *regressors
    )
    return fits.filter(col("row_count") >= min_years).select(
        *_SERIES_KEY,
        col("row_count").alias("year_count"),
        F.round("intercept", _STATISTIC_DECIMALS).alias("intercept"),
        F.round("x_effect", _STATISTIC_DECIMALS).alias("same_year_effect"),
        F.round("z_effect", _STATISTIC_DECIMALS).alias("lagged_effect"),
        F.round("r_squared", _STATISTIC_DECIMALS).alias("r_squared"),
    )


def country_comparison(macro: DataFrame) -> DataFrame:
    """Return GDP per capita, its rank, GDP growth and the latest known Gini per country and year.

    Duplicate rows for a country and year are resolved by taking the maximum of each indicator.
    """
    population = when(F.max("population") > 0, F.max("population"))
    countries = macro.groupBy("country", "year").agg(
        F.max("gdp").alias("gdp"),
        F.max("gini").alias("gini"),
        divide_rounded(F.max("gdp"), population).alias("gdp_per_capita"),
    )
    country_window = series.series_window(["country"])
    rank_window = Window.partitionBy("year").orderBy(desc_nulls_last("gdp_per_capita"))
    return countries.select(
        "country",
        "year",
        "gdp_per_capita",
        when(not_null("gdp_per_capita"), rank().over(rank_window)).alias(
            "per_capita_rank"
        ),
        percent_change(
            GDP.value, series.lag_by_periods("gdp", 1, country_window)
        ).alias(GDP.growth_column),
        last("gini", ignorenulls=True).over(country_window).alias("latest_gini"),
        F.max(when(not_null("gini"), col("year")))
        .over(country_window)
        .alias("gini_year"),
    )
