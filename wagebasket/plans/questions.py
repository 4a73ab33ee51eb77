"""Queries for the study's five research questions, computed from the marts alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, when

from wagebasket import codes
from wagebasket.functions.exact import divide_rounded, rounded_mean, round_for_report
from wagebasket.operators import series
from wagebasket.operators.joins import join_calendar
from wagebasket.plans.facts import GDP, PRICE, SALARY, is_total_wage

RATIO_COLUMNS = (
    "salary_vs_gdp_growth",
    "price_vs_gdp_growth",
    "salary_vs_gdp_growth_lag",
    "price_vs_gdp_growth_lag",
)

# Price growth minus wage growth is significant above this threshold, in percentage points.
SIGNIFICANT_GAP = 10


def wage_declines(mart: DataFrame) -> DataFrame:
    """Count and list wage declines between consecutive mart years for each industry name."""
    return wage_declines_by_name(aggregate_by_industry_and_year(mart))


def aggregate_by_industry_and_year(mart: DataFrame) -> DataFrame:
    """Aggregate the mart to one row per industry and year, with its wage and `food_count`."""
    wages = mart.groupBy(
        "year", "industry_branch_code", "industry_branch_name", "avg_salary"
    )
    return wages.agg(count("*").alias("food_count"))


def wage_declines_by_name(industry_years: DataFrame) -> DataFrame:
    """Compute `wage_declines` from a mart already aggregated by industry and year.

    Industry codes that share a name are grouped together. An industry is included if one of its
    wages is followed by another mart row, either for a later year or another food in the same year.
    """
    wages = industry_years.filter(~is_total_wage())
    same_year_wage = when(col("food_count") > 1, SALARY.value)
    lagged = series.with_previous_values(
        wages, [SALARY], ["industry_branch_code"]
    ).withColumn(SALARY.previous_column, coalesce(SALARY.previous, same_year_wage))
    flagged = series.with_change_flags(lagged, SALARY)
    return (
        series.summarise_declines(
            flagged, ["industry_branch_name"], col("salary_decline_flag") == 1
        )
        .withColumnRenamed("decline_count", "years_with_salary_decline")
        .orderBy(desc("years_with_salary_decline"), "industry_branch_name")
    )


def affordable_units(
    mart: DataFrame, names: Sequence[str], years: DataFrame
) -> DataFrame:
    """Compute how many units of the named foods the national wage buys in each of `years`.

    The output wage is rounded to a whole number, but units are computed from its two-decimal value.
    """
    foods = mart.filter(is_total_wage() & col("category_name").isin(*names))
    return join_calendar(foods, years, "year", "left_semi").select(
        "year",
        "category_name",
        "price_value",
        "price_unit",
        "avg_price",
        round_for_report(SALARY.value, places=0).alias("avg_salary"),
        divide_rounded(SALARY.value, PRICE.value, places=0).alias("purchasable_units"),
    )


def purchasing_power(
    mart: DataFrame,
    names: Sequence[str] = codes.STAPLE_FOODS,
    years: DataFrame | None = None,
) -> DataFrame:
    """Compute `affordable_units` for the first and last year of the full mart.

    If those `years` are provided, `mart` only needs to contain the national rows.
    """
    units = affordable_units(
        mart, names, series.boundary_years(mart) if years is None else years
    )
    return units.orderBy("category_name", "year")


def food_price_history(mart: DataFrame) -> DataFrame:
    """Return one price per food and year, with the price from the previous available year."""
    prices = mart.filter(is_total_wage()).select(
        "category_code", "category_name", "year", "avg_price"
    )
    return series.with_previous_values(prices, [PRICE], ["category_code"])


def mean_price_growth(mart: DataFrame) -> DataFrame:
    """Compute the arithmetic mean of yearly price growth per food (not a compound rate)."""
    rates = series.growth_pct(food_price_history(mart), [PRICE])
    return series.mean_growth(rates, ["category_code", "category_name"], PRICE)


def slowest_price_growth(mart: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` foods with the lowest mean yearly price growth; ties go to the lower code."""
    growth = mean_price_growth(mart).drop("rate_count")
    return growth.orderBy(asc_nulls_last("avg_yoy_growth"), "category_code").limit(k)


def national_series(mart: DataFrame) -> DataFrame:
    """Return the national wage and the mean of the available food prices for each year.

    The mean is unweighted and mixes units of sale, so adding a food to the basket looks like a
    price change. `basket.chained_food_index` avoids both problems.
    """
    return (
        mart.filter(is_total_wage())
        .groupBy("year")
        .agg(
            F.max("avg_salary").alias("avg_salary"),
            rounded_mean("avg_price").alias("avg_price"),
            count("avg_price").alias("category_count"),
        )
    )


def yearly_gaps(mart: DataFrame) -> DataFrame:
    """Compute national price growth, wage growth and their gap for each year after the first."""
    history = series.with_previous_values(national_series(mart), [PRICE, SALARY])
    return series.with_growth_gap(history, PRICE, SALARY).select(
        "year", "price_growth_pct", "salary_growth_pct", "diff_growth_pct"
    )


def price_wage_gap(mart: DataFrame, min_gap: int = 0) -> DataFrame:
    """Return years where price growth exceeds wage growth by over `min_gap` percentage points."""
    return yearly_gaps(mart).filter(col("diff_growth_pct") > min_gap).orderBy("year")


def flag_significant_gap_years(
    gaps: DataFrame, threshold: int = SIGNIFICANT_GAP
) -> DataFrame:
    """Flag the rows of `price_wage_gap` whose gap exceeds `threshold` percentage points."""
    return gaps.withColumn("is_significant", col("diff_growth_pct") > threshold)


def attach_gdp(
    df: DataFrame, macro: DataFrame, country_code: str = codes.HOME_COUNTRY
) -> DataFrame:
    """Inner join a country's `gdp` on year, using the maximum value for duplicate years."""
    country = macro.filter(col("country_code") == country_code)
    return join_calendar(
        df, country.groupBy("year").agg(F.max("gdp").alias("gdp")), "year"
    )


def national_history(
    mart: DataFrame, macro: DataFrame, country_code: str = codes.HOME_COUNTRY
) -> DataFrame:
    """Return the national wage, price and GDP per year, with their previous values."""
    levels = attach_gdp(national_series(mart), macro, country_code)
    return series.with_previous_values(levels, [SALARY, PRICE, GDP])


def gdp_growth_ratios(
    mart: DataFrame, macro: DataFrame, country_code: str = codes.HOME_COUNTRY
) -> DataFrame:
    """Compute the ratios of wage and price growth to same-year and prior-year GDP growth.

    Each year requires a GDP growth rate for the previous calendar year, so the first two years and
    any year after a gap are excluded.
    """
    history = national_history(mart, macro, country_code)
    lagged = series.with_lagged_growth_ratio(history, [SALARY, PRICE], GDP)
    ratios = series.with_growth_ratio(lagged, [SALARY, PRICE], GDP)
    return ratios.select("year", *RATIO_COLUMNS).orderBy("year")


def classify_growth_ratio(ratios: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `COLUMN_label` for each ratio to GDP growth: opposite, slower, equal or faster.

    Labels depend only on the ratio, so "faster" means a faster decline if both rates are negative.
    """
    return ratios.withColumns(
        {
            f"{column}_label": when(col(column) > 1, "faster")
            .when(col(column) == 1, "equal")
            .when(col(column) >= 0, "slower")
            .when(col(column) < 0, "opposite")
            for column in columns
        }
    )


def growth_ratio_labels(ratios: DataFrame) -> DataFrame:
    """Unpivot `gdp_growth_ratios` to one labelled row per year and ratio."""
    long_form = ratios.unpivot("year", list(RATIO_COLUMNS), "ratio_name", "ratio")
    return classify_growth_ratio(long_form, ["ratio"]).withColumnRenamed(
        "ratio_label", "label"
    )
