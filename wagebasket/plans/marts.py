"""The wage-price and macroeconomic data marts used to answer the research questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from wagebasket import codes
from wagebasket.folders import pin
from wagebasket.functions.exact import REPORT_DECIMAL, round_for_report
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_calendar, join_null_safe, join_skewed
from wagebasket.operators.series import distinct_years
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits, estimate_task_count
from wagebasket.parallel import map_concurrently
from wagebasket.plans.annual import PRICE_KEY, WAGE_KEY, annual_prices, annual_wages
from wagebasket.plans.facts import is_total_wage

MART_KEY = ("year", "category_code", "industry_branch_code")
MART_COLUMNS = {
    "year": "int",
    "category_code": "bigint",
    "category_name": "string",
    "price_value": "double",
    "price_unit": "string",
    "industry_branch_code": "string",
    "industry_branch_name": "string",
    "avg_price": REPORT_DECIMAL.simpleString(),
    "avg_salary": REPORT_DECIMAL.simpleString(),
}
MART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MART_COLUMNS.items()
)


def industry_label(total_label: str = codes.TOTAL_LABEL) -> Column:
    """Return the industry name, falling back to `total_label` if it is null.

    Unnamed industries also get this label, so identify the total by its null industry code.
    """
    return coalesce("industry_branch_name", lit(total_label)).alias(
        "industry_branch_name"
    )


def _label_wages(wages: DataFrame, total_label: str) -> DataFrame:
    return wages.select(*WAGE_KEY, industry_label(total_label), "avg_salary")


def align_on_year(
    prices: DataFrame, wages: DataFrame, total_label: str = codes.TOTAL_LABEL
) -> DataFrame:
    """Join each annual price to every annual wage of the same year.

    `wages` is evaluated to size the join, so materialize it with `pin` if it is derived from the
    fact tables.
    """
    return join_skewed(prices, _label_wages(wages, total_label), ["year"]).select(
        *MART_COLUMNS
    )


def sorted_mart(
    prices: DataFrame, wages: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the result of `align_on_year` sorted in the mart's storage order.

    Prices are range-partitioned before the join fans them out by industry. This satisfies the
    sort's required distribution and avoids shuffling the much larger mart. Each task sorts the
    joined rows, so their count determines the number of partitions. Both inputs are read more than
    once and should be materialized with `pin` or read from storage.
    """
    max_industries = wages.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    num_partitions = estimate_task_count(
        prices, prices.count() * max_industries, limits
    )
    partitioned_prices = prices.repartitionByRange(num_partitions, *PRICE_KEY)
    mart = align_on_year(partitioned_prices, wages)
    return mart.orderBy(*PRICE_KEY, asc_nulls_last("industry_branch_code"))


def wage_price_mart(
    payroll: DataFrame, industries: DataFrame, prices: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build one row per year, food and industry for the years with both prices and wages."""
    annual_tables = [
        annual_prices(prices, categories),
        annual_wages(payroll, industries),
    ]
    return sorted_mart(*map_concurrently(prices.sparkSession, pin, annual_tables))


def national_rows(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """Return the `align_on_year` rows for the all-industry wage, one per food and year."""
    totals = _label_wages(wages.filter(is_total_wage()), codes.TOTAL_LABEL)
    return join_calendar(prices, totals, "year").select(*MART_COLUMNS)


def industry_years(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """Return one row per industry and year in `align_on_year`, with the year's `food_count`."""
    food_counts = prices.groupBy("year").agg(count("*").alias("food_count"))
    return join_calendar(_label_wages(wages, codes.TOTAL_LABEL), food_counts, "year")


def join_marts_for_comparison(
    prices: DataFrame, wages: DataFrame, other_prices: DataFrame, other_wages: DataFrame
) -> DataFrame:
    """Return one mart's keys and measures, with a second mart's measures in the `other` struct.

    `other` is null if the second mart has no matching row. The annual tables are matched before
    the price-wage fan-out, which avoids joining two full marts.
    """
    other_price = other_prices.select(*PRICE_KEY, struct("avg_price").alias("price"))
    other_wage = other_wages.select(*WAGE_KEY, struct("avg_salary").alias("wage"))
    price_pairs = prices.select(*PRICE_KEY, "avg_price").join(
        other_price, list(PRICE_KEY), "left"
    )
    wage_pairs = join_null_safe(
        wages.select(*WAGE_KEY, "avg_salary"), other_wage, WAGE_KEY, "left"
    )
    other = when(
        not_null("price", "wage"), struct("price.avg_price", "wage.avg_salary")
    )
    return join_skewed(price_pairs, pin(wage_pairs), ["year"]).select(
        *MART_KEY, "avg_price", "avg_salary", other.alias("other")
    )


def continent_members(
    countries: DataFrame, continent: str = codes.HOME_CONTINENT
) -> DataFrame:
    """Return the names of the countries in `continent`, preserving duplicates."""
    return countries.filter(col("continent") == continent).select("country")


def country_indicators(
    economies: DataFrame, countries: DataFrame, members: DataFrame
) -> DataFrame:
    """Return GDP, Gini, population, country code and continent for the countries in `members`.

    The result is not deduplicated: duplicate join keys in `countries` or `members` multiply rows.
    """
    return (
        economies.join(members, "country")
        .join(countries, "country")
        .select(
            "year",
            "country",
            col("iso3").alias("country_code"),
            "continent",
            round_for_report(col("gdp")).alias("gdp"),
            round_for_report(col("gini")).alias("gini"),
            "population",
        )
    )


def macro_mart(
    economies: DataFrame,
    countries: DataFrame,
    mart: DataFrame,
    continent: str = codes.HOME_CONTINENT,
) -> DataFrame:
    """Build the mart of a continent's country indicators for the years in the wage-price mart."""
    filtered = join_calendar(economies, distinct_years(mart), "year", "left_semi")
    indicators = country_indicators(
        filtered, countries, continent_members(countries, continent)
    )
    return indicators.orderBy(asc_nulls_last("country_code"), desc("year"))
