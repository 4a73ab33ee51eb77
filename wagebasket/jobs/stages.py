"""Jobs that expose the study's intermediate results, for tracing how each output is derived."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket import codes
from wagebasket.functions.predicates import not_null
from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.mart_views import DerivedMarts, open_marts
from wagebasket.operators import series
from wagebasket.plans import marts, questions
from wagebasket.plans.facts import GDP, PRICE, SALARY
from wagebasket.sources.tables import Sources


def mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the wage-price mart without writing it."""
    return cast_decimals_to_double(open_marts(spark, source_dir).whole())


def mart_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the years that have both wages and prices."""
    return series.distinct_years(open_marts(spark, source_dir).industry_years())


def mart_end_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mart's first and last year, used for the purchasing power comparison."""
    return series.boundary_years(open_marts(spark, source_dir).industry_years())


def european_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the macro mart's countries. Duplicate countries cause join fan-out in the mart."""
    return marts.continent_members(Sources(spark, source_dir)["countries"])


def european_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the macro mart's indicators for all years, including those without wages or prices."""
    indicators = DerivedMarts(Sources(spark, source_dir)).indicators()
    return cast_decimals_to_double(indicators.filter(not_null("year")))


def staple_purchasing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how much bread and milk the national wage buys in each year of the mart."""
    mart = open_marts(spark, source_dir).national(reused=True)
    years = series.distinct_years(mart)
    return cast_decimals_to_double(
        questions.affordable_units(mart, codes.STAPLE_FOODS, years)
    )


def food_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each food's annual price with the previous price used to compute its growth."""
    return cast_decimals_to_double(_load_food_history(spark, source_dir))


def food_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each food's annual price change in currency units and flag declines."""
    return cast_decimals_to_double(
        series.with_change_flags(_load_food_history(spark, source_dir), PRICE)
    )


def food_price_declines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count annual price declines per food, with the first and last decline year."""
    history = _load_food_history(spark, source_dir)
    return series.summarise_declines(
        history, ["category_code"], PRICE.value < PRICE.previous
    )


def food_price_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the annual growth rates used to compute each food's mean price growth."""
    return cast_decimals_to_double(
        series.growth_pct(_load_food_history(spark, source_dir), [PRICE])
    )


def mean_food_price_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean annual price growth of every food in the slowest-growth ranking."""
    return cast_decimals_to_double(
        questions.mean_price_growth(open_marts(spark, source_dir).national())
    )


def national_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the national wage and mean food price per year."""
    return cast_decimals_to_double(
        questions.national_series(open_marts(spark, source_dir).national())
    )


def yearly_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute price growth minus wage growth per year, including negative gaps."""
    return cast_decimals_to_double(
        questions.yearly_gaps(open_marts(spark, source_dir).national())
    )


def national_levels_with_gdp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the national wage and food price to GDP, keeping only years with a GDP row."""
    mart, macro = open_marts(spark, source_dir).gdp_inputs()
    return cast_decimals_to_double(
        questions.attach_gdp(questions.national_series(mart), macro)
    )


def national_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the national wage, food price and GDP with their previous values."""
    return cast_decimals_to_double(_load_national_history(spark, source_dir))


def same_year_gdp_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ratios to same-year GDP growth, including years without lagged ratios."""
    history = _load_national_history(spark, source_dir)
    ratios = series.with_growth_ratio(history, [SALARY, PRICE], GDP)
    return cast_decimals_to_double(
        ratios.select("year", "salary_vs_gdp_growth", "price_vs_gdp_growth")
    )


def lagged_gdp_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ratios to previous-year GDP growth, including years without same-year ratios."""
    history = _load_national_history(spark, source_dir)
    ratios = series.with_lagged_growth_ratio(history, [SALARY, PRICE], GDP)
    return cast_decimals_to_double(
        ratios.select("year", "salary_vs_gdp_growth_lag", "price_vs_gdp_growth_lag")
    )


def _load_food_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.food_price_history(open_marts(spark, source_dir).national())


def _load_national_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.national_history(*open_marts(spark, source_dir).gdp_inputs())
