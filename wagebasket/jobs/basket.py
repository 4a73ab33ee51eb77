"""Analyses of annual national prices by food category."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.jobs.common import load_annual_prices, cast_decimals_to_double
from wagebasket.mart_views import DerivedMarts, open_marts
from wagebasket.plans import basket
from wagebasket.sources.tables import Sources


def annual_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average the national price per category for every year with quotes."""
    return cast_decimals_to_double(load_annual_prices(Sources(spark, source_dir)))


def price_growth_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank categories by mean year-over-year price growth and add the compound annual rate."""
    return cast_decimals_to_double(
        basket.price_growth_ranking(open_marts(spark, source_dir).national())
    )


def basket_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the years in which a category has no price and is excluded from the national mean."""
    sources = Sources(spark, source_dir)
    return basket.basket_gaps(DerivedMarts(sources).food_years(), sources["categories"])


def chained_food_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a chained food price index that controls for pack sizes and basket changes."""
    return basket.chained_food_index(open_marts(spark, source_dir).national())


def price_change_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute annual growth in the mean price to continuing, added and removed categories."""
    mart = open_marts(spark, source_dir).national(reused=True)
    return basket.price_change_contributions(mart)


def industry_purchasing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare purchasing power by industry and category in the mart's first and last years."""
    marts = open_marts(spark, source_dir)
    years = marts.boundary_years()
    return cast_decimals_to_double(
        basket.industry_purchasing_power(marts.by_food(years), years)
    )


def category_industry_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count years when category price growth exceeded industry wage growth by over 10 points."""
    mart = open_marts(spark, source_dir).by_food()
    return cast_decimals_to_double(basket.category_industry_gaps(mart))


def price_pattern_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group categories into four clusters with similar annual price movements."""
    return basket.price_pattern_clusters(
        open_marts(spark, source_dir).national(reused=True)
    )
