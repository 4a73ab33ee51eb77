"""Analyses comparing wages and prices with GDP."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.mart_views import DerivedMarts, open_marts
from wagebasket.plans import gdp, marts
from wagebasket.sources.tables import Sources


def national_growth_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual GDP, wages and food prices with the growth rates used in the GDP ratios."""
    return cast_decimals_to_double(
        gdp.national_growth_rates(*open_marts(spark, source_dir).gdp_inputs())
    )


def category_gdp_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the ratio of each category's price growth to same-year and prior-year GDP growth."""
    return cast_decimals_to_double(
        gdp.category_gdp_ratios(*open_marts(spark, source_dir).gdp_inputs())
    )


def gdp_growth_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each wage and price growth series with GDP growth at lags of 0 and 1 year."""
    return gdp.gdp_growth_correlation(
        *_load_series_and_national_rates(Sources(spark, source_dir))
    )


def gdp_response_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress each wage and price growth series on same-year and prior-year GDP growth."""
    return gdp.gdp_response_model(
        *_load_series_and_national_rates(Sources(spark, source_dir))
    )


def europe_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank European countries by GDP per capita each year, with GDP growth and the latest Gini."""
    return cast_decimals_to_double(
        gdp.country_comparison(open_marts(spark, source_dir).macro())
    )


def _load_series_and_national_rates(sources: Sources) -> tuple[DataFrame, DataFrame]:
    derived_marts = DerivedMarts(sources)
    prices, wages = derived_marts.annual_tables(reused=True)
    national_rates = gdp.national_growth_rates(
        marts.national_rows(prices, wages), derived_marts.indicators()
    )
    return gdp.yearly_rates(wages, prices), national_rates
