"""Annual prices by region."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.plans import forecasts, regional
from wagebasket.sources.tables import Sources

_PRICE_SOURCES = ("prices", "categories", "price_regions")


def regional_price_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the annual price and its growth rate per food and region."""
    return cast_decimals_to_double(
        regional.compute_regional_price_growth(
            _load_regional_prices(Sources(spark, source_dir))
        )
    )


def regional_price_declines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count price declines per food and region, and find the longest consecutive run."""
    return regional.summarise_regional_price_declines(
        _load_regional_prices(Sources(spark, source_dir))
    )


def slowest_growth_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three foods with the lowest mean annual price growth in each region."""
    sources = Sources(spark, source_dir)
    lookup_tables = sources.require("categories", "price_regions")
    return cast_decimals_to_double(
        regional.slowest_growth_by_region(
            _load_regional_prices(sources), *lookup_tables
        )
    )


def regional_purchasing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank regions by the purchasing power of the national wage, per food and year."""
    sources = Sources(spark, source_dir)
    purchasing_power = regional.compute_regional_purchasing_power(
        _load_regional_prices(sources), sources["payroll"]
    )
    return cast_decimals_to_double(purchasing_power)


def regional_price_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each region's annual price level, controlling for differences in food coverage."""
    return regional.compute_regional_price_levels(
        _load_regional_prices(Sources(spark, source_dir))
    )


def impute_regional_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute each food's annual price in regions with no quotes for it."""
    return regional.impute_regional_prices(
        _load_regional_prices(Sources(spark, source_dir))
    )


def price_fall_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return predicted and actual regional price declines for the holdout year."""
    return forecasts.predict_price_fall_risk(
        *Sources(spark, source_dir).require(*_PRICE_SOURCES)
    )


def _load_regional_prices(sources: Sources) -> DataFrame:
    return regional.aggregate_regional_prices(*sources.require(*_PRICE_SOURCES))
