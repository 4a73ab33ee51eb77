"""Monthly price analyses."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.plans import forecasts, monthly, shifts
from wagebasket.sources.tables import Sources


def monthly_price_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly prices per category with MoM and YoY changes and a 12-month rolling mean."""
    return cast_decimals_to_double(
        monthly.monthly_price_inflation(
            _load_monthly_prices(Sources(spark, source_dir))
        )
    )


def monthly_purchasing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly purchasing power per category using the last known quarterly wage."""
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        monthly.monthly_purchasing_power(
            _load_monthly_prices(sources), sources["payroll"]
        )
    )


def fill_monthly_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill missing monthly prices for each category and region."""
    return cast_decimals_to_double(
        monthly.fill_monthly_prices(Sources(spark, source_dir)["prices"])
    )


def seasonal_price_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute seasonal factors (price-to-trend ratios) by category and calendar month."""
    return monthly.seasonal_price_factors(
        _load_monthly_prices(Sources(spark, source_dir))
    )


def price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate a smoothed monthly price trend per category, including months with no price."""
    return cast_decimals_to_double(
        monthly.price_trend(_load_monthly_prices(Sources(spark, source_dir)))
    )


def price_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual monthly prices per category for the holdout year."""
    return cast_decimals_to_double(
        forecasts.forecast_prices(_load_monthly_prices(Sources(spark, source_dir)))
    )


def price_level_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect persistent price level shifts that may indicate a new product or pack size."""
    sources = Sources(spark, source_dir)
    return shifts.detect_price_level_shifts(
        _load_monthly_prices(sources), sources["categories"]
    )


def _load_monthly_prices(sources: Sources) -> DataFrame:
    return monthly.monthly_prices(*sources.require("prices", "categories"))
