"""Statistics and samples of individual price quotes."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.plans import quotes
from wagebasket.sources.tables import Sources


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quotes that differ from their food's annual median by more than a factor of five."""
    return cast_decimals_to_double(
        quotes.price_outliers(Sources(spark, source_dir)["prices"])
    )


def trimmed_annual_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each food's quotes per year after iteratively removing three-sigma outliers."""
    return cast_decimals_to_double(
        quotes.trimmed_annual_prices(Sources(spark, source_dir)["prices"])
    )


def price_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a reproducible random sample of three quotes per food and year for manual audit."""
    return cast_decimals_to_double(
        quotes.sample_prices_for_audit(Sources(spark, source_dir)["prices"])
    )


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of regional quotes per food and year."""
    return quotes.compute_approx_price_quantiles(Sources(spark, source_dir)["prices"])


def approx_price_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the counts of quotes, foods, series and distinct prices, per year and overall."""
    return quotes.approx_price_coverage(Sources(spark, source_dir)["prices"])
