"""Jobs that analyse wages by industry."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.folders import pin
from wagebasket.jobs.common import (
    load_annual_prices,
    load_annual_wages,
    cast_decimals_to_double,
)
from wagebasket.plans import basket, marts, wages
from wagebasket.sources.tables import Sources


def annual_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average gross wage per industry and payroll year."""
    return cast_decimals_to_double(load_annual_wages(Sources(spark, source_dir)))


def wage_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute year-over-year wage changes per industry and flag declines."""
    return cast_decimals_to_double(
        wages.compute_wage_changes(load_annual_wages(Sources(spark, source_dir)))
    )


def quarterly_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot payroll records into wage and headcount columns per industry and quarter."""
    return cast_decimals_to_double(
        wages.build_quarterly_payroll(Sources(spark, source_dir)["payroll"])
    )


def real_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deflate each industry's wage by the chained food price index."""
    sources = Sources(spark, source_dir)
    nominal_wages = pin(load_annual_wages(sources))
    food_index = basket.chained_food_index(
        marts.national_rows(load_annual_prices(sources), nominal_wages)
    )
    return cast_decimals_to_double(wages.compute_real_wages(nominal_wages, food_index))
