"""Shared measures, row predicates and lookup joins for the fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, year

from wagebasket import codes
from wagebasket.functions.predicates import not_null
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.series import Measure

# A price series is identified by food category and region.
SERIES_KEY = ("category_code", "region_code")

YEAR = Measure("year", "year")
SALARY = Measure("avg_salary", "salary")
PRICE = Measure("avg_price", "price")
GDP = Measure("gdp", "gdp")


def is_national_price() -> Column:
    """Match national prices, which have a null region code."""
    return col("region_code").isNull()


def is_total_wage() -> Column:
    """Match all-industry totals, which have a null industry code.

    These totals come from the source data and are not computed from the industry rows.
    """
    return col("industry_branch_code").isNull()


def has_valid_quarter() -> Column:
    """Match payroll rows with a year and a quarter from 1 to 4. Never evaluates to null."""
    return not_null("payroll_year", "payroll_quarter") & col("payroll_quarter").between(
        1, 4
    )


def has_known_calculation() -> Column:
    """Match payroll rows based on either full-time equivalents or physical persons."""
    return col("calculation_code").isin(
        codes.FULL_TIME_EQUIVALENT, codes.PHYSICAL_PERSONS
    )


def matches_value_type(value_type: int) -> Column:
    """Match payroll rows with the given value type and its expected unit."""
    unit = codes.UNIT_BY_VALUE_TYPE[value_type]
    return (col("value_type_code") == value_type) & (col("unit_code") == unit)


def has_valid_unit() -> Column:
    """Match wages measured in currency and headcounts measured in persons."""
    return matches_value_type(codes.GROSS_WAGE) | matches_value_type(codes.HEADCOUNT)


def has_swapped_unit() -> Column:
    """Match wages measured in persons and headcounts in currency. Never evaluates to null."""
    value_type = col("value_type_code")
    unit = col("unit_code")
    wage = value_type.eqNullSafe(codes.GROSS_WAGE) & unit.eqNullSafe(
        codes.THOUSAND_PERSONS
    )
    headcount = value_type.eqNullSafe(codes.HEADCOUNT) & unit.eqNullSafe(codes.CURRENCY)
    return wage | headcount


def quote_year() -> Column:
    """Return the year in which a price quote's period starts."""
    return year("date_from").alias("year")


def filter_listed_codes(
    df: DataFrame, column: str, lookup_table: DataFrame
) -> DataFrame:
    """Keep the aggregated rows whose `column` matches a code in the lookup table."""
    known_codes = lookup_table.select(col("code").alias("_listed"))
    return df.join(known_codes, col(column) == col("_listed"), "left_semi")


def select_code_names(lookup_table: DataFrame, prefix: str) -> DataFrame:
    """Select `code` and `name` as `{prefix}_code` and `{prefix}_name` for joining."""
    return lookup_table.select(
        col("code").alias(f"{prefix}_code"), col("name").alias(f"{prefix}_name")
    )


def with_name(df: DataFrame, prefix: str, lookup_table: DataFrame) -> DataFrame:
    """Add `{prefix}_name` to aggregated rows; null if `{prefix}_code` is null or unmatched."""
    return df.join(select_code_names(lookup_table, prefix), f"{prefix}_code", "left")


def join_fact_names(df: DataFrame, prefix: str, lookup_table: DataFrame) -> DataFrame:
    """Add `{prefix}_name` to fact rows. Like `with_name`, but handles a skewed join key."""
    return join_skewed(
        df, select_code_names(lookup_table, prefix), [f"{prefix}_code"], "left"
    )
