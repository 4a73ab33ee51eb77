"""Annual and quarterly wages by industry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from wagebasket import codes
from wagebasket.functions.exact import percent_change, rounded_mean
from wagebasket.functions.predicates import not_null
from wagebasket.operators import series
from wagebasket.operators.joins import join_calendar
from wagebasket.plans import facts
from wagebasket.plans.facts import SALARY, YEAR

_INDUSTRY = "industry_branch_code"


def compare_consecutive_wages(wages: DataFrame) -> DataFrame:
    """Return annual wages that have a previous value, with the difference and a decline flag."""
    dated = wages.filter(not_null("year"))
    return series.with_change_flags(
        series.with_previous_values(dated, [YEAR, SALARY], [_INDUSTRY]), SALARY
    )


def find_wage_declines(wages: DataFrame) -> DataFrame:
    """Return annual wages that are lower than the industry's previous wage."""
    declines = compare_consecutive_wages(wages).filter(col("salary_decline_flag") == 1)
    return declines.select(
        _INDUSTRY, "year", "avg_salary", "prev_year", "prev_salary", "salary_diff"
    )


def compute_wage_changes(wages: DataFrame) -> DataFrame:
    """Compute each industry's absolute and percent wage change from its previous available year."""
    return series.growth_pct(compare_consecutive_wages(wages), [SALARY]).select(
        _INDUSTRY,
        "year",
        "industry_branch_name",
        "avg_salary",
        "prev_year",
        "prev_salary",
        "salary_diff",
        "salary_growth_pct",
        "salary_decline_flag",
    )


def build_quarterly_payroll(payroll: DataFrame) -> DataFrame:
    """Aggregate payroll to one row per industry and quarter, with year-over-year wage growth."""

    def mean_of(value_type: int, calculation: int) -> Column:
        is_match = facts.matches_value_type(value_type) & (
            col("calculation_code") == calculation
        )
        return rounded_mean(when(is_match, col("value")))

    is_valid = (
        facts.has_valid_quarter()
        & facts.has_known_calculation()
        & facts.has_valid_unit()
    )
    quarters = (
        payroll.filter(is_valid & not_null("value"))
        .groupBy(_INDUSTRY, "payroll_year", "payroll_quarter")
        .agg(
            mean_of(codes.GROSS_WAGE, codes.FULL_TIME_EQUIVALENT).alias("wage_fte"),
            mean_of(codes.GROSS_WAGE, codes.PHYSICAL_PERSONS).alias("wage_physical"),
            mean_of(codes.HEADCOUNT, codes.FULL_TIME_EQUIVALENT).alias("headcount_fte"),
            mean_of(codes.HEADCOUNT, codes.PHYSICAL_PERSONS).alias(
                "headcount_physical"
            ),
        )
    )
    yoy_window = series.series_window([_INDUSTRY, "payroll_quarter"], "payroll_year")
    prev_year_wage = series.lag_by_periods("wage_fte", 1, yoy_window)
    return quarters.withColumn(
        "wage_yoy_pct", percent_change(col("wage_fte"), prev_year_wage)
    )


def compute_real_wages(wages: DataFrame, price_index: DataFrame) -> DataFrame:
    """Deflate annual wages to the base year of `price_index` and add year-over-year growth."""
    real_salary = try_divide(100 * SALARY.value.cast("double"), "index_value")
    deflated = join_calendar(wages, price_index, "year").select(
        _INDUSTRY, "year", "avg_salary", real_salary.alias("real_salary")
    )
    prev_year_wage = series.lag_by_periods(
        "real_salary", 1, series.series_window([_INDUSTRY])
    )
    growth = try_divide(100 * (col("real_salary") - prev_year_wage), prev_year_wage)
    return deflated.withColumn("real_growth_pct", growth)
