"""Reconciliation of the totals reported in the fact tables against their detail rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from wagebasket import codes
from wagebasket.functions.exact import cross_multiply_means, unrounded_mean
from wagebasket.functions.predicates import not_null
from wagebasket.plans import facts

PERIOD_KEY = ("category_code", "date_from")
DEFAULT_TOLERANCE_PCT = 1

# Prevents floating-point error from rejecting a difference exactly equal to the tolerance.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def aggregate_price_period_totals(
    prices: DataFrame, key: Sequence[str] = PERIOD_KEY
) -> DataFrame:
    """Sum and count the national and regional values separately for each food and period."""
    national = when(facts.is_national_price(), col("value"))
    regional = when(~facts.is_national_price(), col("value"))
    return (
        prices.filter(not_null(*key))
        .groupBy(*key)
        .agg(
            F.sum(national).alias("national_total"),
            count(national).alias("national_count"),
            F.sum(regional).alias("regional_total"),
            count(regional).alias("regional_count"),
        )
    )


def reconcile_price_totals(
    totals: DataFrame,
    key: Sequence[str] = PERIOD_KEY,
    tolerance_pct: int = DEFAULT_TOLERANCE_PCT,
) -> DataFrame:
    """Compare each national price in `aggregate_price_period_totals` with the regional mean.

    `status` is `no_total` without national values and `no_detail` without regional values.
    Otherwise it is `match` within `tolerance_pct` of the regional mean (inclusive), or `mismatch`.
    """
    national = (col("national_total"), col("national_count"))
    regional = (col("regional_total"), col("regional_count"))
    reported, expected = cross_multiply_means(*national, *regional)
    status = (
        when(col("national_count") == 0, "no_total")
        .when(col("regional_count") == 0, "no_detail")
        .when(
            F.abs(reported - expected) * 100 <= F.abs(expected) * tolerance_pct, "match"
        )
        .otherwise("mismatch")
    )
    return totals.select(
        *key,
        "national_count",
        "regional_count",
        unrounded_mean(*national).alias("national_price"),
        unrounded_mean(*regional).alias("regional_price"),
        status.alias("status"),
    )


def reconcile_wage_totals(
    payroll: DataFrame, tolerance_pct: int = DEFAULT_TOLERANCE_PCT
) -> DataFrame:
    """Compare each quarter's total wage with the unweighted and headcount-weighted industry means.

    `is_match` uses the weighted mean, since larger industries contribute more to the total.
    """

    def mean_of(value_type: int) -> Column:
        value = when(facts.matches_value_type(value_type), col("value"))
        return unrounded_mean(F.sum(value), count(value))

    key = ("payroll_year", "payroll_quarter", "calculation_code")
    industries = (
        payroll.filter(
            facts.has_valid_quarter()
            & facts.has_known_calculation()
            & facts.has_valid_unit()
        )
        .groupBy(*key, "industry_branch_code")
        .agg(
            mean_of(codes.GROSS_WAGE).alias("wage"),
            mean_of(codes.HEADCOUNT).alias("headcount"),
        )
    )
    wage = when(~facts.is_total_wage(), col("wage"))
    weight = when(wage.isNotNull() & (col("headcount") > 0), col("headcount"))
    quarters = (
        industries.filter(not_null("wage"))
        .groupBy(*key)
        .agg(
            F.max(when(facts.is_total_wage(), col("wage"))).alias("total_wage"),
            count(wage).alias("industry_count"),
            avg(wage).alias("plain_mean"),
            try_divide(F.sum(wage * weight), F.sum(weight)).alias("weighted_mean"),
        )
    )
    difference = F.abs(col("total_wage") - col("weighted_mean"))
    tolerance = F.abs("weighted_mean") * tolerance_pct / 100
    return quarters.withColumn(
        "is_match", difference <= tolerance * _ROUNDING_TOLERANCE_FACTOR
    )
