"""Annual wages and prices, the two aggregates that the marts are built from.

Both aggregate on codes first and join names afterwards. The facts are then shuffled only as partial
sums, so even a food with a third of all quotes does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wagebasket import codes
from wagebasket.functions.exact import divide_rounded
from wagebasket.plans.facts import is_national_price, quote_year, with_name

WAGE_KEY = ("year", "industry_branch_code")
PRICE_KEY = ("year", "category_code")


def select_wage_records(
    payroll: DataFrame,
    value_type: int = codes.GROSS_WAGE,
    calculation: int = codes.FULL_TIME_EQUIVALENT,
    unit: int = codes.CURRENCY,
) -> DataFrame:
    """Select the year, industry and value of the payroll rows that match the wage filters."""
    return payroll.filter(
        (col("value_type_code") == value_type)
        & (col("calculation_code") == calculation)
        & (col("unit_code") == unit)
    ).select(col("payroll_year").alias("year"), "industry_branch_code", "value")


def select_national_quotes(prices: DataFrame) -> DataFrame:
    """Select the year, category and value of the national price quotes."""
    return prices.filter(is_national_price()).select(
        quote_year(), "category_code", "value"
    )


def aggregate_value_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum and count the values per key. Unlike means, totals are additive across loads."""
    return df.groupBy(*keys).agg(
        F.sum("value").alias("value_total"), count("value").alias("value_count")
    )


def wages_from_totals(totals_df: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute mean wages from totals per year and industry, and add industry names."""
    return with_name(totals_df, "industry_branch", industries).select(
        *WAGE_KEY,
        "industry_branch_name",
        divide_rounded(col("value_total"), col("value_count")).alias("avg_salary"),
        "value_count",
    )


def prices_from_totals(totals_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute mean prices from annual totals for the foods in `categories`, and add their names."""
    lookup_df = categories.withColumnsRenamed(
        {"code": "category_code", "name": "category_name"}
    )
    return totals_df.join(lookup_df, "category_code").select(
        *PRICE_KEY,
        "category_name",
        "price_value",
        "price_unit",
        divide_rounded(col("value_total"), col("value_count")).alias("avg_price"),
        "value_count",
    )


def annual_wages(
    payroll: DataFrame, industries: DataFrame, **filters: int
) -> DataFrame:
    """Return the mean wage per year and industry. A null industry denotes the overall total.

    Records are weighted equally, regardless of quarter. `filters` is passed to
    `select_wage_records`.
    """
    return wages_from_totals(
        aggregate_value_totals(select_wage_records(payroll, **filters), WAGE_KEY),
        industries,
    )


def annual_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the mean national price per year and listed food. Undated quotes have a null year."""
    return prices_from_totals(
        aggregate_value_totals(select_national_quotes(prices), PRICE_KEY), categories
    )
