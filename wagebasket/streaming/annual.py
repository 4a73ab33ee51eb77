"""Streaming annual aggregates. Spark's state store holds one running total per aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wagebasket.functions.exact import rounded_mean
from wagebasket.functions.predicates import not_null
from wagebasket.plans.annual import (
    PRICE_KEY,
    WAGE_KEY,
    select_national_quotes,
    select_wage_records,
)
from wagebasket.plans.facts import filter_listed_codes
from wagebasket.plans.wages import find_wage_declines
from wagebasket.sources.stored import StoredTable
from wagebasket.streaming.runner import AVAILABLE_NOW, Pace, consume_updates


def follow_annual_prices(
    prices: DataFrame, categories: DataFrame, folder: str, options: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return `annual_prices`, the national mean and range per food category and year."""
    aggregates = (
        select_national_quotes(
            prices.filter(not_null("category_code", "date_from", "value"))
        )
        .groupBy(*PRICE_KEY)
        .agg(
            count("value").alias("value_count"),
            rounded_mean("value").alias("avg_price"),
            F.min("value").alias("min_price"),
            F.max("value").alias("max_price"),
        )
    )
    table = StoredTable(
        prices.sparkSession, f"{folder}/annual_prices", aggregates.schema, PRICE_KEY
    )

    def upsert_batch(updates: DataFrame, label: str) -> None:
        table.upsert(filter_listed_codes(updates, "category_code", categories), label)

    consume_updates(aggregates, upsert_batch, folder, options)
    return table.read()


def follow_wage_declines(
    payroll: DataFrame, folder: str, options: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return `wage_declines`, the years in which an industry's wage fell.

    A payroll record also affects the comparison with the following year, so all of an industry's
    rows are recomputed when any of its wages changes.
    """
    spark = payroll.sparkSession
    industry_key = ["industry_branch_code"]
    avg_wages = (
        select_wage_records(payroll)
        .filter(not_null(*WAGE_KEY))
        .groupBy(*WAGE_KEY)
        .agg(rounded_mean("value").alias("avg_salary"))
    )
    wages = StoredTable(spark, f"{folder}/annual_wages", avg_wages.schema, WAGE_KEY)
    schema = find_wage_declines(wages.read()).schema
    declines = StoredTable(spark, f"{folder}/wage_declines", schema, industry_key)

    def upsert_batch(updates: DataFrame, label: str) -> None:
        wages.upsert(updates, label)
        affected_industries = updates.select(industry_key).distinct()
        wage_history = wages.read().join(affected_industries, industry_key, "left_semi")
        declines.upsert(
            find_wage_declines(wage_history), label, cleared=affected_industries
        )

    consume_updates(avg_wages, upsert_batch, folder, options)
    return declines.read()
